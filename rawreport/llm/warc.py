"""Derived web archives: metadata and plain-text conversion records for captured pages.

Both kinds of record refer to the response they come from and carry its address, date and
digest, so an archive of derivatives can be used without the responses and led back to them.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawreport.session import ship_package

#: What a page holds besides its text, and tags that end a line of it. A tag ends before the next
#: one begins, so no search runs past it and a page takes time in proportion to its length.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p"
    r"|pre|section|table|td|th|title|tr|ul)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^<>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^<>]*>", re.I), re.compile(r"</title\s*>", re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def plain_text(page: str) -> str:
    """The readable text of an HTML page: one line per block, white space squeezed."""
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page).replace("\n", " "))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(block: str) -> str:
    """``sha1:`` and the Base32 digest of a block, as WARC headers have it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()


def record_id(*parts: str) -> str:
    """A record id that depends only on what the record is of."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def describe(page: str) -> str:
    """Metadata fields of a page: its title, language and links, a line each."""
    fields = []
    if (begin := _TITLE.search(page)) and (end := _TITLE_END.search(page, begin.end())):
        fields.append(("title", " ".join(html.unescape(_TAG.sub("", page[begin.end() : end.start()])).split())))
    if found := _LANGUAGE.search(page):
        fields.append(("language", found[1]))
    fields += [("outlink", "".join(html.unescape("".join(groups)).split())) for groups in _LINK.findall(page)]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            page = row.payload or ""
            source = row.record_id or record_id("response", row.target_uri or "", digest(page))
            for kind, mime, block in (("metadata", "application/warc-fields", (row.headers or "") + describe(page)),
                                      ("conversion", "text/plain; charset=utf-8", plain_text(page))):
                out.append((row.key, kind, record_id(kind, source), source, row.target_uri, row.date,
                            row.payload_digest or digest(page), digest(block), mime, block))
        yield pd.DataFrame(out, columns=["key", *COLUMNS])


COLUMNS = ["warc_type", "record_id", "refers_to", "target_uri", "date", "source_digest", "block_digest", "content_type", "block"]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion``.

    ``responses`` has ``key``, ``target_uri`` and ``payload`` (HTML), and may have
    ``record_id``, ``date`` and ``payload_digest``, which are kept as they are; missing ids and
    digests are derived from the content. A map column ``headers`` may hold further headers of
    the source; each becomes a ``source-header`` field of the metadata. Returns ``key`` and ``COLUMNS``. A NULL or empty
    page gives records with empty blocks. Repeated rows give repeated records.
    """
    ship_package(responses.sparkSession)
    given = set(responses.columns)
    optional = [F.col(c).cast("string").alias(c) if c in given else F.lit(None).cast("string").alias(c)
                for c in ("record_id", "date", "payload_digest")]
    fields = F.transform(F.map_entries("headers"), lambda e: F.concat(
        F.lit("source-header: "), F.regexp_replace(F.concat(e["key"], F.lit(": "), F.coalesce(e["value"], F.lit(""))), r"\s+", " "), F.lit("\r\n")))
    optional.append((F.array_join(fields, "") if "headers" in given else F.lit(None).cast("string")).alias("headers"))
    kind = responses.schema["key"].dataType.simpleString()
    return responses.select(
        "key", F.col("target_uri").cast("string").alias("target_uri"), F.col("payload").cast("string").alias("payload"), *optional
    ).mapInPandas(_derive, f"key {kind}, " + ", ".join(f"{c} string" for c in COLUMNS))


def record_text(captured_at: str) -> Column:
    """A derived record in WARC 1.1 form, without the line break that ends it.

    Records without a date of their own get ``captured_at``, an ISO 8601 time.
    """
    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    return F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("warc_type")), header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Date", F.coalesce("date", F.lit(captured_at))), header("WARC-Refers-To", F.col("refers_to")),
        header("WARC-Target-URI", F.regexp_replace("target_uri", r"\s", "")),
        header("WARC-Source-Payload-Digest", F.col("source_digest")), header("WARC-Block-Digest", F.col("block_digest")),
        header("Content-Type", F.col("content_type")), header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n"))


def write_warc(records: DataFrame, path: str, captured_at: str) -> None:
    """Write derived records as compressed WARC files to a new folder, a file per partition."""
    records.select(record_text(captured_at).alias("value")).write.option("lineSep", "\r\n").text(path, compression="gzip")
