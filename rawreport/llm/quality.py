"""Quality rules: how much more a text resembles trusted documents than the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets are counted, one from trusted documents and one from the whole corpus, and a text
scores the mean log-likelihood ratio of its n-grams. Plain counts of words and repeats
come first and reject texts that no ratio should decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawreport.llm.words import Texts, sequence_hash, text_slices
from rawreport.session import ship_package

BUCKETS = 1 << 15
#: At most so many trusted documents shape the target, those whose ids hash lowest.
TRUSTED = 20_000
#: Texts whose mean log ratio is below this are rejected.
THRESHOLD = -0.15
MIN_WORDS, REPEAT_PERCENT, WINDOW = 10, 20, 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _grams(texts: Texts, i: int, buckets: int) -> np.ndarray:
    """Buckets of the words and word pairs of one text."""
    words = texts.words[texts.bounds[i] : texts.bounds[i + 1]]
    pairs = sequence_hash([words[:-1], words[1:]]) if len(words) > 1 else words[:0]
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    for batch in batches:
        flags = batch.column(1).to_pylist()
        for at, texts in text_slices(batch.column(0), fold=True):
            for i in range(texts.n):
                if flags[at + i]:
                    trusted += np.bincount(_grams(texts, i, buckets), minlength=buckets)
            pairs, _ = texts.ngrams(2)
            both = np.concatenate([texts.words, pairs]) % np.uint64(buckets)
            raw += np.bincount(both.astype(np.int64), minlength=buckets)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(buckets)), pa.array(raw), pa.array(trusted)], ["bucket", "raw", "trusted"])


def repeated_words(texts: Texts, size: int = WINDOW) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that it has twice or more."""
    grams, bounds = texts.ngrams(size)
    found = np.zeros(texts.n, np.int64)
    for i in range(texts.n):
        own = grams[bounds[i] : bounds[i + 1]]
        order = np.sort(own)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(own, twice))
            edge = np.zeros(len(own) + size, np.int64)
            edge[at] += 1
            edge[at + size] -= 1
            found[i] = np.count_nonzero(np.cumsum(edge))
    return found


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 10)
    found = np.zeros(texts.n, np.int64)
    splits = np.searchsorted(breaks, texts.offsets)
    for i in range(texts.n):
        inner = breaks[splits[i] : splits[i + 1]]
        if len(inner):
            starts = np.concatenate([texts.offsets[i : i + 1], inner + 1])
            ends = np.concatenate([inner, texts.offsets[i + 1 : i + 2]])
            filled = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
            lines = texts.spans(starts[filled], ends[filled])
            found[i] = len(lines) - len(np.unique(lines))
    return found


def _judge(batches: Iterator[pa.RecordBatch], ratios: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, scores = [[np.zeros(0, np.int64)] * 5], [np.zeros(0)]
        for _, plain in text_slices(batch.column(batch.num_columns - 1)):
            letters = plain.is_word & ((plain.data & 0xC0) != 0x80)
            counts.append([np.diff(plain.bounds), plain.totals(letters), plain.totals(_SYMBOL[plain.data]),
                           repeated_lines(plain), repeated_words(plain)])
        for _, texts in text_slices(batch.column(batch.num_columns - 1), fold=True):
            scores.append(np.array([
                ratios[grams].mean() if len(grams := _grams(texts, i, len(ratios))) else 0.0 for i in range(texts.n)]))
        n_words, chars, symbols, lines, repeats = (np.concatenate(c).astype(np.int64) for c in zip(*counts, strict=True))
        score = np.concatenate(scores)
        failed = (n_words < MIN_WORDS) | (100 * repeats > REPEAT_PERCENT * n_words)
        made = [n_words, chars, symbols, lines, repeats, failed, score, ~failed & (score >= threshold)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, made)],
                                         [*batch.schema.names[:-1], *MADE])


MADE = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
        "n_repeat_words": "long", "base_failed": "boolean", "log_ratio": "double", "kept": "boolean"}


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, doc_id: str, text: str, buckets: int, trusted: int) -> np.ndarray:
    """Log ratio of each bucket's share among trusted documents to its share in the corpus.

    Counts cover every document. Both shares are smoothed by one count spread over the
    corpus distribution, so a bucket never seen in trusted documents stays finite.
    Without trusted documents all ratios are 0.
    """
    chosen = trusted_ids.where(F.col(doc_id).isNotNull()).select(doc_id).distinct().orderBy(
        F.xxhash64(doc_id), doc_id).limit(trusted).withColumn("_trusted", F.lit(True))
    counted = (
        docs.select(doc_id, text).join(F.broadcast(chosen), doc_id, "left")
        .select(F.col(text).cast("string").alias("text"), F.coalesce("_trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(partial(_count, buckets=buckets), "bucket long, raw long, trusted long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    )
    raw, target = np.ones(buckets), np.zeros(buckets)
    raw[counted["bucket"]] += counted["raw"]
    target[counted["bucket"]] += counted["trusted"]
    share = raw / raw.sum()
    return np.log((target + buckets * share) / (target.sum() + buckets) / share)


def judge_quality(
    docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
    buckets: int = BUCKETS, trusted: int = TRUSTED, threshold: float = THRESHOLD,
) -> DataFrame:
    """``docs`` with counts, ``log_ratio`` and the verdict ``kept``, a row per document.

    ``trusted_ids`` names documents known to be good; at most ``trusted`` of them are used.
    A text fails the base rules with fewer than 10 words or when more than a fifth of its
    words stand in repeated 5-word runs. Others are kept if their ratio reaches
    ``threshold``. NULL and empty texts have no words and fail. Columns of ``docs`` whose
    names the result needs are replaced.
    """
    ship_package(docs.sparkSession)
    ratios = log_ratios(docs, trusted_ids, doc_id, text, buckets, trusted)
    carried = [f for f in docs.schema.fields if f.name not in MADE]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in carried] + [f"{k} {v}" for k, v in MADE.items()])
    return docs.select(*(f"`{f.name}`" for f in carried), F.col(text).cast("string").alias("_text")).mapInArrow(
        partial(_judge, ratios=ratios, threshold=threshold), schema)
