"""Pack documents into training sequences of a fixed length: concatenate and cut.

All documents, each followed by an end mark, form one line of tokens. A first pass stores
the tokens and their totals by partition. Prefix sums over the totals then give every
document its place in the line, and a second pass cuts it where sequences begin.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawreport.operators.staging import stage
from rawreport.session import ship_package

LENGTH = 2048
END_ID = 1

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's special token, whose id follows those of the rank file.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; the special token is one token in texts too."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _tokenize(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoding, part, at = tokenizer(path), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4")
    for batch in batches:
        packed, places = [], []
        for text in batch.column(1):
            ids = np.concatenate([encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4"), end])
            packed.append(ids.tobytes())
            places.append(at)
            at += len(ids)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([part] * len(places), pa.int32()), pa.array(places, pa.int64()),
             pa.array(packed, pa.binary())], ["doc_id", "part", "place", "tokens"])


def pack(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, end_id: int = END_ID,
    vocabulary: str | None = None,
) -> DataFrame:
    """A row per piece of a document: ``[doc_id, start, length, ids, doc_tokens, sequence_id, offset]``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers. It starts
    ``start`` tokens into its document and ``offset`` tokens into its sequence. Documents
    that cross a boundary have a piece on either side. All sequences are full but the
    last. A NULL or empty text is its end mark alone. ``vocabulary`` is the path of a rank
    file that every executor has, by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = docs.schema[doc_id].dataType.simpleString()
    stored = stage(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
            partial(_tokenize, path=path, end_id=end_id), f"doc_id {kind}, part int, place long, tokens binary"),
        "tokens", compression="zstd",
    )
    count = (F.length("tokens") / 4).cast("long")
    totals = stored.groupBy("part").agg(F.sum(count).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    pieces = F.expr(f"""transform(
        sequence(first div {length}, (first + doc_tokens - 1) div {length}),
        s -> struct(
            s as sequence_id,
            greatest(0, s * {length} - first) as start,
            substring(tokens, int(greatest(0, s * {length} - first) * 4 + 1),
                      int((least(doc_tokens, (s + 1) * {length} - first) - greatest(0, s * {length} - first)) * 4)) as ids))""")
    return (
        stored.join(F.broadcast(starts), "part")
        .select("doc_id", "tokens", count.alias("doc_tokens"), (F.col("before") + F.col("place")).alias("first"))
        .select("doc_id", "doc_tokens", "first", F.explode(pieces).alias("p"))
        .select("doc_id", "p.start", (F.length("p.ids") / 4).cast("long").alias("length"), "p.ids", "doc_tokens",
                "p.sequence_id", F.pmod(F.col("first") + F.col("p.start"), F.lit(length)).alias("offset"))
    )
