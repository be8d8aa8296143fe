"""Pack whole documents into as few token sequences as possible, by sums of squares.

Each document goes where the sum of the squared numbers of open sequences per free space
becomes smallest. That keeps many different free spaces at hand, so later documents fill
them exactly. The rule only looks at sequences that are open now, so every task packs what
it reads, without a shuffle. The few sequences that a task cannot fill are packed again together.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rawreport.operators.staging import stage
from rawreport.session import ship_package

LENGTH = 4096
END_ID = 1
#: Tokens that are packed at once, in memory.
AT_ONCE = 1 << 23
#: So many of the emptiest sequences of each such lot are packed again, if less than 15/16 full.
EMPTIEST = 16

#: Words whose ids a worker remembers, and the longest of them in bytes.
REMEMBERED, SHORT = 1 << 19, 64
#: Bytes of a text that are split into words at once.
STEP = 1 << 20
_SPACES = b" \t\n\r\x0b\x0c"
#: Signs after a letter or digit, which always begin a token of their own.
_SIGNS = re.compile(rb"(?<=[A-Za-z0-9])[.,;:!?*&%$#|]+\Z")


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit integers, by the word's bytes.

    For vocabularies that drop white space: there a text's ids are those of its words in turn.
    They must also lower-case and keep letters and signs apart, so that a word of ASCII letters
    needs no more than the merges, and signs at a word's end are looked up by themselves.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # true for ASCII letters only
            ids = array("I", [token.id for token in self.merges.tokenize(word.lower().decode())]).tobytes()
        elif signs := _SIGNS.search(word):
            ids = self[word[: signs.start()]] + self[signs.group()]
        else:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        found, at = [], 0
        while at < len(text):
            to = min(at + STEP, len(text))
            while to < len(text) and text[to] not in _SPACES:
                to += 1
            found += map(self.__getitem__, text[at:to].split())
            at = to
        return b"".join(found)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each size, largest sizes first.

    Once the open sequences have room for all that is left, no new one is opened for a size
    that fits into one of them.
    """
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    counts = np.zeros(length + 1, np.int64)  # open sequences by free space; full ones are not counted
    left, room, made = int(sizes.sum()), 0, 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        held = counts[size:]
        # A sequence that moves from one free space to another changes two squares.
        change = 2 * (counts[: length + 1 - size] - held) + 2
        change[0] -= 1
        change = np.where(held > 0, change, np.iinfo(np.int64).max)
        best = int(change.argmin())
        if held[best] and (room >= left or change[best] <= 2 * counts[length - size] + 1):
            gap = best + size
            at = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, at, made, room = length, made, made + 1, room + length
        sequence[i], offset[i] = at, length - gap
        if gap > size:
            counts[gap - size] += 1
            open_by_gap[gap - size].append(at)
        left, room = left - size, room - size
    return sequence, offset


def _packed(pieces: pa.Table, first: int, length: int, keep_all: bool) -> Iterator[pa.RecordBatch]:
    """``pieces`` with their sequences, numbered from ``first``, in the order they lie there."""
    sizes = pieces["length"].to_numpy()
    sequence, offset = place(sizes, length)
    filled = np.bincount(sequence, sizes).astype(np.int64)
    loose = np.argsort(filled, kind="stable")[:0 if keep_all else EMPTIEST]
    loose = np.isin(sequence, loose[filled[loose] * 16 < 15 * length])
    order = np.lexsort((offset, sequence))
    table = pieces.append_column("sequence_id", pa.array(sequence + first, mask=loose)).append_column("offset", pa.array(offset, mask=loose))
    yield from table.take(pa.array(order)).to_batches(max_chunksize=1000)


def _cut(batch: pa.RecordBatch, words: WordIds, length: int, end: bytes) -> pa.RecordBatch:
    """Pieces of at most ``length`` tokens of each text, its end mark included."""
    of, piece, ids = [], [], []
    for row, text in enumerate(batch.column(1).cast(pa.large_binary())):
        tokens = words.encode(text.as_py() or b"") + end
        cuts = range(0, len(tokens), 4 * length)
        of += [row] * len(cuts)
        piece += range(len(cuts))
        ids += [tokens[at : at + 4 * length] for at in cuts]
    number = np.array(piece, np.int64)
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(of, pa.int64())), pa.array(number.astype(np.int32)), pa.array(number * length),
         pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "piece", "start", "length", "ids"])


def _pack_texts(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    words, end = word_ids(path), np.array([end_id], "<u4").tobytes()
    first, held, tokens = TaskContext.get().partitionId() << 33, [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            held.append(_cut(batch.slice(at, 100), words, length, end))
            tokens += int(held[-1].column(3).to_numpy().sum())
            if tokens >= AT_ONCE:
                yield from _packed(pa.Table.from_batches(held), first, length, False)
                first, held, tokens = first + sum(len(h) for h in held), [], 0
    if tokens:
        yield from _packed(pa.Table.from_batches(held), first, length, False)


def pack_whole(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, end_id: int = END_ID,
    vocabulary: str | None = None,
) -> DataFrame:
    """A row per piece of a document: ``[doc_id, piece, start, length, ids, sequence_id, offset]``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers. Only documents
    longer than ``length`` are cut, into pieces of that length and a rest. A sequence holds
    ``length`` tokens at most, its pieces one after the other from ``offset`` 0 on. A NULL or
    empty text is its end mark alone, repeated rows are packed like any others, and an empty
    table gives no rows. Other columns are ignored. ``vocabulary`` is the path of a tokenizer
    file that drops white space and that every executor has, by default word_bpe_49k.json
    in $TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    packed = stage(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
            partial(_pack_texts, path=path, length=length, end_id=end_id), schema),
        "packed", compression="zstd",
    )
    loose = packed.where("sequence_id is null")
    total = loose.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    lots = -(-total // AT_ONCE)
    lot = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(max(1, lots))).cast("long")

    def pack_again(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        first = (1 << 62) + (key[0].as_py() << 33)
        rest = pieces.select(["doc_id", "piece", "start", "length", "ids"])
        return pa.Table.from_batches(_packed(rest, first, length, True))

    again = loose.withColumn("lot", lot).groupBy("lot").applyInArrow(pack_again, schema)
    return packed.where("sequence_id is not null").unionByName(again)
