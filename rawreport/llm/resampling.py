"""Draw documents that resemble a target text collection, by importance weights.

Features are all runs of one to three words, hashed into buckets by CRC-32. A bucket's gain
is the logarithm of how much likelier it is in the target than in the corpus, and a document
weighs the sum of the gains of its features.

Most features consist of a few frequent words. The CRC state after each frequent word and
word pair is computed once and broadcast; longer runs continue from such a state, because a
CRC is linear: the state after ``xy`` is the state after ``x`` moved on by the length of
``y``, combined with what ``y`` gives by itself. Runs with a rare word are hashed byte by byte.
Both ways give the same bucket, so which words count as frequent changes the speed only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawreport.llm.words import Texts, sequence_hash, text_slices
from rawreport.operators.staging import stage
from rawreport.session import ship_package

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42

#: Frequent words and pairs that are broadcast, and the slots that each kind is found in.
HEAD_WORDS, HEAD_PAIRS, SLOTS = 1 << 15, 1 << 16, 1 << 17
#: A word longer than this, in bytes, never counts as frequent.
HEAD_BYTES = 64
#: Runs seen less often in a megabyte of text are no candidates for the frequent ones.
HEAD_TIMES = 4

_ONES = 0xFFFFFFFF

#: Letters and digits of ASCII and all other characters form words; A-Z become a-z.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x30:0x3A], _FOLD[0x61:0x7B], _FOLD[0x80:] = np.r_[0x30:0x3A], np.r_[0x61:0x7B], np.r_[0x80:0x100]
_FOLD[0x41:0x5B] = np.r_[0x61:0x7B]


def folded_slices(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """``text_slices`` of texts in which only the letters and digits of words are left."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) and column.buffers()[2] is not None:
        data = pa.py_buffer(_FOLD[np.frombuffer(column.buffers()[2], np.uint8)])
        column = pa.Array.from_buffers(pa.large_binary(), len(column), [None, column.buffers()[1], data], offset=column.offset)
    return text_slices(column)


class Runs:
    """Runs of words of some texts, and their bytes with single spaces between the words."""

    def __init__(self, texts: Texts):
        self.words, lengths = texts.words, texts.ends - texts.starts
        self.counts = np.diff(texts.bounds)
        #: Words from each one to the end of its text, itself included.
        self.room = np.repeat(texts.bounds[1:], self.counts) - np.arange(len(self.words))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        joined = np.full(len(self.words) + int(lengths.sum()), 0x20, np.uint8)
        letters = texts.data[texts.is_word]
        joined[np.arange(len(letters)) + np.repeat(np.arange(len(lengths)), lengths)] = letters
        self.joined = joined.tobytes()

    def first(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words inside one text."""
        return np.flatnonzero(self.room >= n)

    def text(self, first: np.ndarray, n: int) -> list[bytes]:
        """The runs of ``n`` words that begin at these words."""
        return [self.joined[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first + n - 1].tolist(), strict=True)]

    def hashes(self, first: np.ndarray, n: int) -> np.ndarray:
        return sequence_hash([self.words[first + i] for i in range(n)])


class Head:
    """CRC states of frequent words and pairs, found by the hash of the run.

    ``words`` and ``pairs`` come most frequent first. Where two share a slot, the more
    frequent one keeps it and the other is treated as rare.
    """

    def __init__(self, words: list[bytes], pairs: list[bytes]):
        self.slots, self.states = [], []
        for n, runs in ((1, words), (2, pairs)):
            hashes, states = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint32)
            known = self._hashes(runs, n)[::-1]
            at = self._slot(known)
            hashes[at] = known
            states[at] = np.array([zlib.crc32(run) ^ _ONES for run in runs[::-1]], np.uint32)
            if n == 1:  # what " word" adds to a state, and how far it moves the state on
                self.adds, self.moves = np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.uint8)
                self.adds[at] = np.array([zlib.crc32(b" " + run, _ONES) ^ _ONES for run in runs[::-1]], np.uint32)
                self.moves[at] = np.array([len(run) + 1 for run in runs[::-1]], np.uint8)
            self.slots.append(hashes)
            self.states.append(states)
        #: The state that each byte of a state becomes after so many zero bytes.
        self.moved = np.array([
            [[zlib.crc32(bytes(n), (value << shift) ^ _ONES) ^ _ONES for value in range(256)] for shift in (0, 8, 16, 24)]
            for n in range(HEAD_BYTES + 2)], np.uint32)

    @staticmethod
    def _hashes(runs: list[bytes], n: int) -> np.ndarray:
        found = [Runs(texts) for _, texts in folded_slices(pa.array(runs, pa.binary()))]
        return np.concatenate([np.zeros(0, np.uint64), *(r.hashes(r.first(n), n) for r in found)])

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)

    def find(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each run of ``n`` words, and whether the run itself is in it."""
        at = self._slot(hashes)
        return at, (self.slots[n - 1][at] == hashes) & (self.states[n - 1][at] != 0)

    def extend(self, states: np.ndarray, word: np.ndarray) -> np.ndarray:
        """States after a space and the frequent word in each slot of ``word``."""
        by, out = self.moves[word], self.adds[word].copy()
        for i in range(4):
            out ^= self.moved[by, i, (states >> np.uint32(8 * i)) & np.uint32(255)]
        return out


def run_buckets(runs: Runs, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(first word, bucket)`` of all runs of one, two and three words."""
    word, frequent = head.find(runs.hashes(np.arange(len(runs.words)), 1), 1)
    states, known = head.states[0][word], frequent
    for n in range(1, LONGEST_RUN + 1):
        first = runs.first(n)
        if n > 1:
            last = first + n - 1
            grown = known[first] & frequent[last]
            at, listed = head.find(runs.hashes(first, n), n) if n == 2 else (first, np.zeros(len(first), bool))
            new_states, new_known = np.zeros(len(runs.words), np.uint32), np.zeros(len(runs.words), bool)
            continued = grown & ~listed
            new_states[first[continued]] = head.extend(states[first[continued]], word[last[continued]])
            if n == 2:
                new_states[first[listed]] = head.states[1][at[listed]]
            new_known[first] = grown | listed
            states, known = new_states, new_known
        crc = states[first] ^ np.uint32(_ONES)
        rare = ~known[first]
        crc[rare] = np.array([zlib.crc32(run) for run in runs.text(first[rare], n)], np.uint32)
        yield first, (crc % BUCKETS).astype(np.int64)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in folded_slices(batch.column(0)):
            runs = Runs(texts)
            for n in (1, 2):
                first = runs.first(n)
                _, at, counts = np.unique(runs.hashes(first, n), return_index=True, return_counts=True)
                often = (counts >= HEAD_TIMES) & (runs.ends[first[at] + n - 1] - runs.starts[first[at]] <= n * HEAD_BYTES)
                found = runs.text(first[at[often]], n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n] * len(found), pa.int32()), pa.array(found, pa.binary()), pa.array(counts[often], pa.int64())],
                    ["n", "run", "times"])


def frequent_runs(texts: DataFrame) -> Head:
    """The most frequent words and word pairs of a ``[text]`` table, at most a fixed number."""
    counts = stage(
        texts.mapInArrow(_frequent, "n int, run binary, times long").groupBy("n", "run").agg(F.sum("times").alias("times")),
        "frequent_runs")
    found = [
        [bytes(r.run) for r in counts.where((F.col("n") == n) & (F.length("run") <= n * HEAD_BYTES))
         .orderBy(F.desc("times"), "run").limit(most).collect()]
        for n, most in ((1, HEAD_WORDS), (2, HEAD_PAIRS))]
    return Head([w for w in found[0] if len(w) <= HEAD_BYTES], found[1])


def _count(batches: Iterator[pa.RecordBatch], head: Broadcast) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in folded_slices(batch.column(0)):
            for _, buckets in run_buckets(Runs(texts), head.value):
                total += np.bincount(buckets, minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "times"])


def bucket_totals(texts: DataFrame, head: Broadcast) -> np.ndarray:
    """How many features of a ``[text]`` table fall into each bucket, repeats counted."""
    total = np.zeros(BUCKETS, np.int64)
    rows = texts.mapInArrow(partial(_count, head=head), "bucket int, times long").groupBy("bucket").agg(F.sum("times"))
    for bucket, times in rows.collect():  # a row per bucket at most
        total[bucket] = times
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], head: Broadcast, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, features, weights = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for at, texts in folded_slices(batch.column(1)):
            runs = Runs(texts)
            here = slice(at, at + texts.n)
            n[here] = runs.counts
            of = np.repeat(np.arange(texts.n), runs.counts)
            for first, buckets in run_buckets(runs, head.value):
                features[here] += np.bincount(of[first], minlength=texts.n)
                sums = np.zeros(len(first) + 1, np.int64)
                np.cumsum(gains[buckets], out=sums[1:])
                edges = np.searchsorted(first, texts.bounds)
                weights[here] += sums[edges[1:]] - sums[edges[:-1]]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pa.array(features), pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])


def luck(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that follows from the id, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def number_in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 1 in this order.

    Rows are dealt into ranges and sorted within them; sums over the sizes of the ranges,
    a row each, then give every range its first number.
    """
    found = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "in_order")
    part = F.shiftright("_at", 33)
    sizes = dict(found.groupBy(part.alias("part")).count().collect())
    before, starts = 0, []
    for p in sorted(sizes):
        starts.append((p, before))
        before += sizes[p]
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        found.withColumn("_part", part).join(F.broadcast(starts), "_part")
        .withColumn("place", F.col("_before") + within + 1).drop("_at", "_part", "_before"))


def resample(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
) -> DataFrame:
    """``[doc_id, n_words, n_features, weight, score, rank]``, a row per document.

    ``score`` is the weight plus a random part that follows from ``seed`` and the id, which makes
    taking the highest scores a draw without replacement in proportion to the weights. ``rank``
    numbers the drawn ones from 1: ``percent`` of the documents with ``min_words`` words or
    more, ties going to the smaller id, NULL first. All others have a NULL rank. A NULL or
    empty text has no features and weighs 0. Repeated rows are documents of their own with
    equal scores. With an empty target every bucket is weighed against a uniform one, and an
    empty table gives no rows. Other columns of both tables are ignored.
    """
    sc = docs.sparkSession.sparkContext
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    wanted = target.select(F.col(target_text).cast("string").alias("text"))
    head = sc.broadcast(frequent_runs(rows.select("text")))
    gains = bucket_gains(bucket_totals(rows.select("text"), head), bucket_totals(wanted, head))
    kind = rows.schema["doc_id"].dataType.simpleString()
    # Stored, as dealing rows into ranges reads them twice.
    weighed = stage(rows.mapInArrow(
        partial(_weigh, head=head, gains=gains), f"doc_id {kind}, n_words long, n_features long, weight long"), "weights")
    scored = weighed.withColumn("score", F.col("weight") + luck(F.col("doc_id"), seed)).withColumn(
        "_open", F.col("n_words") >= min_words)
    placed = number_in_order(scored, F.desc("_open"), F.desc("score"), F.asc("doc_id"))
    drawn = F.floor(F.lit(percent) * placed.where("_open").agg(F.count(F.lit(1))).scalar() / 100)
    return placed.select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
