"""Stupid-backoff scores: how well a text's word pairs are known from the other documents.

Documents are dealt into blocks. Each block asks for the counts of its n-grams, tables of
n-grams partitioned by hash add the counts of all blocks up, and the answers go back to the
blocks that asked. Requests and answers travel packed, a range of hashes to a row, so a
very common n-gram costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawreport.llm.words import Texts, mix, sequence_hash, text_slices
from rawreport.session import ship_package

BACKOFF = 0.4
#: Texts of a block and n-grams of a range, in characters and numbers, on average.
BLOCK_CHARS, RANGE_GRAMS = 16_000_000, 2_000_000


def _pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, of the pair that ends at each word, and which words begin a text."""
    begins = np.zeros(len(texts.words), bool)
    begins[texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]] = True
    pairs = np.zeros(len(texts.words), np.uint64)
    if len(pairs) > 1:
        pairs[1:] = sequence_hash([texts.words[:-1], texts.words[1:]])
    return mix(texts.words + np.uint64(1)), pairs, begins


def _block_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a block in order of hash, and their counts."""
    found = [np.zeros(0, np.uint64)]
    for _, texts in text_slices(column, fold=True):
        words, pairs, begins = _pairs(texts)
        found += [words, pairs[~begins]]
    return np.unique(np.concatenate(found) >> np.uint64(16), return_counts=True)


def _cuts(grams: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of equal ranges of 48-bit hashes begins in sorted hashes."""
    return np.searchsorted(grams, np.array([(i << 48) // ranges for i in range(ranges + 1)], np.uint64))


def _request(block: pa.Table, ranges: int) -> pa.Table:
    grams, counts = _block_grams(block["text"])
    cuts = _cuts(grams, ranges)
    rows = [(i, grams[a:b], counts[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.table({
        "block": pa.array([block["block"][0].as_py()] * len(rows), pa.int64()), "range": pa.array([r[0] for r in rows], pa.int64()),
        "grams": pa.array([_pack(r[1]) for r in rows], pa.binary()),
        "counts": pa.array([r[2].astype("<u4").tobytes() for r in rows], pa.binary())})


def _pack(grams: np.ndarray) -> bytes:
    """48-bit hashes as six bytes each, highest bytes together."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, np.uint8).reshape(6, -1)
    grams = np.zeros((parts.shape[1], 8), np.uint8)
    grams[:, :6] = parts.T
    return grams.view("<u8").ravel()


def _add_up(asked: pa.Table) -> pa.Table:
    """Total counts of a range of n-grams, in the order in which each block asked."""
    grams = [_unpack(g.as_py()) for g in asked["grams"]]
    counts = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in asked["counts"]])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, counts)[place].astype("<u4")
    ends = np.cumsum([0, *map(len, grams)])
    return pa.table({"block": asked["block"], "range": asked["range"],
                     "totals": pa.array([totals[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})


def _score(block: pa.Table, answers: pa.Table, words_in_all: int) -> pa.Table:
    """Mean log10 score of each text of a block, its own n-grams not counted."""
    if not len(block):
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64())})
    grams, _ = _block_grams(block["text"])
    order = np.argsort(answers["range"].to_numpy()) if len(answers) else []
    totals = np.concatenate([np.zeros(0), *(np.frombuffer(answers["totals"][int(i)].as_py(), "<u4") for i in order)])
    n_words, scores = [], []
    for _, texts in text_slices(block["text"], fold=True):
        words, pairs, begins = _pairs(texts)
        at_word = np.searchsorted(grams, words >> np.uint64(16))
        at_pair = np.where(begins, 0, np.searchsorted(grams, pairs >> np.uint64(16)))
        at_pair = np.minimum(at_pair, len(grams) - 1)
        for i in range(texts.n):
            a, b = texts.bounds[i], texts.bounds[i + 1]
            n_words.append(b - a)
            scores.append(_backoff(totals, at_word[a:b], at_pair[a:b], words_in_all) if b > a else None)
    return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(n_words, pa.int64()), "log_score": pa.array(scores, pa.float64())})


def _others(totals: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Counts in all other documents of the n-grams at some places of the table."""
    _, place, own = np.unique(at, return_inverse=True, return_counts=True)
    return totals[at] - own[place]


def _backoff(totals: np.ndarray, at_word: np.ndarray, at_pair: np.ndarray, words_in_all: int) -> float:
    word, pair = _others(totals, at_word), _others(totals, at_pair[1:])
    rest = max(words_in_all - len(at_word), 1)
    # A word that no other document has counts as seen half a time.
    score = np.log10(np.maximum(word, 0.5) / rest)
    backed_off = np.log10(BACKOFF) + score[1:]
    known = (pair > 0) & (word[:-1] > 0)
    score[1:] = np.where(known, np.log10(np.maximum(pair, 1) / np.maximum(word[:-1], 1)), backed_off)
    return float(score.mean())


def backoff_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``[doc_id, n_words, log_score]``: the mean log10 stupid-backoff score of each text.

    The model is counted from all documents; when a document is scored, its own words are
    taken out of the counts, so no text vouches for itself, though its copies do. A pair
    seen elsewhere scores count(pair) / count(first word), other words 0.4 times their own
    frequency. A-Z count as a-z. Texts without words have a NULL score. Repeated rows are
    different documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[doc_id].dataType.simpleString()
    size = docs.agg(F.coalesce(F.sum(F.length(text)), F.lit(0)), F.coalesce(
        F.sum(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), F.lit(0))).first()
    words_in_all = size[1]
    blocks, ranges = 1 + size[0] // BLOCK_CHARS, 1 + 2 * words_in_all // RANGE_GRAMS
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
        F.pmod(F.xxhash64(doc_id, F.length(text)), F.lit(blocks)).alias("block"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.repartition(tasks, "block")
    asked = texts.select("block", "text").groupBy("block").applyInArrow(
        lambda block: _request(block, ranges), "block long, range long, grams binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(_add_up, "block long, range long, totals binary")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, answers: _score(block, answers, words_in_all), f"doc_id {kind}, n_words long, log_score double")
