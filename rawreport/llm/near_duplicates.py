"""Documents whose sets of word n-grams overlap by a Jaccard similarity threshold.

The overlaps are a product of the document by n-gram incidence matrix with its own
transpose. It is never computed whole. Bounds that follow from set sizes alone first
discard documents that cannot have a partner, then cut the rest into independent blocks,
and only those blocks are multiplied. The bounds are exact: no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawreport.llm.graph import components
from rawreport.llm.words import Texts, mix, sequence_hash, text_slices
from rawreport.operators.staging import stage
from rawreport.session import ship_package

SIZE = 5
PERCENT = 80
BLOCK = 1024
COLUMNS = 4096
#: Slots, a bit each, that tell which documents are read a second time: at most 8 MB.
SLOTS = 1 << 26


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes.

    A shorter text is one run of all its words; a text without words has no run.
    """
    grams, bounds = texts.ngrams(size)
    for i in range(texts.n):
        words = texts.words[texts.bounds[i] : texts.bounds[i + 1]]
        if 0 < len(words) < size:
            yield sequence_hash([words[k : k + 1] for k in range(len(words))])
        else:
            yield np.unique(grams[bounds[i] : bounds[i + 1]])


def set_key(hashes: np.ndarray) -> int:
    """64-bit identity of a set of hashes, as a signed integer."""
    total = np.array([hashes.sum(dtype=np.uint64) ^ np.uint64(len(hashes))], np.uint64)
    return int(mix(total).view(np.int64)[0])


def required(n: int, percent: int) -> int:
    """Least overlap that a set of ``n`` needs with any partner."""
    return -(-n * percent // 100)


def signature_shares(n: int, percent: int) -> int:
    """Shared hashes that two linked sets must have among their signatures."""
    return 1 + max(0, n - required(n, percent)) // 2


def signature(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest hashes of a set: enough that linked sets share several of them.

    Sets of n and m hashes that overlap in o share at least k of their smallest n - o + k
    and m - o + k hashes, whatever the order, so long as both use the same order.
    """
    n = len(hashes)
    return hashes[: n - required(n, percent) + signature_shares(n, percent)]


def _describe(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows of documents (``hash`` NULL) and of their signature hashes (``doc_id`` NULL).

    A hash that several sets of one batch share goes out once, with no set of its own,
    and is counted for its sets here, so a very common hash costs a row a batch.
    """
    for batch in batches:
        ids, n, keys, signs = batch.column(0), [], [], []
        for _, texts in text_slices(batch.column(1), fold=True):
            for hashes in shingle_sets(texts, size):
                n.append(len(hashes))
                keys.append(set_key(hashes))
                signs.append(signature(hashes, percent))
        keys = np.array(keys, np.int64)
        first = np.unique(keys, return_index=True)[1]
        own = np.concatenate([np.zeros(0, np.uint64), *(signs[i] for i in first)])
        of = np.repeat(keys[first], [len(signs[i]) for i in first])
        hashes, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
        common = counts[inverse] > 1
        known = dict(zip(*np.unique(of[common], return_counts=True), strict=True))
        rows = len(keys)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(n, pa.int64()), pa.array(keys), pa.array([int(known.get(k, 0)) for k in keys], pa.int64()),
             pa.nulls(rows, pa.int64())],
            ["doc_id", "n", "set", "known", "hash"],
        )
        alone, shared = ~common, hashes[counts > 1]
        out = np.concatenate([own[alone], shared]).view(np.int64)
        sets = pa.array(np.concatenate([of[alone], np.zeros(len(shared), np.int64)]),
                        mask=np.arange(len(out)) >= alone.sum())
        for at in range(0, len(out), 100_000):
            part = slice(at, at + 100_000)
            rows = len(out[part])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), sets[part], pa.nulls(rows, pa.int64()),
                 pa.array(out[part])],
                ["doc_id", "n", "set", "known", "hash"],
            )


def _whole_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``[set, wanted, hashes]`` of texts: their recomputed key and packed hashes."""
    for batch in batches:
        keys, packed = [], []
        for _, texts in text_slices(batch.column(1), fold=True):
            for hashes in shingle_sets(texts, size):
                keys.append(set_key(hashes))
                packed.append(hashes.tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), batch.column(0), pa.array(packed, pa.binary())], ["set", "wanted", "hashes"]
        )


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``left`` shares with each of ``right``.

    The incidence matrices are multiplied a few thousand hashes at a time; hashes that
    only one side or one set has add nothing and are left out.
    """
    total = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b) if left is not right else np.unique(a)
    if left is right:
        values, counts = np.unique(a, return_counts=True)
        shared = values[counts > 1]
    sides = []
    for sets, flat in ((left, a), (right, b)):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.minimum(np.searchsorted(shared, flat), max(len(shared) - 1, 0))
        held = shared[column] == flat if len(shared) else np.zeros(len(flat), bool)
        order = np.argsort(column[held], kind="stable")
        sides.append((row[held][order], column[held][order]))
    for at in range(0, len(shared), COLUMNS):
        dense = []
        for sets, (row, column) in zip((left, right), sides, strict=True):
            lo, hi = np.searchsorted(column, [at, at + COLUMNS])
            part = np.zeros((len(sets), min(COLUMNS, len(shared) - at)), np.float32)
            part[row[lo:hi], column[lo:hi] - at] = 1
            dense.append(part)
        total += dense[0] @ dense[1].T
    return total


def spanning_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """A few links that connect all that the ``linked`` matrix connects: less than one a set."""
    found, open_left, open_right = [], np.ones(len(left), bool), np.ones(len(right), bool)
    for start in range(len(left)):
        if not open_left[start]:
            continue
        open_left[start] = False
        rows = np.array([start])
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(0) & open_right)
            open_right[columns] = False
            found += [(left[start], right[c]) for c in columns]
            rows = np.flatnonzero(linked[:, columns].any(1) & open_left)
            open_left[rows] = False
            found += [(left[start], left[r]) for r in rows]
    return found


def _multiply(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links inside the blocks of one task; ``side`` 0 and 1 are two blocks to compare."""
    found: list[tuple[int, int]] = []
    for _, block in rows.groupby(["root", "tile"], sort=False):
        sides = [block[block["side"] == s] for s in (0, 1)]
        keys = [s["set"].to_numpy() for s in sides]
        sets = [[np.frombuffer(h, np.uint64) for h in s["hashes"]] for s in sides]
        if not len(sets[1]):
            keys[1], sets[1] = keys[0], sets[0]
        if not len(sets[0]) or len(keys[0]) == 1 and keys[0] is keys[1]:
            continue
        n = [np.array([len(s) for s in side], np.float64) for side in sets]
        both = overlaps(*sets).astype(np.float64)
        found += spanning_links(*keys, 100 * both >= percent * (n[0][:, None] + n[1][None] - both))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, and with all whose key is.

    The filter is a bit map of fixed size, so a join after it moves few rows in vain.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket")
        .where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0).drop("_bucket", "_bits"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SIZE, percent: int = PERCENT
) -> DataFrame:
    """``[doc_id, n_shingles, component_id]``, a row per document.

    Documents link when their sets of ``size``-word runs, A-Z read as a-z, have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest id that links
    reach. Texts that are NULL or without words have ``n_shingles`` 0 and link with
    nothing; a repeated row is a document of its own. An empty table gives no rows.

    Sets are compared by 64-bit hashes. Four steps narrow the work:

    1. Of each set a signature of its smallest hashes is taken (about 3 in 10). A set can
       only have a partner if enough of its signature occurs elsewhere; most do not.
    2. Among those left, a set is tied to the sets with which it shares one of the rarest
       hashes of its signature. Sets that are not tied, directly or in steps, cannot link.
    3. Each such block is multiplied. A large one is cut into tiles of about a thousand
       sets a side, and a tile returns only as many links as connect what it found.
    4. Components of those links are the classes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    described = stage(
        rows.mapInArrow(partial(_describe, size=size, percent=percent),
                        "doc_id long, n long, set long, known long, hash long"),
        "signatures",
    )
    members = described.where("hash is null").select("doc_id", "n", "set", "known")
    # Dealt out once, by hash, for both the count and the join with it. Hashes that several sets of
    # a batch share go under set 0, not NULL: a filter on NULLs would make Spark deal the rows out twice.
    signs = described.where("hash is not null").select("hash", F.coalesce("set", F.lit(0)).alias("set")).repartition("hash")

    repeated = signs.groupBy("hash").agg(
        F.min("set").alias("lo"), F.max("set").alias("hi"), F.bool_or(F.col("set") == 0).alias("common")
    ).where("common or lo < hi").select("hash")
    elsewhere = signs.join(repeated.hint("merge"), "hash").groupBy("set").agg(F.count(F.lit(1)).alias("met"))
    sets = members.where("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.max("known").alias("known"))
    least = F.ceil(F.col("n") * percent / 100)
    shares = 1 + F.floor((least - F.ceil(least * percent / 100)) / 2)
    left = stage(
        sets.join(elsewhere, "set", "left").where(F.col("known") + F.coalesce("met", F.lit(0)) >= shares)
        .select("set", "doc_id", "n"),
        "candidates",
    )

    whole = stage(
        likely_among(rows, left, "doc_id").alias("r")
        .join(left.select("doc_id", F.col("set").alias("wanted")).hint("merge").alias("l"), F.expr("r.doc_id <=> l.doc_id"))
        .select("wanted", "text")
        .mapInArrow(partial(_whole_sets, size=size), "set long, wanted long, hashes binary")
        .where("set = wanted").select("set", "hashes"),
        "sets",
    )
    roots = stage(_blocks(whole, percent), "blocks")
    # Sets are named by their smallest document, so the smallest name that links reach is the answer.
    names = left.select("set", F.struct("doc_id", "set").alias("name"))
    links = _links(whole, roots, percent)
    for end in ("a", "b"):
        links = links.join(names.withColumnsRenamed({"set": end, "name": f"{end}_name"}), end)
    classes = components(links, "a_name", "b_name").select(F.col("node.set").alias("set"), F.col("root.doc_id").alias("smallest"))
    answers = sets.join(classes, "set", "left").select("set", F.when(F.col("smallest").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))
    return members.join(answers, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _signature_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A row per signature hash of a set, with the signature's length ``all`` and, in ``kept``,
    how many of its rarest hashes are enough to share one with any partner."""
    for batch in batches:
        sets = [np.frombuffer(h, np.uint64) for h in batch.column(1).to_pylist()]
        signs = [signature(s, percent) for s in sets]
        length = np.array([len(s) for s in signs], np.int64)
        kept = [len(s) - signature_shares(required(len(h), percent), percent) + 1 for s, h in zip(signs, sets, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), length)),
             pa.array(np.concatenate([np.zeros(0, np.uint64), *signs]).view(np.int64)),
             pa.array(np.repeat(length, length)), pa.array(np.repeat(np.array(kept, np.int64), length))],
            ["set", "hash", "all", "kept"],
        )


def _blocks(whole: DataFrame, percent: int) -> DataFrame:
    """``[set, root]``: which sets may link, directly or in steps."""
    signs = stage(
        whole.mapInArrow(partial(_signature_rows, percent=percent), "set long, hash long, all long, kept long"), "incidence")
    counts = signs.groupBy("hash").agg(F.count(F.lit(1)).alias("sets"), F.min("set").alias("hub")).where("sets > 1")
    ranked = signs.join(counts, "hash").groupBy("set", "all", "kept").agg(
        F.array_sort(F.collect_set(F.struct("sets", "hash", "hub"))).alias("hashes"))
    # Hashes that no other set has are the rarest of all and come before these.
    ties = ranked.select(
        "set", F.explode(F.expr("slice(hashes, 1, greatest(0, int(kept - (all - size(hashes)))))")).alias("tie"))
    return components(ties.select("set", F.col("tie.hub").alias("hub")), "set", "hub").withColumnRenamed("node", "set")


def _links(whole: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``[a, b]``: enough links between sets to connect every class.

    Of two linked sets the larger is at most 100 / ``percent`` times as large. So the sets of a
    large block are divided into bands of sizes, and each set only meets its own band and the next.
    """
    crowded = roots.groupBy("root").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") > BLOCK)
    band = F.floor(F.log(F.length("hashes") / 8) / (math.log(100 / percent) + 1e-9))
    roots = (
        roots.join(whole.select("set", band.alias("band")), "set").join(crowded, "root", "left")
        .select("set", F.explode(F.when(F.col("all").isNull(), F.array("root")).otherwise(
            F.array(F.xxhash64("root", "band"), F.xxhash64("root", F.col("band") - 1)))).alias("root")))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("sets")).withColumn(
        "cuts", F.ceil(F.col("sets") / BLOCK).cast("int")).where("sets > 1")
    placed = roots.join(sizes, "root").withColumn("cut", F.expr("int(pmod(xxhash64(set), cuts))"))
    # Tile (i, j) compares cut i with cut j; a cut meets itself in tile (i, i).
    tiles = F.expr("""transform(sequence(0, cuts - 1), other -> struct(
        least(cut, other) * bigint(cuts) + greatest(cut, other) as tile, int(cut > other) as side))""")
    total = sizes.where("cuts = 1").agg(F.coalesce(F.sum("sets"), F.lit(0))).first()[0]
    pools = max(1, total // BLOCK)
    task = F.when(F.col("cuts") > 1, F.xxhash64("root", "t.tile")).otherwise(F.pmod(F.xxhash64("root"), F.lit(pools)))
    places = placed.select("set", "root", "cuts", F.explode(tiles).alias("t")).select(
        "set", "root", "t.tile", "t.side", task.alias("task"))
    return whole.join(places, "set").groupBy("task").applyInPandas(lambda block: _multiply(block, percent), "a long, b long")
