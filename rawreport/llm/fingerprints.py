"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds, for every position, the hash of all before it. From it
the hash of any span follows in constant time, so spans of two texts compare at once, and
the longest common extension of two positions is found by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawreport.session import ship_package

#: Two primes below 2**31, so that products fit 64 bits, and the base for both.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
#: After a difference, texts are aligned again at the next span of SPAN characters that both have, first sought within REACH.
SPAN, REACH = 16, 256

_tables: dict[int, np.ndarray] = {}


def _powers(prime: int, n: int) -> np.ndarray:
    """BASE**i modulo ``prime`` for i in [0, n], kept and grown by doubling."""
    table = _tables.get(prime, np.ones(1, np.uint64))
    while len(table) <= n:
        step = np.uint64(pow(BASE, len(table), prime))
        table = np.concatenate([table, table * step % np.uint64(prime)])
    _tables[prime] = table
    return table


class PrefixHashes:
    """Prefix arrays of one text over its code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums = []
        for prime in PRIMES:
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(codes * _powers(prime, self.n)[: self.n] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))

    def fingerprint(self) -> str:
        """The length and the hash of the whole text."""
        return f"{self.n:x}-" + "".join(f"{int(s[-1]):08x}" for s in self.sums)

    def same_span(self, at: int, other: PrefixHashes, other_at: int, length: int) -> bool:
        """Whether the spans of ``length`` characters at two positions are equal."""
        for prime, a, b in zip(PRIMES, self.sums, other.sums, strict=True):
            power = _tables[prime]
            x = (int(a[at + length]) - int(a[at])) * int(power[other_at])
            y = (int(b[other_at + length]) - int(b[other_at])) * int(power[at])
            if (x - y) % prime:
                return False
        return True

    def extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many characters from two positions on are equal: the longest common extension."""
        most = min(self.n - at, other.n - other_at)
        low, step = 0, 16
        while low + step <= most and self.same_span(at + low, other, other_at + low, step):
            low, step = low + step, step * 2
        high = min(most, low + step - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same_span(at, other, other_at, middle):
                low = middle
            else:
                high = middle - 1
        return low

    @cached_property
    def spans(self) -> np.ndarray:
        """Hashes of the SPAN characters from every position on."""
        ends = np.arange(SPAN, self.n + 1)
        keys = np.zeros(len(ends), np.uint64)
        for prime, sums in zip(PRIMES, self.sums, strict=True):
            p, power = np.uint64(prime), _tables[prime]
            aligned = (sums[ends] + p - sums[ends - SPAN]) % p * power[self.n - (ends - SPAN)] % p
            # Positions differ between texts, so bring every span to the same power of the base.
            keys = keys << np.uint64(31) ^ aligned * np.uint64(pow(BASE, -self.n, prime)) % p
        return keys


def _overlap(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two arrays have a value in common."""
    if not len(a) or not len(b):
        return False
    a, b = np.sort(a), np.sort(b)
    return bool((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).any())


def next_common(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> tuple[int, int] | None:
    """The nearest positions from two on at which the same SPAN characters begin, if there are any.

    The search widens by a factor up to the end of both texts, so it costs about as much as it steps over.
    """
    reach = REACH
    while True:
        own, other = a.spans[i : i + reach + 1], b.spans[j : j + reach + 1]
        whole = reach >= max(a.n - i, b.n - j)
        if _overlap(own, other):
            _, left, right = np.intersect1d(own, other, return_indices=True)
            nearest = int(np.argmin(left + right))
            # Beyond this sum, a nearer one may begin outside the window of one text.
            if whole or left[nearest] + right[nearest] <= reach:
                return i + int(left[nearest]), j + int(right[nearest])
        elif whole:
            return None
        reach *= 4


def likeness(a: PrefixHashes, b: PrefixHashes) -> float:
    """Share of the longer text that both have in common and in order, from 0 to 1.

    One walk over both: take the longest common extension, step over the difference to
    the nearest span that both have, and go on. Where none is left, the common ending is
    added. Two empty texts are alike.
    """
    if a.n == b.n and all(x[-1] == y[-1] for x, y in zip(a.sums, b.sums, strict=True)):
        return 1.0
    for prime in PRIMES:
        _powers(prime, max(a.n, b.n) + REACH + SPAN)
    i = j = same = 0
    while True:
        length = a.extension(i, b, j)
        same, i, j = same + length, i + length, j + length
        found = next_common(a, i, b, j)
        if not found:
            break
        i, j = found
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.same_span(a.n - middle, b, b.n - middle, middle):
            low = middle
        else:
            high = middle - 1
    return (same + low) / max(a.n, b.n)


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text against the row after it; ``guest`` rows only follow."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None
    for batch in batches:
        out = []
        for bucket, guest, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            hashes = PrefixHashes(text)
            if before and before[0] == bucket and not before[1]:
                _, _, own_id, own_text, own = before
                changed_text = edited(own_text, text)
                changed = PrefixHashes(changed_text)
                out.append((own_id, own.n, hashlib.sha256(changed_text.encode()).hexdigest(), own.fingerprint(),
                            changed.fingerprint(), likeness(own, changed), likeness(own, hashes)))
            before = bucket, guest, doc_id, text, hashes
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, a copy of it edited half-way, and the next text.

    Returns ``[doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next]``. The next document is the one with the next higher id (NULL
    first, equal ids by text), the first one after the last. NULL texts count as empty.

    Texts move once: to ranges of ids, and the first text of each range also to the range
    before, where it only follows. Ranges are read in order with two texts in memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    smallest = F.lit(-(2**63))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    ).withColumn("key", F.coalesce("doc_id", smallest))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("key", [i / (4 * tasks) for i in range(1, 4 * tasks)], 100 * tasks)).first()[0]
    bounds = np.unique(np.array(cuts or [0], np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "right").astype(np.int32))

    starts = sorted(rows.select("key", range_of("key").alias("bucket")).groupBy("bucket").agg(F.min("key")).collect())
    before = {key: starts[i - 1][0] for i, (_, key) in enumerate(starts)}

    @F.pandas_udf("array<struct<bucket:int,guest:boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys.to_numpy(), "right")
        return pd.Series([
            [{"bucket": int(b), "guest": False}] + ([{"bucket": before[k], "guest": True}] if k in before else [])
            for k, b in zip(keys, own, strict=True)])

    return (
        rows.withColumn("place", F.explode(places("key")))
        .select("place.bucket", "place.guest", "doc_id", "text", "key")
        .repartition(tasks, "bucket")
        .sortWithinPartitions("bucket", "guest", "key", "text")
        .select("bucket", "guest", "doc_id", "text")
        .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double")
    )
