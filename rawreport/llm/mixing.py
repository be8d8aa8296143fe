"""Mix sources to target weights by copying or leaving out whole documents.

A source's rate is its target over its size. Each document gets the whole part of the
rate as copies, and the fraction is left as words to give away: each document, longest first,
is paired with all the shorter ones of its group together, and words move at random from one
side to the other until one has none or all of its own. No word is lost on the way, so a
source's total stays on target up to its last open document, a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawreport.operators.staging import stage
from rawreport.session import ship_package

WEIGHTS = (5.0, 2.0, 1.0)
MOST = 3.0
#: Documents that are paired off in a row, and open documents that meet in one at the next level.
GROUP, FAN_IN = 2_000, 64

#: Fractions of a word below this are rounding errors.
ROUNDING = 1e-6

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> dict:
    """Words to take from each source, given their sizes.

    Sources in code point order, None last, weigh ``weights`` in turn and share the sum of
    all sizes. A target stops at ``most`` times its source; what is over is shared again
    by weight among the others, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free = float(sum(sizes.values())), [s for s in order if sizes[s] > 0]
    targets = {s: 0.0 for s in order}
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not full:
            targets |= {s: left * weight[s] / total for s in free}
            break
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        free = [s for s in free if s not in full]
    return targets


def settle(words: float, size: float, other_words: float, other_size: float, draw: float) -> float:
    """Words of a document after an exchange with others, until one side has none or all of its own.

    Either side gives, with odds that keep the expected words of both as they are.
    """
    give, take = min(words, other_size - other_words), min(other_words, size - words)
    return words - give if draw * (give + take) < take else words + take


def _pair_off(batches: Iterator[pa.RecordBatch], level: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Settle the documents of each group in order, which leaves one open.

    That one stays open for the next level, or at the last level is rounded at random.
    ``_rest_words`` and ``_rest_size`` are what the documents after each one have in all. What
    they gain or lose is handed out as they come, to each in proportion to what it can take.
    """
    group, draws, owed = None, None, 0.0
    for batch in batches:
        words, sizes, rest_words, rest_sizes = (
            batch.column(c).to_numpy().astype(np.float64) for c in ("_words", "_size", "_rest_words", "_rest_size"))
        extra, is_open = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        for i, g in enumerate(zip(batch.column("_source").to_pylist(), batch.column("_group").to_pylist(), strict=True)):
            if g != group:
                group, draws, owed = g, np.random.default_rng([level, *g]), 0.0
            size, held, rest, rest_size = sizes[i], words[i], max(0.0, rest_words[i]), rest_sizes[i]
            can, others_can = (size - held, rest_size - rest) if owed > 0 else (held, rest)
            share = owed * can / (can + others_can) if can > 0 else 0.0
            held, owed = min(max(held + share, 0.0), size), owed - share
            if rest_size > 0 and ROUNDING < held < size - ROUNDING:
                others = min(max(rest + owed, 0.0), rest_size)
                after = settle(held, size, others, rest_size, draws.random())
                held, owed = after, owed + held - after
            if ROUNDING < held < size - ROUNDING:
                is_open[i] = not last
                extra[i] = last and draws.random() * size < held
            else:
                extra[i] = held > ROUNDING
            words[i] = held
        made = {"_words": words, "_copies": batch.column("_copies").to_numpy() + extra, "_open": is_open}
        yield pa.RecordBatch.from_arrays(
            [pa.array(made[n]) if n in made else batch.column(n) for n in batch.schema.names], batch.schema.names)


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = WEIGHTS, most: float = MOST, keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with how often to copy each row.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``, from 0 to ``most``.
    Long documents are settled first, so a source's copied words miss its target by about one
    of its shortest documents, unless one document is longer than all others of its source
    together. NULL is a source of its own; repeated rows count as different documents; texts without words get no copies. Reruns agree, as chance comes
    from seeds fixed by group. One row per source reaches the driver, no document does.

    Documents are paired in groups of about 2,000, so a large source is dealt to many
    tasks. Each group leaves one open document, and those meet 64 groups at a time.
    """
    ship_package(docs.sparkSession)
    made = ["size", "source_size", "target", "copies"]
    carried = [c for c in (keep or docs.columns) if c not in made]
    size = F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")
    totals = docs.groupBy(source).agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r[0]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, most)
    order = {s: i for i, s in enumerate(targets)}
    plan = docs.sparkSession.createDataFrame(
        [(r[0], order[r[0]], r["size"], targets[r[0]], -(-r["rows"] // GROUP)) for r in totals],
        f"_name {docs.schema[source].dataType.simpleString()}, _source int, source_size long, target double, _groups long")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        docs.select(*carried, F.col(source).alias("_by"), size.alias("size"), F.xxhash64(doc_id).alias("_order"))
        .join(F.broadcast(plan), F.col("_by").eqNullSafe(F.col("_name"))).drop("_by", "_name")
        .withColumn("_rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
        .select(
            *carried, "size", "source_size", "target", "_source", "_order",
            F.pmod("_order", "_groups").alias("_group"), F.floor("_rate").alias("_copies"),
            F.col("size").cast("double").alias("_size"),
            ((F.col("_rate") - F.floor("_rate")) * F.col("size")).alias("_words"), F.lit(True).alias("_open"))
    )
    longest_first = [F.desc("size"), F.asc("_order")]
    group = Window.partitionBy("_source", "_group")
    groups, level, decided = max((-(-r["rows"] // GROUP) for r in totals), default=1), 0, []
    while True:
        last = groups <= 1
        rest = {f"_rest{c}": F.sum(c).over(group) - F.sum(c).over(group.orderBy(*longest_first).rowsBetween(Window.unboundedPreceding, 0))
                for c in ("_words", "_size")}
        rows = stage(
            rows.withColumns(rest).sortWithinPartitions("_source", "_group", *longest_first)
            .mapInArrow(partial(_pair_off, level=level, last=last), rows.withColumns(rest).schema).drop(*rest), "mix")
        decided.append(rows.where("not _open"))
        if last:
            break
        rows = rows.where("_open").withColumn("_group", F.floor(F.col("_group") / FAN_IN))
        groups, level = -(-groups // FAN_IN), level + 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select(*carried, "size", "source_size", "target", F.col("_copies").alias("copies"))
