"""How a chain of document filters behaves in every order the filters can be applied in.

Each document is reduced to a mask of the filters it fails, and each part of the corpus to how
many documents have each mask. These counts are the leaves of a decision diagram with a
level per filter. Exchanging two neighbouring levels turns one order of the filters into
another, and the path on which no filter fails tells what each step removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawreport.operators.staging import stage
from rawreport.session import ship_package

#: Filters by letter; the last one removes repeated texts and needs the whole table.
FILTERS = "ABCDE"
COUNTS = ["n", "good", "toxic"]
#: Parts whose diagrams are held in memory at once.
PARTS = 256
STEP_COLUMNS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failures(text: Column) -> list[Column]:
    """Whether a text fails for being short, repetitive, in capitals or full of signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n = F.size(words)
    return [
        n < 50,
        100 * F.size(F.array_distinct(words)) < 65 * n,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def plain_changes(n: int) -> Iterator[int]:
    """Levels to exchange with their next one, in turn, so that ``n`` levels take all orders."""
    if n < 2:
        return
    down = True
    inner = plain_changes(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        at = next(inner, None)
        if at is None:
            return
        yield at + down  # the travelling level stands first after a way down, else last
        down = not down


class Diagram:
    """Decision diagrams of many parts side by side, weighted by counts.

    ``levels[k]`` holds the weights of the nodes after ``k`` decisions, shaped
    ``(parts, 2, ..., 2, counts)``: each decision is an axis, 0 for passing and 1 for failing.
    """

    def __init__(self, leaves: np.ndarray, order: str):
        self.order, self.levels = order, [leaves]
        for _ in order:
            self.levels.insert(0, self.levels[0].sum(axis=-2))

    def exchange(self, at: int) -> None:
        """Exchange levels ``at`` and ``at + 1``; only the nodes between and below them change."""
        first, second = self.order[at : at + 2]
        self.order = self.order[:at] + second + first + self.order[at + 2 :]
        for k in range(at + 2, len(self.levels)):
            self.levels[k] = self.levels[k].swapaxes(at + 1, at + 2)
        self.levels[at + 1] = self.levels[at + 2].sum(axis=-2)

    def steps(self) -> np.ndarray:
        """``(parts, steps, 2, counts)``: what passes and fails at each node of the all-pass path."""
        found = []
        for level in self.levels[1:]:
            node = level.reshape(len(level), -1, 2, level.shape[-1])
            found.append(node[:, 0])
        return np.stack(found, axis=1)


def _audit(frames: Iterator[pd.DataFrame], filters: str) -> Iterator[pd.DataFrame]:
    n = len(filters)
    for frame in (f.iloc[at : at + PARTS] for f in frames for at in range(0, len(f), PARTS)):
        parts = len(frame)
        leaves = np.zeros((parts, 1 << n, len(COUNTS)), np.int64)
        for i, masks in enumerate(frame["masks"]):
            for m in masks:
                leaves[i, m["mask"]] = [m[c] for c in COUNTS]
        # The first filter is the highest bit of a mask, so the axes follow the filters.
        diagram = Diagram(leaves.reshape(parts, *[2] * n, len(COUNTS)), filters)
        bits = {f: 1 << (n - 1 - i) for i, f in enumerate(filters)}
        masks = np.arange(1 << n)
        fails = {f: leaves[:, (masks & b) > 0, 0].sum(axis=1) for f, b in bits.items()}
        orders, steps = [diagram.order], [diagram.steps()]
        for at in plain_changes(n):
            diagram.exchange(at)
            orders.append(diagram.order)
            steps.append(diagram.steps())
        removed = {f: sum(s[:, o.index(f), 1, 0] for o, s in zip(orders, steps, strict=True)) for f in filters}
        for order, found in zip(orders, steps, strict=True):
            for k, f in enumerate(order):
                yield pd.DataFrame({
                    "part": frame["part"], "filter_order": order, "step": np.int32(k + 1), "kept": found[:, k, 0, 0],
                    "removed": found[:, k, 1, 0], "redundant": fails[f] - found[:, k, 1, 0], "unique_fails": leaves[:, bits[f], 0],
                    "good_lost": found[:, k, 1, 1], "toxic_lost": found[:, k, 1, 2], "shapley": removed[f]})


def audit_filters(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What each filter removes at each step, for every part and every order of the filters.

    ``labels`` has ``[doc_id, quality, toxic]``. A row per part, ``filter_order`` and ``step``:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but are gone
    already), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``, what its filter removes over all orders together.

    A NULL text is empty and a NULL part is ''. A text is repeated if a smaller id has the same
    one, NULL being the smallest id; rows that share the smallest id all count as first. A
    document labelled several times counts as good or toxic if any of its labels says so. An
    empty table gives no rows. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    mask = sum((F.when(fails, 1 << (len(FILTERS) - 1 - i)).otherwise(0) for i, fails in enumerate(failures(content))), F.lit(0))
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        mask.cast("int").alias("mask"), F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"))
    judged = stage(
        rows.join(known, "doc_id", "left").select(
            "doc_id", "part", "mask", "digest", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))),
        "judged")
    # All documents count as repeated at first; then those with the smallest id of their text move over.
    first = judged.withColumn("_rank", F.rank().over(Window.partitionBy("digest").orderBy("doc_id"))).where("_rank = 1")
    moves = F.explode(F.array(F.struct(F.col("mask"), F.lit(1).alias("n")), F.struct((F.col("mask") + 1).alias("mask"), F.lit(-1).alias("n"))))
    changes = judged.select("part", (F.col("mask") + 1).alias("mask"), F.lit(1).alias("n"), "good", "toxic").unionByName(
        first.select("part", moves.alias("m"), "good", "toxic").select(
            "part", "m.mask", "m.n", *((F.col("m.n") * F.col(c)).alias(c) for c in ("good", "toxic"))))
    counts = changes.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("masks"))
    return parts.mapInPandas(partial(_audit, filters=FILTERS), STEP_COLUMNS)
