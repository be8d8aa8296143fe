"""Generic relational building blocks used by the reports.

Each operator is a plain composition of DataFrame calls so Catalyst can push filters
and prune columns through it. None of them collects data to the driver beyond a
bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class GateError(RuntimeError):
    """Raised when a validation gate finds rows that must not be there."""

    def __init__(self, message: str, count: int):
        super().__init__(f"{message}: {count} row(s)")
        self.count = count


HOT_KEY_ROWS = 1_000_000
# Keys are split so coarsely that at most this many are hot, however large the input.
HOT_KEYS = 10_000

# A number that rows got where they were read, to deal the rows of a hot key out by.
ROW_NUMBER = "_row_number"


def number_rows(rows: DataFrame) -> DataFrame:
    """Give rows the number by which ``split_hot_keys_join`` deals them out.

    Call it on a table as read: there a task that runs again numbers its rows alike.
    """
    return rows.withColumn(ROW_NUMBER, F.monotonically_increasing_id())


def row_number_of(rows: DataFrame) -> list[str]:
    """The row number as a list of columns to carry along, empty if ``rows`` has none."""
    return [ROW_NUMBER] if ROW_NUMBER in rows.columns else []


def split_hot_keys_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    sizes: DataFrame,
    how: str = "inner",
    rows_per_split: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Equi-join on ``key`` that spreads the rows of hot keys over several tasks.

    ``sizes`` gives ``[key, n]``, the number (or an upper bound) of ``big`` rows per
    key, typically from an aggregate the plan computes anyway. A key with more than
    ``rows_per_split`` rows, or a ten-thousandth of all if that is more, is hot: its
    ``big`` rows get a salt and its ``small`` rows are repeated once per salt, so each
    (key, salt) pair is one ordinary join task. Every row is kept, and at most 10,000 hot
    keys are broadcast. The salt follows from the row number that ``number_rows`` gave, or
    else from the row's values, so a task that runs again deals its rows out alike.
    ``how`` is ``inner`` or ``left_semi``.
    """
    out_cols = [c for c in big.columns if c != ROW_NUMBER]
    if how != "left_semi":
        out_cols += [c for c in small.columns if c != key]
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    per_split = max(rows_per_split, -(-total // HOT_KEYS))
    hot = F.broadcast(
        sizes.where(F.col("n") > per_split).select(key, F.ceil(F.col("n") / per_split).cast("int").alias("_splits"))
    )
    number = F.col(ROW_NUMBER) if row_number_of(big) else F.xxhash64(*big.columns)
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.pmod(number, F.col("_splits")).cast("int"))
    ).drop("_splits")
    salted_small = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_splits").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_splits") - 1)
            )
        ),
    ).drop("_splits")
    return salted_big.join(salted_small, [key, "_salt"], how).select(*out_cols)


def keep_groups(
    rows: DataFrame,
    key: str,
    min_count: int,
    counted: Column | None = None,
    rows_per_split: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Rows whose non-NULL ``key`` occurs at least ``min_count`` times.

    ``counted`` optionally restricts which rows count (all rows are still returned).
    The count is a partial (map-side) aggregate, staged once (one row per kept key)
    and joined back with a left-semi join. The counts also tell which keys are hot,
    and ``split_hot_keys_join`` spreads their rows over several tasks, so a key
    holding a large share of the rows never has to fit in one task.
    """
    from rawreport.operators.staging import stage

    flag = F.lit(1) if counted is None else F.when(counted, 1)
    counts = stage(
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.count(flag).alias("_n"))
        .where(F.col("_n") >= min_count)
        .select(key, "n"),
        "group_sizes",
    )
    return split_hot_keys_join(number_rows(rows), counts.select(key), key, counts, "left_semi", rows_per_split)


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Column,
    rank_name: str = "rank",
) -> DataFrame:
    """Add ``rank`` (1 + number of rows in the group with a strictly better ``order``)."""
    w = Window.partitionBy(*group).orderBy(order)
    return df.withColumn(rank_name, F.rank().over(w))


def top_with_ties(df: DataFrame, group: Sequence[str], order: Column) -> DataFrame:
    """Rows ranked first in their group, ties kept (planned as a window group limit)."""
    return top_per_group(df, group, order, "_rank").where(F.col("_rank") == 1).drop("_rank")


def require_empty(bad_rows: DataFrame, message: str) -> None:
    """Validation gate: raise ``GateError`` if ``bad_rows`` has any row.

    Runs as its own action over the whole input, so later filters cannot hide a bad
    row and column pruning cannot skip the check.
    """
    if not bad_rows.isEmpty():
        raise GateError(message, bad_rows.count())


def copies_of(df: DataFrame, columns: Sequence[str], min_copies: int = 2) -> DataFrame:
    """Distinct ``columns`` tuples occurring at least ``min_copies`` times, NULLs equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= min_copies)
    )


def multiset_difference(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    left_name: str,
    right_name: str,
) -> DataFrame:
    """Distinct tuples whose number of copies differs between two inputs.

    Both sides are tagged and counted in one aggregation over their union, which
    groups NULLs together (null-safe), instead of a full outer join.
    """
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return (
        tagged.groupBy(*columns)
        .agg(F.sum("_l").cast("bigint").alias(left_name), F.sum("_r").cast("bigint").alias(right_name))
        .where(F.col(left_name) != F.col(right_name))
    )
