"""Table, text and catalog I/O at the edges of the reports.

Writes go through the session catalog (``CREATE TABLE ... USING parquet`` and
``insertInto``) so column widths declared as ``VARCHAR(n)`` are part of the table.
Spark's own width check trims trailing spaces before it compares, so
``check_widths`` runs first and fails on any value longer than its width, before
anything is written.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawreport.functions import char_count
from rawreport.operators import GateError
from rawreport.operators.staging import scratch_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``[data]``: one row per line of the text files under ``path``.

    Lines end only at a line feed, so carriage returns and tabs stay part of the
    text; nothing is trimmed or split further.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "data")


def local_path(uri: str) -> str:
    """POSIX path of a ``file:`` URI or plain path, for code that writes files itself.

    Such code needs a folder that every executor sees under the same path (a shared
    mount on a cluster); other schemes are refused.
    """
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        return "/" + rest.lstrip("/")
    if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", uri):
        raise ValueError(f"{uri} is not a filesystem path visible to executors")
    return uri


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty database under the scratch root and return its name."""
    name = re.sub(r"[^a-z0-9_]", "_", f"{prefix}_{uuid.uuid4().hex[:10]}".lower())
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_root(spark)}/{name}.db'")
    return name


def create_if_missing(spark: SparkSession, table: str, ddl: str, partitioned_by: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS table (ddl) USING parquet``."""
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{part}")


def check_widths(df: DataFrame, widths: Mapping[str, int], what: str = "rows") -> None:
    """Fail with ``GateError`` if any value is longer than its width in characters.

    One aggregate job counts the offending values of every column together.
    """
    counts = df.agg(
        *(F.count(F.when(char_count(c) > w, 1)).alias(c) for c, w in widths.items())
    ).first()
    bad = {c: counts[c] for c in widths if counts[c]}
    if bad:
        detail = ", ".join(f"{c} > {widths[c]}: {n}" for c, n in bad.items())
        raise GateError(f"{what} have values longer than their column width ({detail})", sum(bad.values()))


def _positional(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    cols = spark.table(table).columns
    return df.select(*cols)


def append(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by name."""
    _positional(spark, df, table).write.insertInto(table)


def replace(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the contents of an existing table with ``df``."""
    _positional(spark, df, table).write.insertInto(table, overwrite=True)


def save_if_missing(df: DataFrame, table: str) -> bool:
    """Save ``df`` as ``table`` only if no such table exists; return whether it wrote."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return False
    df.write.mode("ignore").format("parquet").saveAsTable(table)
    return True


def write_partitioned(df: DataFrame, table: str, column: str) -> None:
    """Replace ``table`` with ``df`` partitioned by ``column`` (NULL has its own partition).

    Rows are first gathered by partition value, so each gets a few files, not one from every
    task; values with very many rows are still spread over several tasks.
    """
    (
        df.hint("rebalance", column).write.mode("overwrite")
        .format("parquet")
        .partitionBy(column)
        .saveAsTable(table)
    )


def replace_days(rows: DataFrame, table: str, column: str, days: Collection[date]) -> None:
    """Replace the rows of these days in a table partitioned by the date ``column``.

    ``rows`` holds rows of these days only. All other partitions stay as they are stored. A day
    without new rows ends up empty.
    """
    spark = rows.sparkSession
    written = {r[0] for r in rows.select(column).distinct().collect()}
    if not written <= set(days):
        raise ValueError(f"rows of other days than those to replace: {sorted(map(str, written - set(days)))[:5]}")
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        replace(spark, rows.hint("rebalance", column), table)
    finally:
        spark.conf.set(setting, before)
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != column)
    for day in sorted(set(days) - written):
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({column} = DATE '{day}') SELECT {nothing} WHERE false")


def read_line_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """``[source_table, data]``: the lines of every text file of each named folder."""
    frames = [read_lines(spark, path).select(F.lit(name).alias("source_table"), "data") for name, path in folders.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
