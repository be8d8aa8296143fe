"""The shared scratch folder and staged (written once, read back) intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark removes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only on a local master, and only when the setting is missing, a fresh folder is
    made and set as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="rawreport-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


#: The tables staged within each ``temporary_tables`` that is open, the innermost last.
_open: ContextVar[tuple[list[str], ...]] = ContextVar("temporary_tables", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged within the block at its end, except those staged as ``lasting``.

    What leaves the block must not depend on the others, as DataFrames read them only when used.
    """
    from rawreport.sources import files  # that package imports this module

    made: list[str] = []
    token = _open.set((*_open.get(), made))
    try:
        yield
    finally:
        _open.reset(token)
        for path in made:
            files.remove(spark, path)


def stage(df: DataFrame, name: str = "stage", compression: str = "snappy", lasting: bool = False) -> DataFrame:
    """Write ``df`` once to a new Parquet folder under the scratch root and read it back.

    Used where one result feeds several actions (a check and one or more writes): the
    plan runs a single time, the lineage is cut, and a lost executor costs no
    recomputation, unlike ``persist``. Unlike ``checkpoint()`` on an uncached plan it
    does not compute the rows twice. The files that Spark shuffled for it are removed as
    soon as the table is written, not when the driver next collects garbage. ``lasting`` tables outlive the innermost block
    of ``temporary_tables``.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    for made in _open.get()[: -1 if lasting else None][-1:]:
        made.append(path)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
