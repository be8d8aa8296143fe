"""Shared pieces of the streaming jobs: sources, per-batch sinks and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rawreport.sources import files

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` under ``path`` (without the batch id)."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path).drop(BATCH_COLUMN)


class Versions:
    """A table that each micro-batch replaces, kept under a folder with a version per batch.

    A batch builds its version from the one before, which every batch leaves behind, so a batch
    that is run again gives the same. Of the versions written through this object only the
    newest ``KEPT`` stay; those of earlier runs are left alone.
    """

    KEPT = 3

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: list[int] = []

    def _version(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def read(self, batch_id: int) -> DataFrame:
        """The table as this batch left it; empty before the first batch."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store ``rows`` as the version of this batch and return them as stored."""
        write_batch(rows, self.path, batch_id)
        self._written = [b for b in self._written if b != batch_id] + [batch_id]
        while len(self._written) > self.KEPT:
            files.remove(self.spark, self._version(self._written.pop(0)))
        return self.read(batch_id)

    def newest(self) -> DataFrame:
        """The newest version that is complete."""
        found = [int(n.split("=")[1]) for n in files.names(self.spark, self.path) if n.startswith(f"{BATCH_COLUMN}=")]
        done = (b for b in sorted(found, reverse=True) if files.exists(self.spark, f"{self._version(b)}/_SUCCESS"))
        return self.read(next(done, -1))


def read_changelog(spark: SparkSession, path: str, schema: str, key: list[str], value: str) -> DataFrame:
    """Latest value per key from update-mode rows written by ``write_batch``."""
    df = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path)
    return df.groupBy(*key).agg(F.max_by(value, BATCH_COLUMN).alias(value))


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query (e.g. an ``availableNow`` run) and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
