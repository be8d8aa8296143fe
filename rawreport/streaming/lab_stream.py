"""Streaming laboratory jobs: strict decoding with a quarantine, and the lenient report.

The catalogue and contacts are static DataFrames joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rawreport.operators import HOT_KEY_ROWS, number_rows, split_hot_keys_join
from rawreport.operators.staging import stage
from rawreport.plans import lab
from rawreport.streaming.common import Versions, read_batches, write_batch

RESULT_SCHEMA = "patient_id bigint, test_id string, value string"
DECODED_SCHEMA = (
    "patient_id bigint, test_id string, test_name string, value string, "
    "min_value double, max_value double, verdict string"
)
REPORT_SCHEMA = "phone string, name string, test string, verdict string"
# Results, bad results and results of the last batch per patient, and results not reported yet.
COUNT_SCHEMA = "patient_id bigint, n_results bigint, n_bad bigint, n_new bigint"
HELD_SCHEMA = "patient_id bigint, test_id string, verdict string"


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")


def start_decode_stream(
    results: DataFrame,
    tests: DataFrame,
    decoded_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify arriving results the strict way; INVALID rows go to the quarantine.

    Each batch is split once (persisted) into ``quarantine_path/batch_id=N`` and
    ``decoded_path/batch_id=N``.
    """
    classified = lab.decode_strict(results, tests)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            invalid = F.col("verdict") == lab.INVALID
            write_batch(batch.where(invalid), quarantine_path, batch_id)
            write_batch(batch.where(~invalid), decoded_path, batch_id)
        finally:
            batch.unpersist()

    writer = classified.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_lenient_report_stream(
    results: DataFrame,
    tests: DataFrame,
    patients: DataFrame,
    result_path: str,
    checkpoint: str,
    min_results: int = 2,
    min_bad: int = 2,
    rows_per_split: int = HOT_KEY_ROWS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Add the lenient report's rows to ``result_path/report`` as patients qualify.

    The stream never fails: a number for an unknown test is a bad result with a NULL
    verdict. Each micro-batch first counts its results per patient, combined before the
    shuffle, and adds them to the counts so far. Its abnormal results and those still held
    are then joined once with the patients. The results of a patient who qualifies by now
    are reported, each once per contact row, and the rest are held on; a patient who does not
    qualify has very few. Patients with more than ``rows_per_split`` results in a batch are
    split over several tasks. ``read_lenient_report`` returns the report.

    Counts and held results are tables with a version per batch. Writing them takes time in
    proportion to the number of patients, so batches should not be too small.
    """
    spark = results.sparkSession
    classified = lab.classify_lenient(lab.normalize_lenient(results.where(F.col("patient_id").isNotNull())), tests)
    counts = Versions(spark, f"{result_path}/counts", COUNT_SCHEMA)
    held = Versions(spark, f"{result_path}/held", HELD_SCHEMA)
    contacts = patients.select(F.col("id").cast("bigint").alias("patient_id"), "phone", "name")

    def advance(batch: DataFrame, batch_id: int) -> None:
        rows = stage(batch.select("patient_id", "test_id", "verdict"), "classified")
        arrived = rows.groupBy("patient_id").agg(
            F.count(F.lit(1)).alias("n_results"), F.count(F.when(lab.is_bad_lenient(F.col("verdict")), 1)).alias("n_bad"),
            F.count(F.lit(1)).alias("n_new"))
        before = counts.read(batch_id - 1).withColumn("n_new", F.lit(0).cast("bigint"))
        totals = counts.write(
            before.unionByName(arrived).groupBy("patient_id").agg(*(F.sum(c).alias(c) for c in ("n_results", "n_bad", "n_new"))), batch_id)

        ready = (F.col("n_results") >= min_results) & (F.col("n_bad") >= min_bad)
        known = totals.where(ready & (F.col("n_new") > 0)).join(contacts, "patient_id").select(
            "patient_id", "phone", "name", F.lit(True).alias("ready")
        ).unionByName(totals.where(~ready).select("patient_id", F.lit(False).alias("ready")), allowMissingColumns=True)
        open_rows = number_rows(held.read(batch_id - 1).unionByName(rows.where(F.col("verdict").isin(*lab.ABNORMAL))))
        sizes = totals.where("n_new > 0").select("patient_id", F.col("n_new").alias("n"))
        placed = stage(split_hot_keys_join(open_rows, known, "patient_id", sizes, rows_per_split=rows_per_split), "placed")
        write_batch(
            placed.where("ready").select("phone", "name", F.col("test_id").alias("test"), "verdict"), f"{result_path}/report", batch_id)
        held.write(placed.where("not ready").select("patient_id", "test_id", "verdict"), batch_id)

    writer = classified.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_lenient_report(spark: SparkSession, result_path: str) -> DataFrame:
    """``[phone, name, test, verdict]``: all rows that the lenient stream has reported."""
    return read_batches(spark, f"{result_path}/report", REPORT_SCHEMA)
