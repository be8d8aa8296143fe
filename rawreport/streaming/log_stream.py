"""Streaming web-log jobs: enriched detail, current top browsers and hourly hits.

The IP lookup is a static DataFrame joined to each micro-batch (stream-static join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rawreport.functions import browser_token, field, instant_to_wall_clock, ts14_instant
from rawreport.plans import weblog
from rawreport.streaming.common import Versions, write_batch

LINE_SCHEMA = "data string"
DETAIL_SCHEMA = "dt date, link string, user_agent string, region string"
WINNER_SCHEMA = "region string, browser string"
USAGE_SCHEMA = "region string, browser string, use_count bigint"
HOURLY_SCHEMA = "window_start timestamp_ntz, region string, hits bigint"


def _trigger(writer, available_now: bool, interval: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")


# Lines of one IP are dealt out to so many join tasks in every micro-batch.
LOOKUP_COPIES = 8


def _join_lookup(lines: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """Join ``[ip, line_hash, ...]`` with the lookup, a busy IP's lines in several tasks.

    The lookup is repeated once per salt, and a line's salt follows from its hash.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_COPIES - 1))).alias("salt")
    lookup = weblog.lookup_lines(ip_raw).select("*", salts)
    salted = lines.withColumn("salt", F.pmod("line_hash", F.lit(LOOKUP_COPIES)).cast("int")).drop("line_hash")
    return salted.join(lookup, ["ip", "salt"]).drop("salt")


def start_detail_stream(
    lines: DataFrame,
    ip_raw: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append enriched rows of arriving lines to Parquet files at ``table_path``.

    The file sink records each committed batch in its own log, so after a restart
    every batch lands exactly once.
    """
    parsed = weblog.parse_lines(lines).where(F.col("ip").isNotNull())
    enriched = parsed.join(weblog.lookup_lines(ip_raw), "ip").select(
        "dt", "link", "user_agent", "region"
    )
    writer = enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(table_path)


def start_top_browser_stream(
    lines: DataFrame,
    ip_raw: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the most popular browsers per region current as lines arrive.

    Distinct (IP, browser) pairs are the keys of a streaming aggregation, so each
    micro-batch is combined map-side before its shuffle (a proxy IP's lines collapse
    inside each task) and the state store keeps every pair seen. The aggregation
    records when each pair was first and last seen, both from the batch timestamp,
    which Spark logs and reuses on a replay, so a pair is new in a batch exactly when
    the two are equal. Each batch adds its new pairs to the previous
    (region, browser) counts and writes counts and winners under
    ``result_path/{usage,winners}``, of which only the newest versions are kept;
    ``current_top_browsers`` returns the winners. Repeated or late lines add nothing.
    """
    spark = lines.sparkSession
    dim = weblog.ip_dimension(ip_raw).select("ip", "region")
    usage, winners = Versions(spark, f"{result_path}/usage", USAGE_SCHEMA), Versions(spark, f"{result_path}/winners", WINNER_SCHEMA)
    pairs = (
        lines.select(
            field("data", 1).alias("ip"),
            browser_token(field("data", 8)).alias("browser"),
            F.current_timestamp().alias("seen"),
        )
        .where(F.col("ip").isNotNull())
        .groupBy("ip", "browser")
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first_seen") == F.col("last_seen")).select("ip", "browser")
        delta = (
            fresh.join(dim, "ip").groupBy("region", "browser").agg(F.count(F.lit(1)).alias("use_count"))
        )
        counts = (
            usage.read(batch_id - 1).unionByName(delta)
            .groupBy("region", "browser")
            .agg(F.sum("use_count").cast("bigint").alias("use_count"))
        )
        winners.write(weblog.top_browsers(usage.write(counts, batch_id)), batch_id)

    writer = pairs.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def current_top_browsers(spark: SparkSession, result_path: str) -> DataFrame:
    """``[region, browser]``: the winners that the stream published last."""
    return Versions(spark, f"{result_path}/winners", WINNER_SCHEMA).newest()


def start_hourly_hits_stream(
    lines: DataFrame,
    ip_raw: DataFrame,
    changelog_path: str,
    checkpoint: str,
    lateness: str = "4 days",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Hits per region and hour of request time, accepting lines up to ``lateness`` late.

    Event time is the request time read as UTC. The watermark lets Spark drop the
    state of hours older than the allowance; update mode writes each changed
    (hour, region) count to ``changelog_path/batch_id=N``, and ``read_changelog``
    keeps the latest count per key. Lines with invalid times are left out.
    """
    # Lines are split once, not again for each field and once more for the filter.
    fields = lines.where(F.col("data").isNotNull()).select(F.split("data", "\t").alias("fields"), F.xxhash64("data").alias("line_hash"))
    parsed = fields.select(
        F.get("fields", F.lit(0)).alias("ip"), ts14_instant(F.get("fields", F.lit(3))).alias("event_time"), "line_hash",
    ).where(F.col("event_time").isNotNull())
    counts = (
        _join_lookup(parsed.withWatermark("event_time", lateness), ip_raw)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "region")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(instant_to_wall_clock(F.col("w.start")).alias("window_start"), "region", "hits")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changelog_path, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
