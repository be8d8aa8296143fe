"""A log that arrives in deliveries, and two tables that readers always find in step.

Each run stores the rows of one delivery under a name of its own, which readers do not see
yet. One last write adds the run to the list of finished ones. Readers use two views over
that list, so both tables change at the same moment, and a run that breaks off changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawreport.functions import browser_token, field
from rawreport.plans import weblog
from rawreport.plans.log_jobs import validate_detail
from rawreport.sources import append, check_widths, create_if_missing, stage


class LogStore:
    """The log tables of a database: views ``log_detail`` and ``log_report`` for readers.

    Behind them lie ``detail_rows`` and ``report_rows``, ``visitors`` (the distinct IP and browser
    pairs of each delivery, so that a report never reads earlier logs again) and
    ``finished_runs``. Only one run may write at a time.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        for table, columns in (
            ("detail_rows", weblog.DETAIL_DDL), ("report_rows", weblog.REPORT_DDL), ("visitors", "ip STRING, browser STRING"),
        ):
            create_if_missing(spark, self._name(table), f"{columns}, run STRING", "run")
        create_if_missing(spark, self._name("finished_runs"), "run STRING, delivery STRING, number BIGINT")
        runs = self._name("finished_runs")
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {self._name('log_detail')} AS
            SELECT dt, link, user_agent, region FROM {self._name('detail_rows')} WHERE run IN (SELECT run FROM {runs})""")
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {self._name('log_report')} AS
            SELECT region, browser FROM {self._name('report_rows')} WHERE run = (SELECT max_by(run, number) FROM {runs})""")

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def detail(self) -> DataFrame:
        """Enriched rows of all finished deliveries."""
        return self.spark.table(self._name("log_detail"))

    def report(self) -> DataFrame:
        """The most popular browsers per region over all finished deliveries."""
        return self.spark.table(self._name("log_report"))

    def add(self, log_raw: DataFrame, ip_raw: DataFrame, delivery: str) -> bool:
        """Take in one delivery; return False, changing nothing, if it was taken in before.

        Fails before any write if an enriched row has an invalid time or a value over its
        width, or a report row is too wide. A run that broke off is simply started again.
        """
        finished = self.spark.table(self._name("finished_runs"))
        if not finished.where(F.col("delivery") == delivery).isEmpty():
            return False
        run = uuid.uuid4().hex
        per_ip = stage(weblog.line_stats(log_raw), "log_lines_per_ip")
        validate_detail(log_raw, ip_raw, per_ip=per_ip)
        pairs = stage(
            log_raw.where(F.col("data").isNotNull())
            .select(field("data", 1).alias("ip"), browser_token(field("data", 8)).alias("browser")).distinct(), "visitors")
        earlier = self.spark.table(self._name("visitors")).join(finished, "run", "left_semi").select("ip", "browser")
        regions = weblog.ip_dimension(ip_raw).select("ip", "region")
        visitors = earlier.unionByName(pairs).distinct().join(regions, "ip")
        report = stage(weblog.top_browsers(weblog.browser_usage(visitors)), "log_report")
        check_widths(report, weblog.REPORT_WIDTHS, "report rows")

        detail = weblog.enrich(log_raw, ip_raw, ip_sizes=per_ip.select("ip", "n"))
        for rows, table in ((detail, "detail_rows"), (report, "report_rows"), (pairs, "visitors")):
            self._store(rows.withColumn("run", F.lit(run)), table)
        number = finished.agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
        done = self.spark.createDataFrame([(run, delivery, number)], "run string, delivery string, number long")
        self._store(done.coalesce(1), "finished_runs")
        return True

    def _store(self, rows: DataFrame, table: str) -> None:
        append(self.spark, rows, self._name(table))
