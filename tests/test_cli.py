"""The command line runs a report and a job end to end."""

import os

from rawreport.__main__ import main, reports
from tests.test_weblog_cases import IPS, LOG


def test_cli_lists_every_report():
    names = reports()
    assert "log_top_browser" in names and "lab_report_strict" in names
    assert all(not n.startswith("_") for n in names)


def test_cli_report_and_log_job(spark, data_root, scratch):
    out = os.path.join(scratch, "top")
    assert main(["report", "log_top_browser", "--data-dir", os.path.join(data_root, "sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() > 0
    d = os.path.join(scratch, "in")
    spark.createDataFrame([(x,) for x in LOG], "data string").write.parquet(os.path.join(d, "log_raw.parquet"))
    spark.createDataFrame([(x,) for x in IPS], "data string").write.parquet(os.path.join(d, "ip_raw.parquet"))
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_db")
    assert main(["log-job", "--data-dir", d, "--detail-table", "cli_db.d", "--report-table", "cli_db.r"], spark) == 0
    assert spark.table("cli_db.r").count() == 4

