"""Sinks on handmade rows: write modes, width checks, gates, workbooks, JDBC, text."""

import io
import os
import tracemalloc
import uuid
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rawreport.plans import weblog
from rawreport.sources import fresh_database, read_line_folders
from tests.helpers import local_rows
from tests.test_weblog_cases import IPS, LOG, lines, log_line


def log_inputs(spark, log=LOG, ips=IPS):
    return lines(spark, log), lines(spark, ips)


def test_detail_partitioned_by_day_reads_single_days(spark):
    db = fresh_database(spark, "t")
    log = LOG + [log_line("192.0.2.1", "bad", "/z", "Opera/1")]
    table = f"{db}.by_day"
    from rawreport.sources import write_partitioned

    write_partitioned(weblog.enrich(*log_inputs(spark, log)), table, "dt")
    write_partitioned(weblog.enrich(*log_inputs(spark, log)), table, "dt")
    assert spark.table(table).count() == 9
    assert spark.table(table).where(F.col("dt") == "2024-01-01").count() == 3
    assert spark.table(table).where(F.col("dt").isNull()).count() == 1


def test_partitioned_write_gives_few_files(spark):
    from rawreport.sources import write_partitioned

    db = fresh_database(spark, "t")
    df = spark.range(0, 4000, 1, 16).select((F.col("id") % 10).alias("day"), "id")
    write_partitioned(df, f"{db}.days", "day")
    assert len(spark.table(f"{db}.days").inputFiles()) <= 20 and spark.table(f"{db}.days").count() == 4000


def test_text_folders_keep_lines_byte_for_byte(spark, scratch):
    # Made-up lines: tabs, a carriage return inside a line, an empty line, Cyrillic.
    values = ["a\tb\tc", "x\ry", "", "  Регион  ", "last"]
    folder = os.path.join(scratch, "txt")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(v + "\n" for v in values[:3]))
    with open(os.path.join(folder, "two.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(v + "\n" for v in values[3:]))
    got = local_rows(read_line_folders(spark, {"log_raw": folder}))
    assert got == Counter({("log_raw", v): 1 for v in values})
