"""Weekly browsers, page errors, lenient rates, test pairs and whole jobs on clean input."""

import os
from collections import Counter
from datetime import date

from rawreport.plans import lab, weblog
from tests.helpers import local_rows
from tests.test_weblog_cases import lines, log_line


def test_weekly_visitors_count_once_and_weeks_begin_on_monday(spark):
    log = lines(spark, [
        log_line("192.0.2.1", "20260301120000", "/a", "Opera/1"), log_line("192.0.2.1", "20260302120000", "/a", "Opera/1"),
        log_line("192.0.2.1", "20260308120000", "/a", "Opera/2"), log_line("192.0.2.2", "20260304000000", "/a", "Safari/1"),
        log_line("192.0.2.1", "bad", "/a", "Opera/1")])
    got = local_rows(weblog.top_browsers_weekly(log, lines(spark, ["192.0.2.1\tR", "192.0.2.2\tR"])))
    assert got == Counter([
        (date(2026, 2, 23), "R", "Opera", 1), (date(2026, 3, 2), "R", "Opera", 1), (date(2026, 3, 2), "R", "Safari", 1),
        (None, "R", "Opera", 1)])


def test_errors_by_page_cuts_queries_and_reads_whole_statuses(spark):
    log = lines(spark, [f"ip\t-\t-\tt\t{link}\t{status}\t1\tua" for link, status in [
        ("/a?x=1", "404"), ("/a", "200"), ("/a?", "500"), ("/b", "4044"), ("", "503")]] + ["ip", None])
    assert local_rows(weblog.errors_by_page(log)) == Counter([
        ("/a", 3, 1, 1, round(2 / 3, 9)), ("/b", 1, 0, 0, 0.0), ("", 2, 0, 1, 0.5)])


def test_abnormal_rates_and_pairs_count_rows_and_patients(spark):
    rows = [(1, "A", lab.HIGH), (1, "A", lab.HIGH), (1, "B", lab.LOW), (2, "A", lab.POSITIVE), (2, "B", lab.NORMAL),
            (3, "B", lab.HIGH), (3, "A", lab.LOW), (3, "C", None), (None, "C", lab.HIGH)]
    df = spark.createDataFrame(rows, "patient_id long, test_id string, verdict string")
    assert local_rows(lab.abnormal_test_pairs(df)) == Counter([("A", "B", 2, 3, 2)])
    assert local_rows(lab.abnormal_rates_lenient(df)) == Counter([
        ("A", 4, 4, 4, 1.0, 1.0), ("B", 3, 2, 2, round(2 / 3, 9), round(2 / 3, 9)), ("C", 2, 2, 1, 1.0, 0.5)])
