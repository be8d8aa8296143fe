"""Small handmade cases for the web-log report, including odd lines."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from rawreport.plans import weblog
from tests.helpers import local_rows

T = "\t"


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "data string")


def log_line(ip, ts, link, ua):
    return T.join([ip, "", "", ts, link, "0", "0", ua])


IPS = ["192.0.2.1\tNorth", "192.0.2.2\tNorth", "192.0.2.3\tSouth", "192.0.2.4", None]
LOG = [
    log_line("192.0.2.1", "20240101000000", "/a", "Opera/9.8 (X11)"),
    log_line("192.0.2.1", "20240101120000", "/b", "Opera/12.0"),
    log_line("192.0.2.1", "20240101235959", "/c", "Opera/12.0"),
    log_line("192.0.2.1", "20240102080000", "/a", "Safari/5.0"),
    log_line("192.0.2.2", "20240229235959", "/a", "Safari/6.0"),
    log_line("192.0.2.3", "20240301000000", "/a", "Chrome/5.0"),
    log_line("192.0.2.3", "20240301000001", "/b", "My Bot/1.0"),
    log_line("192.0.2.4", "20240302000000", "/a", "curl"),
    log_line("192.0.2.9", "20240303000000", "/a", "Opera/9.8"),
]


def report(spark, log, ips):
    return weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(lines(spark, log), lines(spark, ips))))


def test_detail_keeps_matched_lines_with_regions(spark):
    detail = local_rows(weblog.enrich(lines(spark, LOG), lines(spark, IPS)))
    assert sum(detail.values()) == 8
    assert (date(2024, 2, 29), "/a", "Safari/6.0", "North") in detail
    assert (date(2024, 3, 2), "/a", "curl", "") in detail


def test_top_browser_counts_ips_not_hits_and_keeps_ties(spark):
    got = local_rows(report(spark, LOG, IPS))
    assert got == Counter({("North", "Safari"): 1, ("South", "Chrome"): 1, ("South", "My Bot"): 1, ("", "curl"): 1})


def test_ip_listed_twice_multiplies_detail_and_places_visitor_in_smallest_region(spark):
    ips = IPS + ["192.0.2.2\tSouth"]
    assert sum(local_rows(weblog.enrich(lines(spark, LOG), lines(spark, ips))).values()) == 9
    assert local_rows(report(spark, LOG, ips)) == local_rows(report(spark, LOG, IPS))


def test_repeating_lines_leaves_report_unchanged(spark):
    assert local_rows(report(spark, LOG + LOG[:3], IPS)) == local_rows(report(spark, LOG, IPS))


def test_report_ignores_bad_times(spark):
    bad = [log_line("192.0.2.3", "20230229000000", "/x", "Chrome/6.0")]
    assert local_rows(report(spark, LOG + bad, IPS)) == local_rows(report(spark, LOG, IPS))


TIME_CASES = [
    ("20240229235959", True),
    ("20260301000000", True),
    ("20230229000000", False),
    ("20260332000000", False),
    ("20261301000000", False),
    ("20260301240000", False),
    ("20260301236000", False),
    ("20260301235960", False),
    ("202603010000", False),
    ("", False),
    ("2026O301000000", False),
    ("２０２６０３０１０００００", False),
    (" 20260301000000", False),
    ("20260301000000 ", False),
]


def test_request_time_validation(spark):
    df = lines(spark, [log_line(f"10.0.0.{i}", ts, "/a", "x") for i, (ts, _) in enumerate(TIME_CASES)])
    invalid = {r["ts_text"] for r in weblog.invalid_timestamps(df).collect()}
    dates = {r["ip"]: r["dt"] for r in weblog.parse_lines(df).collect()}
    for i, (ts, valid) in enumerate(TIME_CASES):
        assert (ts, ts not in invalid) == (ts, valid)
        assert (ts, dates[f"10.0.0.{i}"] is not None) == (ts, valid)


def test_short_and_null_lines_parse_to_empty_and_null_fields(spark):
    df = lines(spark, ["10.0.0.1\t-", None])
    rows = weblog.parse_lines(df).collect()
    assert rows[0]["ip"] == "10.0.0.1" and rows[0]["link"] == "" and rows[0]["user_agent"] == ""
    assert all(v is None for v in rows[1])


def test_browser_token_rules(spark):
    df = spark.createDataFrame([("My Bot/1.0",), ("curl",), ("",), (" Mozilla/5.0",), ("MOZILLA/4",)], "ua string")
    got = [r[0] for r in df.select(weblog.browser_token("ua")).collect()]
    assert got == ["My Bot", "curl", "", " Mozilla", "MOZILLA"]


def test_match_summary_counts(spark):
    log = LOG + [None, "192.0.2.1\t-", log_line("192.0.2.1", "2024", "/a", "x")]
    row = weblog.match_summary(lines(spark, log), lines(spark, IPS)).first().asDict()
    assert row == {
        "total_lines": 12,
        "null_lines": 1,
        "short_lines": 1,
        "bad_time_lines": 2,
        "matched_lines": 10,
        "detail_rows": 10,
        "empty_region_rows": 1,
    }


def test_overlong_values_count_detail_rows_and_report_browsers(spark):
    long_link = "/" + "x" * 60
    log = LOG + [log_line("192.0.2.4", "20240302000000", long_link, "VeryLongBrowserName/1")] * 2
    ips = IPS + ["192.0.2.4\t" + "R" * 31]
    rep = report(spark, log, ips)
    got = {(r[0], r[1][:5]): (r[2], r[3]) for r in weblog.overlong_values(lines(spark, log), lines(spark, ips), rep).collect()}
    assert got[("link", "/xxxx")] == (61, 4)
    assert got[("region", "RRRRR")] == (31, 3)
    # The IP is placed in its smallest region (the empty one), where the browser ties.
    assert got[("browser", "VeryL")] == (19, 1)


def test_top_ips_keeps_ties_with_the_last_place(spark):
    log = [log_line(f"10.0.0.{i}", "20240101000000", "/", "x") for i in range(25)] * 2
    log += [log_line("10.0.0.99", "20240101000000", "/", "x")] * 5
    got = weblog.top_ips(lines(spark, log), n=20)
    assert got.count() == 26
    assert got.where(F.col("ip") == "10.0.0.99").first()["share"] == pytest.approx(5 / 55)


def test_bad_time_can_fail_the_query_instead_of_giving_null(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    df = lines(spark, LOG + [log_line("192.0.2.1", "20230229000000", "/a", "x")])
    assert weblog.parse_lines(df).where(F.col("dt").isNull()).count() == 1
    with pytest.raises((PySparkException, Py4JJavaError)):
        weblog.enrich(df, lines(spark, IPS), on_bad_time="fail").collect()
    assert weblog.enrich(lines(spark, LOG), lines(spark, IPS), on_bad_time="fail").count() == 8
