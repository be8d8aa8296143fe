"""Streaming jobs fed in several arrivals with restarts equal their batch reports."""

import os

import pytest
from pyspark.sql import functions as F

from rawreport.plans import lab, weblog
from rawreport.sources.files import names
from rawreport.streaming import lab_stream, log_stream
from rawreport.streaming.common import file_stream, read_batches, read_changelog, run
from tests.helpers import local_rows
from tests.test_lab_cases import inputs as lab_inputs
from tests.test_weblog_cases import IPS, LOG, lines, log_line


def arrive(spark, df, folder, parts):
    """Write ``df`` split into ``parts`` files, returning the file paths in order."""
    staging = folder + "_staging"
    df.repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def feed_and_restart(spark, df, root, start, parts=3):
    src = os.path.join(root, "src")
    os.makedirs(src)
    for f in arrive(spark, df, src, parts):
        os.link(f, os.path.join(src, os.path.basename(f)))
        run(start(src))
    run(start(src))


def test_detail_stream_equals_batch_detail(spark, scratch):
    log = LOG * 2 + [None, log_line("192.0.2.3", "bad", "/q", "X/1")]
    ips = lines(spark, IPS)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    feed_and_restart(spark, lines(spark, log), scratch, lambda src: log_stream.start_detail_stream(
        file_stream(spark, src, log_stream.LINE_SCHEMA, 1), ips, out, ck))
    got = spark.read.schema(log_stream.DETAIL_SCHEMA).parquet(out)
    assert local_rows(got) == local_rows(weblog.enrich(lines(spark, log), ips))


def test_top_browser_stream_equals_batch_report(spark, scratch):
    log = LOG + LOG[:4]
    ips = lines(spark, IPS)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    feed_and_restart(spark, lines(spark, log), scratch, lambda src: log_stream.start_top_browser_stream(
        file_stream(spark, src, log_stream.LINE_SCHEMA, 1), ips, out, ck))
    want = weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(lines(spark, log), ips)))
    assert local_rows(log_stream.current_top_browsers(spark, out)) == local_rows(want)


def test_hourly_stream_counts_late_lines_within_allowance(spark, scratch):
    def at(ts, ip="192.0.2.1"):
        return log_line(ip, ts, "/a", "Opera/1")

    # Arrivals in order; the third holds a line three days late (counted) and the
    # fourth a line ten days behind the newest time seen (may be dropped).
    arrivals = [
        [at("20240305100000"), at("20240305101500"), at("20240305113000", "192.0.2.3")],
        [at("20240306090000"), at("bad"), at("20240306093000", "192.0.2.9")],
        [at("20240303090000"), at("20240306095959", "192.0.2.4")],
        [at("20240225000000")],
    ]
    ips = lines(spark, IPS)
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    for i, batch in enumerate(arrivals):
        lines(spark, batch).coalesce(1).write.parquet(os.path.join(scratch, f"stage{i}"))
        part = [f for f in os.listdir(os.path.join(scratch, f"stage{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch, f"stage{i}", part), os.path.join(src, f"{i:03d}-{part}"))
        run(log_stream.start_hourly_hits_stream(file_stream(spark, src, log_stream.LINE_SCHEMA), ips, out, ck))
    got = local_rows(read_changelog(spark, out, log_stream.HOURLY_SCHEMA, ["window_start", "region"], "hits")
                     .select("window_start", "region", "hits"))
    on_time = lines(spark, [line for batch in arrivals[:3] for line in batch])
    want = local_rows(
        on_time.select(weblog.field("data", 1).alias("ip"),
                       F.date_trunc("hour", weblog.parse_ts14(weblog.field("data", 4))).alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .join(weblog.lookup_lines(ips), "ip")
        .groupBy("window_start", "region").agg(F.count(F.lit(1)).alias("hits"))
    )
    assert got == want


def test_decode_stream_splits_quarantine_once(spark, scratch):
    res, tst, _ = lab_inputs(spark)
    res = res.unionByName(spark.createDataFrame([(9, "GLU", "N/A"), (9, "GLU", None)], res.schema))
    dec, quar, ck = (os.path.join(scratch, n) for n in ("dec", "quar", "ck"))
    feed_and_restart(spark, res, scratch, lambda src: lab_stream.start_decode_stream(
        file_stream(spark, src, lab_stream.RESULT_SCHEMA, 1), tst, dec, quar, ck))
    q = read_batches(spark, quar, lab_stream.DECODED_SCHEMA)
    d = read_batches(spark, dec, lab_stream.DECODED_SCHEMA)
    assert q.count() == 2 and q.where(F.col("verdict") != lab.INVALID).count() == 0
    assert local_rows(q.unionByName(d)) == local_rows(lab.decode_strict(res, tst))


def test_top_browser_stream_keeps_few_versions(spark, scratch):
    ips = lines(spark, IPS)
    src, out, ck = (os.path.join(scratch, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    for i, f in enumerate(arrive(spark, lines(spark, LOG * 3), src, 8)):
        os.link(f, os.path.join(src, f"{i}.parquet"))
    run(log_stream.start_top_browser_stream(file_stream(spark, src, log_stream.LINE_SCHEMA, 1), ips, out, ck))
    assert len(names(spark, f"{out}/usage")) == len(names(spark, f"{out}/winners")) == 3
    want = weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(lines(spark, LOG), ips)))
    assert local_rows(log_stream.current_top_browsers(spark, out)) == local_rows(want)
    # A version that was not finished is not read.
    os.makedirs(os.path.join(out, "winners", "batch_id=99"))
    assert local_rows(log_stream.current_top_browsers(spark, out)) == local_rows(want)


@pytest.mark.parametrize("rows_per_split", [1_000_000, 5])
def test_lenient_report_stream_holds_rows_until_patients_qualify(spark, scratch, rows_per_split):
    res, tst, pat = lab_inputs(spark)
    # A number for an unknown test must not stop the stream, and one patient has most of the results.
    more = [(1, "ZZZ", "5"), (None, "GLU", "9")] + [(1, "GLU", str(i % 13)) for i in range(80)]
    res = res.unionByName(spark.createDataFrame(more, res.schema))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    feed_and_restart(spark, res, scratch, lambda src: lab_stream.start_lenient_report_stream(
        file_stream(spark, src, lab_stream.RESULT_SCHEMA, 1), tst, pat, out, ck, rows_per_split=rows_per_split), parts=4)
    assert local_rows(lab_stream.read_lenient_report(spark, out)) == local_rows(lab.report_lenient(res, tst, pat))
