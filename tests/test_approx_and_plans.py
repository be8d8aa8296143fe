"""Approximate answers stay within their error bounds; plans stay JVM-side and pruned."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rawreport.plans import lab, lab_queries, log_queries, weblog
from rawreport.sources import read_table


def within(estimate, exact):
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.15 * exact


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_visitors_per_region_and_browser(spark, sf):
    exact = {(r[0], r[1]): r[2] for r in log_queries.log_browser_usage(spark, sf).collect()}
    approx = {(r[0], r[1]): r[2] for r in log_queries.log_approx_distinct_visitors(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def test_approx_patients_per_test(spark, sf):
    res = read_table(spark, sf, "lab_results")
    exact = {
        r[0]: r[1]
        for r in res.where(F.col("patient_id").isNotNull()).groupBy("test_id").agg(F.count_distinct("patient_id")).collect()
    }
    approx = {r[0]: r[1] for r in lab_queries.lab_approx_patients_per_test(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_visitor_activity_percentiles_are_actual_counts_near_their_rank(spark, sf):
    log_raw, ip_raw = read_table(spark, sf, "log_raw"), read_table(spark, sf, "ip_raw")
    per_ip = (
        log_raw.select(weblog.field("data", 1).alias("ip")).where(F.col("ip").isNotNull())
        .groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
        .join(weblog.ip_dimension(ip_raw).select("ip", "region"), "ip")
    )
    counts = {}
    for r in per_ip.collect():
        counts.setdefault(r["region"], []).append(r["n"])
    for row in log_queries.log_visitor_activity_percentiles(spark, sf).collect():
        vals = counts[row["region"]]
        assert row["n_ips"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, row[name], q)


def test_value_percentiles_are_actual_values_near_their_rank(spark, sf):
    conf = lab.conform(read_table(spark, sf, "lab_results"))
    ids = {r[0] for r in read_table(spark, sf, "lab_tests").select("id").collect()}
    vals = {}
    for r in conf.where(lab.is_number(F.col("value"))).collect():
        if r["test_id"] in ids:
            vals.setdefault(r["test_id"], []).append(float(r["value"]))
    for row in lab_queries.lab_value_percentiles_by_test(spark, sf).collect():
        v = vals[row["test_id"]]
        assert row["n_values"] == len(v)
        for q, name in ((0.025, "p025"), (0.5, "p50"), (0.975, "p975")):
            assert rank_ok(v, row[name], q)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [log_queries.log_top_browser, log_queries.log_detail, lab_queries.lab_report_strict,
     lab_queries.lab_report_lenient, lab_queries.lab_profile_diff, log_queries.log_match_summary],
)
def test_plans_have_no_python_evaluation(spark, sf, run):
    text = plan_text(run(spark, sf))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_browser_plan_reads_one_column_and_limits_windows(spark, sf):
    df = log_queries.log_top_browser(spark, sf)
    text = plan_text(df)
    assert "WindowGroupLimit" in text
    assert "ReadSchema: struct<data:string>" in text
    assert "partial_count" in text


def test_lab_plan_prunes_unit_column(spark, sf):
    text = plan_text(lab_queries.lab_report_strict(spark, sf))
    assert "ReadSchema:" in text
    assert all("unit:" not in part.split("]")[0] for part in text.split("ReadSchema:")[1:])


def test_results_do_not_depend_on_partitioning(spark, sf):
    log_raw, ip_raw = read_table(spark, sf, "log_raw"), read_table(spark, sf, "ip_raw")
    a = weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(log_raw, ip_raw)))
    b = weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(log_raw.repartition(7), ip_raw.repartition(3))))
    assert sorted(a.collect()) == sorted(b.collect())


def test_approx_usage_is_near_the_exact_counts(spark, sf):
    log_raw, ip_raw = read_table(spark, sf, "log_raw"), read_table(spark, sf, "ip_raw")
    exact = {(r[0], r[1]): r[2] for r in weblog.browser_usage(weblog.distinct_visitors(log_raw, ip_raw)).collect()}
    approx = {(r[0], r[1]): r[2] for r in weblog.approx_browser_usage(log_raw, ip_raw).collect()}
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)


def _runners():
    import inspect

    out = []
    for module in (log_queries, lab_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out.append(fn)
    return out


def test_every_report_plan_is_jvm_side_and_windows_are_partitioned(spark, data_root):
    import re

    small = os.path.join(data_root, "sf0.001")
    windows = 0
    for run in _runners():
        text = plan_text(run(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, run.__name__
        for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
            windows += 1
            assert window.strip(), run.__name__
    assert windows >= 5
