"""A client IP sending a third of all lines is split across tasks in the detail join."""

from pyspark.sql import functions as F

from rawreport.operators import number_rows
from rawreport.plans import lab, weblog

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


class skew_settings:
    """Small thresholds so adaptive execution treats test-sized partitions as skewed."""

    def __init__(self, spark):
        self.spark = spark

    def __enter__(self):
        self.old = {k: self.spark.conf.get(k, None) for k in SKEW_SETTINGS}
        for k, v in SKEW_SETTINGS.items():
            self.spark.conf.set(k, v)

    def __exit__(self, *exc):
        for k, v in self.old.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)


def test_hot_ip_is_split_by_adaptive_skew_join(spark):
    with skew_settings(spark):
        n = 30_000
        ip = F.when(F.col("id") % 3 == 0, F.lit("172.16.0.1")).otherwise(F.concat(F.lit("10.0."), (F.col("id") % 500).cast("string")))
        line = F.concat_ws("\t", ip, F.lit("-"), F.lit("-"), F.lit("20260301000000"),
                           F.concat(F.lit("/p?id="), F.col("id").cast("string")), F.lit("200"), F.lit("1"), F.lit("Opera/1"))
        log = spark.range(n).select(line.alias("data"))
        ips = spark.range(500).select(F.concat(F.lit("10.0."), F.col("id").cast("string"), F.lit("\tR")).alias("data"))
        ips = ips.unionByName(spark.createDataFrame([("172.16.0.1\tProxy",)], "data string"))
        detail = weblog.enrich(log, ips)
        assert len(detail.collect()) == n
        plan = detail._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "skew=true" in plan


def test_heavy_patient_is_split_and_fully_reported(spark):
    n = 30_000
    # Patient 7 holds a third of all rows; everyone else has a few abnormal results.
    pid = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 4000 + 100)
    test = F.when(F.col("id") % 2 == 0, F.lit("GLU")).otherwise(F.lit("HGB"))
    res = spark.range(n).select(pid.cast("bigint").alias("patient_id"), test.alias("test_id"), F.lit("9.5").alias("value"))
    tests = spark.createDataFrame(
        [("GLU", "Glucose", 3.5, 5.5), ("HGB", "Hemoglobin", 120.0, 160.0)],
        "id string, name string, min_value double, max_value double",
    )
    patients = spark.range(5000).select("id", F.lit("n").alias("name"), F.lit("p").alias("phone"))
    report = lab.report_strict(res, tests, patients, rows_per_split=1000)
    assert report.count() == n
    with skew_settings(spark):
        classified = lab.decode_strict(number_rows(res), tests)
        flagged = lab.flag_strict(classified, rows_per_split=1000).select(
            "patient_id", F.spark_partition_id().alias("part"))
        parts = flagged.where(F.col("patient_id") == 7).select("part").distinct().count()
        assert flagged.count() == n and parts >= 4
    kept = lab.min_tests(res.unionByName(spark.createDataFrame([(1, "GLU", "1")], res.schema)))
    assert kept.count() == n


def test_split_join_keeps_column_order_and_rows(spark):
    from collections import Counter

    from rawreport.operators import keep_groups

    rows = spark.createDataFrame(
        [("a", 1, "x")] * 50 + [("b", 2, "y"), ("c", 2, "z"), ("d", 3, "w")], "v string, k bigint, w string"
    )
    kept = keep_groups(rows, "k", 2, rows_per_split=7)
    assert kept.columns == ["v", "k", "w"]
    assert Counter(map(tuple, kept.collect())) == Counter({("a", 1, "x"): 50, ("b", 2, "y"): 1, ("c", 2, "z"): 1})


def test_detail_join_splits_hot_ip_from_line_counts(spark):
    from collections import Counter

    n = 9_000
    ip = F.when(F.col("id") % 3 == 0, F.lit("172.16.0.1")).otherwise(F.concat(F.lit("10.0."), (F.col("id") % 50).cast("string")))
    line = F.concat_ws("\t", ip, F.lit("-"), F.lit("-"), F.lit("20260301000000"),
                       F.concat(F.lit("/p?id="), F.col("id").cast("string")), F.lit("200"), F.lit("1"), F.lit("Opera/1"))
    log = spark.range(n).select(line.alias("data"))
    ips = spark.range(50).select(F.concat(F.lit("10.0."), F.col("id").cast("string"), F.lit("\tR")).alias("data"))
    ips = ips.unionByName(spark.createDataFrame([("172.16.0.1\tProxy",), ("172.16.0.1\tProxy2",)], "data string"))
    sizes = weblog.line_stats(log).select("ip", "n")
    split = weblog.enrich(log, ips, ip_sizes=sizes, rows_per_split=500)
    plain = weblog.enrich(log, ips)
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
    assert split.count() == n + n // 3
