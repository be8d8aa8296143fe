"""Column helpers: numbers, field counts and time-zone independent request hours."""

from pyspark.sql import functions as F

from rawreport.functions import field_count, instant_to_wall_clock, is_number, parse_ts14, to_number, ts14_instant


def test_numbers_are_unsigned_ascii_decimals(spark):
    cases = {"5": 5.0, "5.": 5.0, ".5": 0.5, "04.20": 4.2, ".": None, "": None, "-1": None, "1e3": None,
             "1.2.3": None, " 5": None, "5\n": None, "٣": None, "NaN": None, "Infinity": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: (r["n"], r["x"]) for r in df.select("v", is_number("v").alias("n"), to_number("v").alias("x")).collect()}
    for text, want in cases.items():
        assert got[text] == (want is not None, want), text


def test_field_count(spark):
    df = spark.createDataFrame([("a",), ("a\tb",), ("\t\t",), (None,)], "d string")
    assert [r[0] for r in df.select(field_count("d")).collect()] == [1, 2, 3, None]


def test_request_hour_ignores_session_time_zone(spark):
    # 2026-03-08 02:30 does not exist in New York (clocks jump from 02:00 to 03:00).
    texts = ["20260308023000", "20260308015959", "20261101013000", "20260301235959"]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(
            instant_to_wall_clock(ts14_instant(F.col("t"))).alias("got"),
            parse_ts14(F.col("t")).alias("ntz"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for r in rows:
        assert r["got"] == r["ntz"]


def test_only_real_times_of_14_digits_are_read(spark):
    good = ["20260301000000", "20240229235959", "00010101000000", "99991231235959"]
    bad = ["2026030100000", "202603010000000", "20260301240000", "20260301235960", "20260301006000", "20230229120000",
           "20260001000000", "2026", "", "abc", "20260301000000\n", " 20260301000000", "2026030100000a", "+2026030100000", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    for parse in (parse_ts14, ts14_instant):
        assert [r["t"] for r in df.where(parse(F.col("t")).isNotNull()).collect()] == good


def test_a_filter_on_the_request_time_splits_each_line_once(spark):
    lines = spark.createDataFrame([("ip\t-\t-\t20260301000000",)], "data string")
    for parse in (parse_ts14, ts14_instant):
        kept = lines.where(parse(F.split_part("data", F.lit("\t"), F.lit(4))).isNotNull())
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert kept.count() == 1 and plan.lower().count("stringsplitsql") == 1
