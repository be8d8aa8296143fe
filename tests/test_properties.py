"""Properties over generated rows: order and repeats do not matter, profiles agree
where they read a value the same way, and splitting returns the fields written."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rawreport.plans import lab, weblog
from tests.helpers import local_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ips = st.sampled_from([f"10.0.0.{i}" for i in range(6)])
agents = st.sampled_from(["Opera/1", "Safari/2", "My Bot/1.0", "curl", "", "MOZILLA/5", "Я/1"])
days = st.sampled_from(["20260301000000", "20260302123000", "20260229000000", "2026030"])
log_lines = st.lists(st.tuples(ips, days, agents), min_size=1, max_size=25)
regions = st.sampled_from(["", "North", "South", "north", " South"])
ip_lines = st.lists(st.tuples(ips, regions), min_size=1, max_size=8)


def as_log(spark, rows):
    return spark.createDataFrame([("\t".join([ip, "-", "-", ts, "/a", "200", "1", ua]),) for ip, ts, ua in rows], "data string")


def as_ips(spark, rows):
    return spark.createDataFrame([(f"{ip}\t{r}",) for ip, r in rows], "data string")


def report(log, ip):
    return local_rows(weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(log, ip))))


@SETTINGS
@given(log=log_lines, lookup=ip_lines, data=st.data())
def test_report_ignores_repeats_and_order(spark, log, lookup, data):
    repeated = data.draw(st.permutations(log + data.draw(st.lists(st.sampled_from(log), max_size=10))))
    a = report(as_log(spark, log), as_ips(spark, lookup))
    b = report(as_log(spark, repeated).repartition(3), as_ips(spark, lookup).repartition(2))
    assert a == b


numbers = st.one_of(
    st.integers(0, 300).map(str),
    st.tuples(st.integers(0, 300), st.integers(0, 99)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.sampled_from(["+", "-", "5.", ".5"]),
)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["GLU", "HGB"]), numbers), min_size=1, max_size=30))
def test_profiles_agree_on_plain_numbers_and_signs(spark, values):
    tests = spark.createDataFrame(
        [("GLU", "Glucose", 3.5, 5.5), ("HGB", "Hemoglobin", 120.0, 160.0)],
        "id string, name string, min_value double, max_value double",
    )
    res = spark.createDataFrame(values, "patient_id bigint, test_id string, value string")
    strict = Counter(
        (r["patient_id"], r["test_id"], r["verdict"]) for r in lab.decode_strict(res, tests).collect()
    )
    lenient = Counter(
        (r["patient_id"], r["test_id"], r["verdict"]) for r in lab.classify_lenient(lab.normalize_lenient(res), tests).collect()
    )
    assert strict == lenient
    assert lab.classify_lenient(lab.normalize_lenient(res), tests).count() == len(values)


fields = st.text(alphabet=st.characters(blacklist_characters="\t\n\r", blacklist_categories=["Cs"]), max_size=8)


@SETTINGS
@given(rows=st.lists(st.lists(fields, min_size=1, max_size=10), min_size=1, max_size=10))
def test_parse_lines_returns_fields_written(spark, rows):
    df = spark.createDataFrame([("\t".join(r),) for r in rows], "data string")
    got = [tuple(x) for x in weblog.parse_lines(df).select("ip", "link", "user_agent").collect()]

    def f(r, n):
        return r[n - 1] if len(r) >= n else ""

    assert Counter(got) == Counter((f(r, 1), f(r, 5), f(r, 8)) for r in rows)
