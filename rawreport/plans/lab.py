"""Laboratory report: decode results against reference ranges and list the abnormal
results, with contact details, of patients who have several.

Two profiles read raw results differently and are kept apart on purpose:

* **strict** -- commas become points, a leading capital П or О marks a positive or
  negative word, and anything that is neither a sign nor a number is INVALID. The job
  refuses to write while any INVALID row exists. Tests are reported by name.
* **lenient** -- results are lower-cased first, a leading п/+ or о/- marks positive or
  negative, unreadable text counts as a bad result but is never listed, and tests are
  reported by code. Patients with fewer than two results are dropped first.

The test catalogue is small, so Spark broadcasts it by its size in bytes.
Per-patient counts are partial aggregates, staged once and joined back rather than
windows. The counts also mark patients with very many rows, whose rows the final
join spreads over several tasks (``split_hot_keys_join``), so no patient has to fit
in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawreport.functions import is_number, starts_with_any, to_number
from rawreport.operators import (
    HOT_KEY_ROWS,
    copies_of,
    keep_groups,
    multiset_difference,
    number_rows,
    row_number_of,
    split_hot_keys_join,
)
from rawreport.operators.staging import stage

# Verdicts, as stored in the report (Russian): positive, negative, raised, lowered,
# normal, and "incorrect value".
POSITIVE = "Положительный"
NEGATIVE = "Отрицательный"
HIGH = "Повышен"
LOW = "Понижен"
NORMAL = "Норма"
INVALID = "Некорректное значение"
ABNORMAL = (HIGH, LOW, POSITIVE)

# Leading characters of word results: strict reads the capital Cyrillic П and О,
# lenient the lower-case Cyrillic п and о or a sign, after lower-casing.
STRICT_POSITIVE_PREFIX = "П"
STRICT_NEGATIVE_PREFIX = "О"
LENIENT_PREFIXES = {POSITIVE: ("п", "+"), NEGATIVE: ("о", "-")}

# Widths of the stored report columns, in characters.
REPORT_WIDTHS = {"phone": 20, "name": 100, "test": 20, "verdict": 50}
REPORT_DDL = "phone VARCHAR(20), name VARCHAR(100), test VARCHAR(20), verdict VARCHAR(50)"
REPORT_COLUMNS = ["phone", "name", "test", "verdict"]

# ---------------------------------------------------------------- verdict expressions


def strict_value(value: Column) -> Column:
    """Strict normalisation of a conformed value: leading П is '+', leading О is '-'."""
    return (
        F.when(value.startswith(STRICT_POSITIVE_PREFIX), "+")
        .when(value.startswith(STRICT_NEGATIVE_PREFIX), "-")
        .otherwise(value)
    )


def strict_verdict(value: Column, min_value: Column, max_value: Column) -> Column:
    """First match of '+', '-', below min, above max, any number, else INVALID.

    Bounds are inclusive and a NULL bound is never crossed.
    """
    x = to_number(value)
    return (
        F.when(value == "+", POSITIVE)
        .when(value == "-", NEGATIVE)
        .when(x < min_value, LOW)
        .when(x > max_value, HIGH)
        .when(x.isNotNull(), NORMAL)
        .otherwise(INVALID)
    )


def lenient_value(value: Column) -> Column:
    """Lenient normalisation: 'nan' for NULL, lower-cased, words and signs mapped."""
    v = F.lower(F.coalesce(value, F.lit("nan")))
    out = None
    for label, prefixes in LENIENT_PREFIXES.items():
        cond = starts_with_any(v, prefixes)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(v)


def lenient_verdict(value: Column, min_value: Column, max_value: Column) -> Column:
    """A number is HIGH, LOW or NORMAL against its bounds (NULL when it cannot tell);
    text is its own verdict."""
    x = to_number(value)
    number_verdict = (
        F.when(x > max_value, HIGH)
        .when(x < min_value, LOW)
        .when(min_value.isNotNull() & max_value.isNotNull(), NORMAL)
    )
    return F.when(is_number(value), number_verdict).otherwise(value)


def is_bad_lenient(verdict: Column) -> Column:
    """Lenient bad result: neither NORMAL nor NEGATIVE, NULL and unknown text included."""
    return ~verdict.eqNullSafe(NORMAL) & ~verdict.eqNullSafe(NEGATIVE)


# ---------------------------------------------------------------- strict profile


def conform(results: DataFrame) -> DataFrame:
    """``[patient_id bigint, test_id, value]``: NULL value as 'nan', commas as points."""
    return results.select(
        F.col("patient_id").cast("bigint").alias("patient_id"),
        F.col("test_id").cast("string").alias("test_id"),
        F.coalesce(F.translate(F.col("value").cast("string"), ",", "."), F.lit("nan")).alias("value"),
        *row_number_of(results),
    )


def normalize_strict(conformed: DataFrame) -> DataFrame:
    """Conformed rows with word results mapped to '+' or '-' by their first letter."""
    return conformed.withColumn("value", strict_value(F.col("value")))


def classify_strict(normalized: DataFrame, tests: DataFrame) -> DataFrame:
    """Normalised rows paired with every catalogue row of the same id, with a verdict.

    ``[patient_id, test_id, test_name, value, min_value, max_value, verdict]``;
    results of unknown tests are dropped and a repeated id doubles its results.
    """
    cat = (
        tests.select(
            F.col("id").alias("test_id"),
            F.col("name").alias("test_name"),
            F.col("min_value").cast("double").alias("min_value"),
            F.col("max_value").cast("double").alias("max_value"),
        )
    )
    joined = normalized.join(cat, "test_id")
    return joined.select(
        "patient_id",
        "test_id",
        "test_name",
        "value",
        "min_value",
        "max_value",
        strict_verdict(F.col("value"), F.col("min_value"), F.col("max_value")).alias("verdict"),
        *row_number_of(normalized),
    )


def decode_strict(results: DataFrame, tests: DataFrame) -> DataFrame:
    """Conform, normalise and classify raw results the strict way."""
    return classify_strict(normalize_strict(conform(results)), tests)


def invalid_results(classified: DataFrame) -> DataFrame:
    """``[patient_id, test_id, value]`` of rows the strict profile cannot read."""
    return classified.where(F.col("verdict") == INVALID).select("patient_id", "test_id", "value")


def validate_strict(classified: DataFrame) -> DataFrame:
    """One row: ``n_invalid`` and ``passed`` (true when there is no INVALID row)."""
    return classified.agg(F.count(F.when(F.col("verdict") == INVALID, 1)).alias("n_invalid")).select(
        "n_invalid", (F.col("n_invalid") == 0).alias("passed")
    )


def summary_strict(classified: DataFrame, min_bad: int = 2) -> DataFrame:
    """``[patient_id, n_tests, n_bad]`` for patients with at least ``min_bad`` abnormal rows."""
    return (
        classified.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("n_tests"),
            F.count(F.when(F.col("verdict").isin(*ABNORMAL), 1)).alias("n_bad"),
        )
        .where(F.col("n_bad") >= min_bad)
    )


def _qualified(classified: DataFrame, bad: Column, min_bad: int) -> DataFrame:
    """Staged ``[patient_id, n]`` of patients with ``min_bad`` bad rows or more, ``n`` their number.

    Only bad rows are grouped.
    """
    counts = classified.where(F.col("patient_id").isNotNull() & bad).groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    return stage(counts.where(F.col("n") >= min_bad), "qualified_patients")


def _flag(abnormal: DataFrame, qualified: DataFrame, rows_per_split: int) -> DataFrame:
    return split_hot_keys_join(
        abnormal, qualified.select("patient_id"), "patient_id", qualified, "left_semi", rows_per_split
    )


def _report_rows(
    abnormal: DataFrame, qualified: DataFrame, patients: DataFrame, test_column: str, rows_per_split: int
) -> DataFrame:
    """Abnormal rows of qualifying patients, one per matching contact row.

    Contacts are first reduced to qualifying patients (one side of at most a few rows
    per patient), then joined once to the abnormal rows with hot patients split.
    """
    contacts = patients.select(F.col("id").cast("bigint").alias("patient_id"), "phone", "name").join(
        qualified.select("patient_id"), "patient_id", "left_semi"
    )
    joined = split_hot_keys_join(abnormal, contacts, "patient_id", qualified, "inner", rows_per_split)
    return joined.select("phone", "name", F.col(test_column).alias("test"), "verdict")


def _abnormal(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("verdict").isin(*ABNORMAL) & F.col("patient_id").isNotNull())


def flag_strict(
    classified: DataFrame, min_bad: int = 2, test_column: str = "test_name", rows_per_split: int = HOT_KEY_ROWS
) -> DataFrame:
    """``[patient_id, test, verdict]``: abnormal rows of qualifying patients."""
    qualified = _qualified(classified, F.col("verdict").isin(*ABNORMAL), min_bad)
    return _flag(_abnormal(classified), qualified, rows_per_split).select(
        "patient_id", F.col(test_column).alias("test"), "verdict"
    )


def strict_report_rows(
    classified: DataFrame,
    patients: DataFrame,
    min_bad: int = 2,
    test_column: str = "test_name",
    rows_per_split: int = HOT_KEY_ROWS,
) -> DataFrame:
    """``[phone, name, test, verdict]`` from strict-classified rows."""
    qualified = _qualified(classified, F.col("verdict").isin(*ABNORMAL), min_bad)
    return _report_rows(_abnormal(classified), qualified, patients, test_column, rows_per_split)


def attach_contacts(flagged: DataFrame, patients: DataFrame) -> DataFrame:
    """``[phone, name, test, verdict]``: one row per flagged row and matching contact row."""
    contacts = patients.select(F.col("id").cast("bigint").alias("patient_id"), "phone", "name")
    return flagged.join(contacts, "patient_id").select("phone", "name", "test", "verdict")


def report_strict(
    results: DataFrame,
    tests: DataFrame,
    patients: DataFrame,
    min_bad: int = 2,
    rows_per_split: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Strict report: abnormal results by test name of patients with ``min_bad`` or more."""
    return strict_report_rows(decode_strict(number_rows(results), tests), patients, min_bad, rows_per_split=rows_per_split)


# ---------------------------------------------------------------- lenient profile


def min_tests(results: DataFrame, n: int = 2, rows_per_split: int = HOT_KEY_ROWS) -> DataFrame:
    """Rows of patients (non-NULL ids) with at least ``n`` result rows, unchanged."""
    return keep_groups(results, "patient_id", n, rows_per_split=rows_per_split)


def normalize_lenient(rows: DataFrame) -> DataFrame:
    """``[patient_id, test_id, value]`` with the lenient value."""
    return rows.select(
        F.col("patient_id").cast("bigint").alias("patient_id"),
        "test_id",
        lenient_value(F.col("value").cast("string")).alias("value"),
        *row_number_of(rows),
    )


def catalogue_first_match(tests: DataFrame) -> DataFrame:
    """``[id, min_value, max_value]``: the bounds pair sorting first per id, NULL first."""
    bounds = F.struct(F.col("min_value").cast("double").alias("min_value"),
                      F.col("max_value").cast("double").alias("max_value"))
    return (
        tests.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(bounds).alias("_b"))
        .select("id", "_b.min_value", "_b.max_value")
    )


def classify_lenient(normalized: DataFrame, tests: DataFrame) -> DataFrame:
    """``[patient_id, test_id, value, verdict]``: one verdict per row, none dropped."""
    cat = catalogue_first_match(tests).withColumnRenamed("id", "test_id")
    joined = normalized.join(cat, "test_id", "left")
    return joined.select(
        "patient_id",
        "test_id",
        "value",
        lenient_verdict(F.col("value"), F.col("min_value"), F.col("max_value")).alias("verdict"),
        *row_number_of(normalized),
    )


def summary_lenient(classified: DataFrame, min_bad: int = 2) -> DataFrame:
    """``[patient_id, n_tests, n_bad]`` for patients with at least ``min_bad`` bad rows."""
    return (
        classified.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count("test_id").alias("n_tests"),
            F.count(F.when(is_bad_lenient(F.col("verdict")), 1)).alias("n_bad"),
        )
        .where(F.col("n_bad") >= min_bad)
    )


def flag_abnormal(classified: DataFrame, min_bad: int = 2, rows_per_split: int = HOT_KEY_ROWS) -> DataFrame:
    """``[patient_id, test_id, verdict]``: listed abnormal rows of qualifying patients."""
    qualified = _qualified(classified, is_bad_lenient(F.col("verdict")), min_bad)
    return _flag(_abnormal(classified), qualified, rows_per_split).select("patient_id", "test_id", "verdict")


def decode_lenient(results: DataFrame, tests: DataFrame, min_results: int = 2) -> DataFrame:
    """Size filter, lenient normalisation and classification of raw results."""
    return classify_lenient(normalize_lenient(min_tests(results, min_results)), tests)


def report_lenient(
    results: DataFrame,
    tests: DataFrame,
    patients: DataFrame,
    min_results: int = 2,
    min_bad: int = 2,
    rows_per_split: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Lenient report: abnormal results by test code of patients with ``min_bad`` bad ones.

    When ``min_results <= min_bad`` the early size filter cannot change the report
    (every qualifying patient has at least ``min_bad`` rows), so its shuffle is skipped.
    """
    rows = min_tests(results, min_results) if min_results > min_bad else number_rows(results)
    classified = classify_lenient(normalize_lenient(rows.where(F.col("patient_id").isNotNull())), tests)
    qualified = _qualified(classified, is_bad_lenient(F.col("verdict")), min_bad)
    return _report_rows(_abnormal(classified), qualified, patients, "test_id", rows_per_split)


def unknown_numeric_tests(normalized: DataFrame, tests: DataFrame) -> DataFrame:
    """Normalised numeric rows whose test id equals no catalogue id (lenient job error)."""
    ids = tests.select(F.col("id").alias("test_id")).distinct()
    return normalized.where(is_number(F.col("value"))).join(ids, "test_id", "left_anti").select(
        "patient_id", "test_id", "value"
    )


def blocking_numbers(results: DataFrame, tests: DataFrame, min_results: int = 2) -> DataFrame:
    """Numbers for unknown tests of patients with ``min_results`` rows, which block the lenient job.

    The few such numbers are found first, so only their patients' rows are counted.
    """
    unknown = unknown_numeric_tests(normalize_lenient(results), tests)
    patients = (
        results.select(F.col("patient_id").cast("bigint").alias("patient_id"))
        .join(unknown.select("patient_id").distinct(), "patient_id", "left_semi")
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_results)
    )
    return unknown.join(patients, "patient_id", "left_semi").select("patient_id", "test_id", "value")


# ---------------------------------------------------------------- checks and reviews


def unknown_tests(results: DataFrame, tests: DataFrame) -> DataFrame:
    """``[test_id, n_rows]``: submitted codes equal to no catalogue id, NULL included."""
    ids = tests.select(F.col("id").alias("test_id")).distinct()
    counts = results.groupBy("test_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(ids, "test_id", "left_anti")


def missing_contacts(classified: DataFrame, patients: DataFrame, min_bad: int = 2) -> DataFrame:
    """``[patient_id, n_bad]``: qualifying strict patients without a contact row."""
    contacts = patients.select(F.col("id").cast("bigint").alias("patient_id"))
    return summary_strict(classified, min_bad).join(contacts, "patient_id", "left_anti").select(
        "patient_id", "n_bad"
    )


def duplicate_contacts(patients: DataFrame) -> DataFrame:
    """``[id, n_rows, n_phones]``: contact ids listed more than once."""
    return (
        patients.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("phone").alias("n_phones"))
        .where(F.col("n_rows") >= 2)
    )


def duplicate_results(results: DataFrame) -> DataFrame:
    """``[patient_id, test_id, value, copies]``: result rows submitted more than once."""
    return copies_of(results, ["patient_id", "test_id", "value"])


def verdict_counts(classified: DataFrame) -> DataFrame:
    """``[test_id, verdict, n_rows]`` over strict-classified rows."""
    return classified.groupBy("test_id", "verdict").agg(F.count(F.lit(1)).alias("n_rows"))


def abnormal_rate(classified: DataFrame) -> DataFrame:
    """``[test_id, n_rows, n_invalid, n_abnormal, abnormal_rate]`` per test."""
    v = F.col("verdict")
    agg = classified.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v == INVALID, 1)).alias("n_invalid"),
        F.count(F.when(v.isin(*ABNORMAL), 1)).alias("n_abnormal"),
    )
    readable = F.col("n_rows") - F.col("n_invalid")
    return agg.withColumn("abnormal_rate", F.when(readable != 0, F.col("n_abnormal") / readable))


def catalogue_problems(tests: DataFrame) -> DataFrame:
    """``[id, problem, n_rows]``: repeated, swapped, one-sided, padded and NULL ids."""
    mn, mx, i = F.col("min_value"), F.col("max_value"), F.col("id")
    per_id = tests.groupBy("id").agg(
        F.count(F.lit(1)).alias("repeated_id"),
        F.count(F.when(mn > mx, 1)).alias("swapped_bounds"),
        F.count(F.when(mn.isNull() != mx.isNull(), 1)).alias("one_bound"),
        F.count(F.when(i.rlike(r"(?U)^\s|\s\z"), 1)).alias("padded_id"),
        F.count(F.when(i.isNull(), 1)).alias("null_id"),
    )
    problems = ["repeated_id", "swapped_bounds", "one_bound", "padded_id", "null_id"]
    exploded = per_id.select(
        "id",
        F.explode(F.array(*(F.struct(F.lit(p).alias("problem"), F.col(p).alias("n_rows")) for p in problems))).alias("p"),
    ).select("id", "p.problem", "p.n_rows")
    keep = (F.col("n_rows") > 0) & ((F.col("problem") != "repeated_id") | (F.col("id").isNotNull() & (F.col("n_rows") >= 2)))
    return exploded.where(keep)


def value_percentiles(results: DataFrame, tests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``[test_id, n_values, p025, p50, p975]`` of numeric conformed results per known test."""
    ids = tests.select(F.col("id").alias("test_id")).distinct()
    numbers = (
        conform(results)
        .where(is_number(F.col("value")))
        .join(ids, "test_id", "left_semi")
        .select("test_id", to_number(F.col("value")).alias("x"))
    )
    pct = F.percentile_approx("x", [0.025, 0.5, 0.975], accuracy)
    return numbers.groupBy("test_id").agg(F.count(F.lit(1)).alias("n_values"), pct.alias("_p")).select(
        "test_id",
        "n_values",
        F.col("_p")[0].alias("p025"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p975"),
    )


def approx_patients_per_test(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``[test_id, approx_patients]``: HyperLogLog++ distinct patients per test code."""
    return (
        results.where(F.col("patient_id").isNotNull())
        .groupBy("test_id")
        .agg(F.approx_count_distinct("patient_id", rsd).cast("bigint").alias("approx_patients"))
    )


def profile_diff(results: DataFrame, tests: DataFrame) -> DataFrame:
    """``[test_id, value, strict_verdict, lenient_verdict, n_rows]`` where the profiles
    disagree, over results of tests listed exactly once in the catalogue.

    With a unique catalogue row both verdicts are functions of the raw row, so they
    are computed side by side in one projection and only then aggregated.
    """
    unique = (
        tests.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("min_value").alias("min_value"),
             F.first("max_value").alias("max_value"))
        .where(F.col("_n") == 1)
        .select(F.col("id").alias("test_id"), F.col("min_value").cast("double").alias("mn"),
                F.col("max_value").cast("double").alias("mx"))
    )
    rows = results.join(unique, "test_id")
    raw = F.col("value").cast("string")
    strict_v = strict_value(F.coalesce(F.translate(raw, ",", "."), F.lit("nan")))
    lenient_v = lenient_value(raw)
    both = rows.select(
        "test_id",
        raw.alias("value"),
        strict_verdict(strict_v, F.col("mn"), F.col("mx")).alias("strict_verdict"),
        lenient_verdict(lenient_v, F.col("mn"), F.col("mx")).alias("lenient_verdict"),
    ).where(~F.col("strict_verdict").eqNullSafe(F.col("lenient_verdict")))
    return both.groupBy("test_id", "value", "strict_verdict", "lenient_verdict").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def profiles_side_by_side(results: DataFrame, tests: DataFrame, patients: DataFrame) -> DataFrame:
    """Tuples ``(phone, name, test_id, verdict)`` whose copies differ between profiles."""
    strict_rows = strict_report_rows(decode_strict(number_rows(results), tests), patients, test_column="test_id")
    lenient_rows = report_lenient(results, tests, patients)
    cols = ["phone", "name", "test_id", "verdict"]
    return multiset_difference(
        strict_rows.withColumnRenamed("test", "test_id"),
        lenient_rows.withColumnRenamed("test", "test_id"),
        cols,
        "n_strict",
        "n_lenient",
    )


def abnormal_panel(report: DataFrame) -> DataFrame:
    """``[phone, name, n_abnormal, tests]``: one row per contact with its abnormal tests."""
    item = F.concat(F.coalesce(F.col("test"), F.lit("?")), F.lit(": "), F.col("verdict"))
    return report.groupBy("phone", "name").agg(
        F.count(F.lit(1)).alias("n_abnormal"), F.sort_array(F.collect_set(item)).alias("tests")
    )


def abnormal_rates_lenient(classified: DataFrame) -> DataFrame:
    """Per test code: result rows, bad ones, listed abnormal ones, and their shares."""
    counts = classified.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_bad_lenient(F.col("verdict")), 1)).alias("n_bad"),
        F.count(F.when(F.col("verdict").isin(*ABNORMAL), 1)).alias("n_abnormal"))
    return counts.select("*", (F.col("n_bad") / F.col("n_rows")).alias("bad_rate"),
                         (F.col("n_abnormal") / F.col("n_rows")).alias("abnormal_rate"))


def abnormal_test_pairs(classified: DataFrame) -> DataFrame:
    """``[test_a, test_b, n_both, n_a, n_b]``: patients with both tests abnormal, and with each.

    A patient's tests are a set no larger than the catalogue, so pairs stay few.
    """
    tests = _abnormal(classified).groupBy("patient_id").agg(F.sort_array(F.collect_set("test_id")).alias("tests"))
    tests = stage(tests.groupBy("tests").agg(F.count(F.lit(1)).alias("n")), "abnormal_tests")
    single = tests.select(F.explode("tests").alias("test"), "n").groupBy("test").agg(F.sum("n").alias("n"))
    pairs = (
        tests.select("tests", "n", F.explode("tests").alias("test_a"))
        .select("test_a", F.explode("tests").alias("test_b"), "n").where("test_a < test_b")
        .groupBy("test_a", "test_b").agg(F.sum("n").alias("n_both"))
    )
    return (
        pairs.join(single.select(F.col("test").alias("test_a"), F.col("n").alias("n_a")), "test_a")
        .join(single.select(F.col("test").alias("test_b"), F.col("n").alias("n_b")), "test_b")
        .select("test_a", "test_b", "n_both", "n_a", "n_b")
    )


def _middle(values: DataFrame, name: str) -> DataFrame:
    """``[test_id, name]``: the value at rank ceil(n / 2) of each test, from ``[test_id, x, n]``."""
    up_to = Window.partitionBy("test_id").orderBy("x")
    total = F.sum("n").over(Window.partitionBy("test_id"))
    return (
        values.withColumn("_upto", F.sum("n").over(up_to)).withColumn("_half", F.ceil(total / 2))
        .where(F.col("_upto") >= F.col("_half")).groupBy("test_id").agg(F.min("x").alias(name)))


def implausible_values(results: DataFrame, tests: DataFrame, k: float = 5) -> DataFrame:
    """``[patient_id, test_id, value, median, spread]``: numbers far from the others of their test.

    ``spread`` is the median distance from the test's median, and results more than ``k`` times
    that away are listed. Medians are exact: equal values are counted before they are sorted,
    so even a very common test is a short list. Tests without spread list nothing.
    """
    known = tests.select(F.col("id").alias("test_id")).distinct()
    numbers = conform(results).withColumn("x", to_number("value")).where(F.col("x").isNotNull()).join(known, "test_id", "left_semi")
    counts = stage(numbers.groupBy("test_id", "x").agg(F.count(F.lit(1)).alias("n")), "value_counts")
    medians = _middle(counts, "median")
    distances = counts.join(medians, "test_id").groupBy("test_id", F.abs(F.col("x") - F.col("median")).alias("x")).agg(F.sum("n").alias("n"))
    scale = medians.join(_middle(distances, "spread"), "test_id").where("spread > 0")
    return numbers.join(scale, "test_id").where(F.abs(F.col("x") - F.col("median")) > F.lit(float(k)) * F.col("spread")).select(
        "patient_id", "test_id", "value", "median", "spread")


def revise_ranges(tests: DataFrame, revisions: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """The catalogue with new bounds for every row with exactly one of these ids."""
    low, high = F.col("min_value").cast("double"), F.col("max_value").cast("double")
    for test_id, (new_low, new_high) in revisions.items():
        revised = F.col("id").eqNullSafe(F.lit(test_id))
        low = F.when(revised, F.lit(new_low).cast("double")).otherwise(low)
        high = F.when(revised, F.lit(new_high).cast("double")).otherwise(high)
    return tests.withColumns({"min_value": low, "max_value": high})
