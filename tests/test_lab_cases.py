"""Small handmade cases for both laboratory profiles, one rule at a time."""

from collections import Counter

from rawreport.plans import lab
from tests.helpers import local_rows

UP, DOWN, OK, POS, NEG, BAD = lab.HIGH, lab.LOW, lab.NORMAL, lab.POSITIVE, lab.NEGATIVE, lab.INVALID


def catalogue(spark, rows=None):
    rows = rows or [("GLU", "Glucose", 3.5, 5.5), ("HGB", "Hemoglobin", 120.0, 160.0), ("FLU", "Influenza", None, None)]
    return spark.createDataFrame(rows, "id string, name string, min_value double, max_value double")


def results_table(spark, rows):
    return spark.createDataFrame(rows, "patient_id bigint, test_id string, value string")


# Raw value against the range 3.5 to 5.5: strict verdict, lenient verdict.
VALUE_CASES = [
    ("3.5", OK, OK),
    ("5.5", OK, OK),
    ("5.", OK, OK),
    (".5", DOWN, DOWN),
    ("5.6", UP, UP),
    ("4,2", OK, "4,2"),
    ("+", POS, POS),
    ("-", NEG, NEG),
    ("Полож.", POS, POS),
    ("Понижен", POS, POS),
    ("Ошибка", NEG, NEG),
    ("пол", BAD, POS),
    ("отр", BAD, NEG),
    ("-3", BAD, NEG),
    ("+3", BAD, POS),
    ("1e3", BAD, "1e3"),
    ("1.2.3", BAD, "1.2.3"),
    ("Норма", BAD, "норма"),
    (None, BAD, "nan"),
    (" 5", BAD, " 5"),
    ("٥", BAD, "٥"),
    ("Otr", BAD, "otr"),
]


def test_each_value_in_both_profiles(spark):
    # Patient i holds case i on test GLU, plus a normal companion row on HGB so the
    # lenient size filter keeps it.
    rows = [(i, "GLU", raw) for i, (raw, _, _) in enumerate(VALUE_CASES)]
    rows += [(i, "HGB", "130") for i in range(len(VALUE_CASES))]
    res = results_table(spark, rows)
    strict = {r["patient_id"]: r["verdict"] for r in lab.decode_strict(res, catalogue(spark)).collect() if r["test_id"] == "GLU"}
    lenient = {r["patient_id"]: r["verdict"] for r in lab.decode_lenient(res, catalogue(spark)).collect() if r["test_id"] == "GLU"}
    for i, (raw, want_strict, want_lenient) in enumerate(VALUE_CASES):
        assert (raw, strict[i]) == (raw, want_strict)
        assert (raw, lenient[i]) == (raw, want_lenient)


# Made-up patients and phone numbers for the tests.
PATIENTS = [(i, f"P{i}", f"555-010{i}") for i in range(1, 8)]
RESULTS = [
    (1, "GLU", "6.1"), (1, "HGB", "100"), (1, "FLU", "Отр"),
    (2, "GLU", "5.5"), (2, "HGB", "120"), (2, "FLU", "+"),
    (3, "FLU", "Полож."), (3, "FLU", "+"),
    (4, "GLU", "9"),
    (5, "GLU", "4,2"), (5, "HGB", "170"),
    (6, "GLU", "6,5"), (6, "HGB", "170"),
    (7, "XXX", "+"), (7, "GLU", "1"),
    (8, "GLU", "7"), (8, "HGB", "90"),
]


def inputs(spark):
    pat = spark.createDataFrame(PATIENTS, "id bigint, name string, phone string")
    return results_table(spark, RESULTS), catalogue(spark), pat


def test_strict_report(spark):
    got = local_rows(lab.report_strict(*inputs(spark)))
    assert got == Counter({
        ("555-0101", "P1", "Glucose", UP): 1,
        ("555-0101", "P1", "Hemoglobin", DOWN): 1,
        ("555-0103", "P3", "Influenza", POS): 2,
        ("555-0106", "P6", "Glucose", UP): 1,
        ("555-0106", "P6", "Hemoglobin", UP): 1,
    })


def test_lenient_report(spark):
    got = local_rows(lab.report_lenient(*inputs(spark)))
    assert got == Counter({
        ("555-0101", "P1", "GLU", UP): 1,
        ("555-0101", "P1", "HGB", DOWN): 1,
        ("555-0103", "P3", "FLU", POS): 2,
        ("555-0105", "P5", "HGB", UP): 1,
        ("555-0106", "P6", "HGB", UP): 1,
        ("555-0107", "P7", "XXX", POS): 1,
        ("555-0107", "P7", "GLU", DOWN): 1,
    })


def test_repeated_contact_doubles_rows_and_missing_contact_is_listed(spark):
    res, tst, pat = inputs(spark)
    pat2 = pat.unionByName(spark.createDataFrame([(1, "P1", "555-9999")], "id bigint, name string, phone string"))
    assert lab.report_strict(res, tst, pat2).count() == 6 + 2
    missing = local_rows(lab.missing_contacts(lab.decode_strict(res, tst), pat))
    assert missing == Counter({(8, 2): 1})


def test_repeated_catalogue_id_doubles_strict_rows_and_lenient_takes_first_bounds(spark):
    tst = catalogue(spark, [("GLU", "Glucose", 3.5, 5.5), ("GLU", "Glucose old", 3.0, 7.0), ("K", "K", None, 5.0)])
    res = results_table(spark, [(1, "GLU", "6.1"), (1, "K", "6"), (1, "K", "1")])
    strict = local_rows(lab.decode_strict(res, tst).select("test_name", "verdict"))
    assert strict == Counter({("Glucose", UP): 1, ("Glucose old", OK): 1, ("K", UP): 1, ("K", OK): 1})
    first = local_rows(lab.catalogue_first_match(tst))
    assert first == Counter({("GLU", 3.0, 7.0): 1, ("K", None, 5.0): 1})
    lenient = local_rows(lab.decode_lenient(res, tst).select("test_id", "value", "verdict"))
    assert lenient == Counter({("GLU", "6.1", OK): 1, ("K", "6", UP): 1, ("K", "1", None): 1})


def test_strict_gate_and_lenient_unknown_numbers(spark):
    res = results_table(spark, [(1, "GLU", "N/A"), (1, "ZZZ", "7"), (1, "ZZZ", "+"), (2, "GLU", "5")])
    dec = lab.decode_strict(res, catalogue(spark))
    assert dec.transform(lab.validate_strict).first().asDict() == {"n_invalid": 1, "passed": False}
    norm = lab.normalize_lenient(lab.min_tests(res))
    assert local_rows(lab.unknown_numeric_tests(norm, catalogue(spark))) == Counter({(1, "ZZZ", "7"): 1})


def test_null_patient_ids_are_dropped_from_reports_but_counted_as_invalid(spark):
    res = results_table(spark, [(None, "GLU", "9"), (None, "GLU", "8"), (None, "GLU", "bad")])
    tst = catalogue(spark)
    assert lab.summary_strict(lab.decode_strict(res, tst)).count() == 0
    assert lab.invalid_results(lab.decode_strict(res, tst)).count() == 1
    assert lab.min_tests(res).count() == 0


def test_catalogue_problems(spark):
    tst = catalogue(spark, [
        ("GLU", "a", 1.0, 2.0), ("GLU", "b", 1.0, 3.0), ("PSA", "p", 4.0, 0.0),
        ("HDL", "h", 1.0, None), ("CRP ", "c", 0.0, 5.0), (None, "n", 1.0, 2.0),
    ])
    got = local_rows(lab.catalogue_problems(tst))
    assert got == Counter({
        ("GLU", "repeated_id", 2): 1, ("PSA", "swapped_bounds", 1): 1, ("HDL", "one_bound", 1): 1,
        ("CRP ", "padded_id", 1): 1, (None, "null_id", 1): 1,
    })
