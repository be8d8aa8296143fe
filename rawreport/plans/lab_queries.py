"""Laboratory reports over a folder of Parquet tables (``lab_results``, ``lab_tests``,
``patients``). Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawreport.plans import lab
from rawreport.sources import read_table


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_results")


def _tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_tests")


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def _strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.decode_strict(_results(spark, data_dir), _tests(spark, data_dir))


# ---- strict profile


def lab_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed result rows with decimal commas turned into points."""
    return lab.conform(_results(spark, data_dir))


def lab_normalize_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows with word results mapped to '+' or '-'."""
    return lab.normalize_strict(lab.conform(_results(spark, data_dir)))


def lab_classify_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results with test name, range and strict verdict."""
    return _strict(spark, data_dir)


def lab_invalid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results the strict profile cannot read."""
    return lab.invalid_results(_strict(spark, data_dir))


def lab_validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unreadable results and whether the strict job may write."""
    return lab.validate_strict(_strict(spark, data_dir))


def lab_summary_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, decoded and abnormal result counts, for two or more abnormal."""
    return lab.summary_strict(_strict(spark, data_dir))


def lab_report_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal results by test name, with contacts, the strict way."""
    return lab.report_strict(_results(spark, data_dir), _tests(spark, data_dir), _patients(spark, data_dir))


# ---- lenient profile


def lab_min_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows of patients with at least two result rows."""
    return lab.min_tests(_results(spark, data_dir))


def lab_normalize_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased results with words and signs mapped, after the size filter."""
    return lab.normalize_lenient(lab.min_tests(_results(spark, data_dir)))


def lab_catalogue_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pair of range bounds per test code."""
    return lab.catalogue_first_match(_tests(spark, data_dir))


def lab_classify_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient verdict for every normalised result."""
    return lab.decode_lenient(_results(spark, data_dir), _tests(spark, data_dir))


def lab_summary_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, result and bad-result counts, for two or more bad, the lenient way."""
    return lab.summary_lenient(lab_classify_lenient(spark, data_dir))


def lab_flag_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed abnormal results of qualifying patients, the lenient way."""
    return lab.flag_abnormal(lab_classify_lenient(spark, data_dir))


def lab_report_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal results by test code, with contacts, the lenient way."""
    return lab.report_lenient(_results(spark, data_dir), _tests(spark, data_dir), _patients(spark, data_dir))


def lab_unknown_numeric_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric results for codes missing from the catalogue (the lenient job's error)."""
    return lab.blocking_numbers(_results(spark, data_dir), _tests(spark, data_dir))


def lab_unknown_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted test codes matching no catalogue entry, with row counts."""
    return lab.unknown_tests(_results(spark, data_dir), _tests(spark, data_dir))


def lab_missing_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying strict patients with no contact row."""
    return lab.missing_contacts(_strict(spark, data_dir), _patients(spark, data_dir))


def lab_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact ids listed more than once."""
    return lab.duplicate_contacts(_patients(spark, data_dir))


def lab_duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows submitted more than once."""
    return lab.duplicate_results(_results(spark, data_dir))


def lab_verdict_counts_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict verdict counts per test."""
    return lab.verdict_counts(_strict(spark, data_dir))


def lab_abnormal_rate_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of abnormal among readable results per test, the strict way."""
    return lab.abnormal_rate(_strict(spark, data_dir))


def lab_catalogue_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems found in the test catalogue."""
    return lab.catalogue_problems(_tests(spark, data_dir))


def lab_value_percentiles_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 2.5th, 50th and 97.5th percentiles of numeric results per test."""
    return lab.value_percentiles(_results(spark, data_dir), _tests(spark, data_dir))


def lab_approx_patients_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per test code."""
    return lab.approx_patients_per_test(_results(spark, data_dir))


def lab_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results that the two profiles read differently."""
    return lab.profile_diff(_results(spark, data_dir), _tests(spark, data_dir))


def lab_profiles_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tuples whose copies differ between the strict and lenient reports."""
    return lab.profiles_side_by_side(_results(spark, data_dir), _tests(spark, data_dir), _patients(spark, data_dir))


def lab_patient_abnormal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reported contact with the sorted list of abnormal tests."""
    return lab.abnormal_panel(lab_report_strict(spark, data_dir))


def lab_abnormal_rate_by_test_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bad and of listed abnormal results per test code, the lenient way."""
    return lab.abnormal_rates_lenient(lab_classify_lenient(spark, data_dir))


def lab_abnormal_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two tests are abnormal in the same patients, the strict way."""
    return lab.abnormal_test_pairs(lab_classify_strict(spark, data_dir))


def lab_implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric results so far from the others of their test that a slip is likely."""
    return lab.implausible_values(_results(spark, data_dir), _tests(spark, data_dir))
