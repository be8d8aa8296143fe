"""Implausible results, and a stored report brought up to date after ranges were revised."""

from collections import Counter

import pytest
from rawreport.plans import lab
from rawreport.sources import append
from tests.helpers import local_rows
from tests.test_lab_cases import catalogue, results_table


def test_implausible_values_are_far_from_the_median(spark):
    values = ["4", "4,5", "5.", "5", "6", "50", "50", "4.4", "word", None, "-7"]
    rows = [(i, "GLU", v) for i, v in enumerate(values)] + [(1, "HGB", "3"), (2, "HGB", "3"), (3, "HGB", "900"), (None, "GLU", "44"), (1, "X", "1")]
    tests = catalogue(spark).union(catalogue(spark).where("id = 'GLU'"))
    # Numbers of GLU: 4 4.4 4.5 5 5 6 44 50 50, so the median is 5; distances 0 0 .5 .6 1 1 39 45 45 give 1.
    assert local_rows(lab.implausible_values(results_table(spark, rows), tests)) == Counter({
        (None, "GLU", "44", 5.0, 1.0): 1, (5, "GLU", "50", 5.0, 1.0): 1, (6, "GLU", "50", 5.0, 1.0): 1})
    assert lab.implausible_values(results_table(spark, rows), tests, k=45).count() == 0
