"""Reports over whole tables against a plain computation of the same rules."""

import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rawreport.plans import lab_queries, log_queries
from tests.helpers import local_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def field(line, n):
    parts = line.split("\t")
    return parts[n - 1] if n <= len(parts) else ""


def day(text):
    try:
        return datetime.strptime(text, "%Y%m%d%H%M%S").date() if re.fullmatch("[0-9]{14}", text) else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def log(folder):
    """Requests with a lookup line, and visitors placed in one region each."""
    regions = defaultdict(list)
    for row in table(folder, "ip_raw"):
        if row["data"] is not None:
            regions[field(row["data"], 1)].append(field(row["data"], 2))
    lines = [row["data"] for row in table(folder, "log_raw") if row["data"] is not None]
    detail = Counter((day(field(x, 4)), field(x, 5), field(x, 8), r) for x in lines for r in regions[field(x, 1)])
    visitors = {(field(x, 1), field(x, 8).split("/")[0]) for x in lines if regions[field(x, 1)]}
    usage = Counter((min(regions[ip], key=str.encode), browser) for ip, browser in visitors)
    return detail, usage


def test_log_reports(spark, folder, log):
    detail, usage = log
    assert local_rows(log_queries.log_detail(spark, folder)) == detail
    assert local_rows(log_queries.log_browser_usage(spark, folder)) == Counter((*k, n) for k, n in usage.items())
    most = defaultdict(int)
    for (region, _), n in usage.items():
        most[region] = max(most[region], n)
    assert local_rows(log_queries.log_top_browser(spark, folder)) == Counter(k for k, n in usage.items() if n == most[k[0]])


def verdict(value, low, high):
    """Of a number: outside its range, or normal where a bound is missing or kept."""
    return "Понижен" if low is not None and value < low else "Повышен" if high is not None and value > high else "Норма"


def test_strict_report(spark, folder):
    number = re.compile(r"[0-9]+\.?[0-9]*|\.[0-9]+")
    tests, contacts, bad = defaultdict(list), defaultdict(list), defaultdict(list)
    for t in table(folder, "lab_tests"):
        tests[t["id"]].append(t)
    for p in table(folder, "patients"):
        contacts[p["id"]].append((p["phone"], p["name"]))
    for r in table(folder, "lab_results"):
        value = (r["value"] if r["value"] is not None else "nan").replace(",", ".")
        for t in tests[r["test_id"]] if r["test_id"] is not None and r["patient_id"] is not None else []:
            if value[:1] == "П" or value == "+":
                bad[r["patient_id"]].append((t["name"], "Положительный"))
            elif number.fullmatch(value) and (v := verdict(float(value), t["min_value"], t["max_value"])) != "Норма":
                bad[r["patient_id"]].append((t["name"], v))
    want = Counter((*c, *row) for patient, rows in bad.items() if len(rows) >= 2 for row in rows for c in contacts[patient])
    assert local_rows(lab_queries.lab_report_strict(spark, folder)) == want
