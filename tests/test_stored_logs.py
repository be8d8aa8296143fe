"""Stored log tables: single days replaced, and deliveries that show in both tables at once."""

from collections import Counter
from datetime import date

import pytest

from rawreport.operators import GateError
from rawreport.plans import weblog
from rawreport.plans.deliveries import LogStore
from rawreport.sources import fresh_database
from tests.helpers import local_rows
from tests.test_weblog_cases import lines, log_line

IPS = ["10.0.0.1\tnorth", "10.0.0.1\tnorth", "10.0.0.2\tsouth", None]


def on_day(day, ip="10.0.0.1", agent="Opera/1", link="/a"):
    return log_line(ip, f"202603{day:02d}100000", link, agent)


def stored(store):
    return local_rows(store.detail()), local_rows(store.report())


def whole(spark, log):
    log, ips = lines(spark, log), lines(spark, IPS)
    report = weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(log, ips)))
    return local_rows(weblog.enrich(log, ips)), local_rows(report)


def test_deliveries_show_in_both_tables_at_once(spark, monkeypatch):
    first = [on_day(1), on_day(1), on_day(2, "10.0.0.2"), None]
    second = [on_day(3), on_day(3, "10.0.0.2", "Edge/2"), on_day(4, "10.0.0.2", "Edge/2"), on_day(4, "10.9.9.9")]
    database, ips = fresh_database(spark, "deliveries"), lines(spark, IPS)
    store = LogStore(spark, database)
    assert stored(store) == (Counter(), Counter())
    assert store.add(lines(spark, first), ips, "one")
    assert stored(store) == whole(spark, first)

    write = LogStore._store
    for broken in ("detail_rows", "report_rows", "visitors", "finished_runs"):
        def fail(self, rows, table, broken=broken):
            if table == broken:
                raise OSError("made up for the test")
            write(self, rows, table)

        monkeypatch.setattr(LogStore, "_store", fail)
        with pytest.raises(OSError):
            store.add(lines(spark, second), ips, "two")
        assert stored(LogStore(spark, database)) == whole(spark, first)
    monkeypatch.undo()

    assert store.add(lines(spark, second), ips, "two")
    assert stored(store) == whole(spark, first + second)
    assert not store.add(lines(spark, second), ips, "two")
    for bad in (on_day(40), on_day(5, link="x" * 51)):
        with pytest.raises(GateError):
            store.add(lines(spark, [bad]), ips, "three")
    assert stored(store) == whole(spark, first + second)


def test_overlong_values_with_a_busy_ip(spark):
    log = [on_day(1, link=f"/{i}" + "x" * 50) for i in range(30)] * 2 + [on_day(1, "10.0.0.2", agent="A" * 201), on_day(1, "10.0.0.7", link="y" * 60)]
    ips = lines(spark, [*IPS, "10.0.0.2\t" + "z" * 31])
    report = spark.createDataFrame([("north", "b" * 11), ("south", "b" * 11), ("south", "c")], "region string, browser string")
    want = {("link", f"/{i}" + "x" * 50, len(f"/{i}") + 50, 4) for i in range(30)} | {
        ("user_agent", "A" * 201, 201, 2), ("region", "z" * 31, 31, 1), ("browser", "b" * 11, 11, 2)}
    for rows_per_split in (1_000_000, 7):
        assert set(map(tuple, weblog.overlong_values(lines(spark, log), ips, report, rows_per_split).collect())) == want
