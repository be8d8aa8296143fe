"""Visits against a plain computation, with an IP that sends a third of all lines."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from rawreport.plans.visits import page_transitions, request_bursts, visit_parts, visitor_retention, visits
from tests.test_approx_and_plans import plan_text
from tests.test_weblog_cases import lines, log_line

REGIONS = [("10.0.0.1", "b"), ("10.0.0.1", "a"), ("10.0.0.1", "a"), ("10.0.0.2", "c"), ("10.0.0.3", ""), ("10.0.0.9", "c")]


def made_up_log():
    draw, start = random.Random(4), datetime(2026, 3, 1, 22, 0, 0)
    rows = []
    for ip, n, hours in (("10.0.0.1", 400, 96), ("10.0.0.2", 300, 400), ("10.0.0.3", 60, 30), ("10.0.0.4", 20, 5)):
        rows += [(ip, start + timedelta(seconds=draw.randrange(hours * 60) * 60), f"/{draw.randrange(5)}") for _ in range(n)]
    # Exactly half an hour goes on, a second more does not.
    for seconds in (0, 1800, 3601, 3601, 5402):
        rows.append(("10.0.0.9", start + timedelta(days=30, seconds=seconds), "/x"))
    draw.shuffle(rows)
    return rows


def expected(rows, gap):
    by_ip = {}
    for ip, at, link in sorted(rows):
        runs = by_ip.setdefault(ip, [])
        if not runs or (at - runs[-1][-1][0]).total_seconds() > gap:
            runs.append([])
        runs[-1].append((at, link))
    region = {}
    for ip, name in REGIONS:
        region[ip] = min(region.get(ip, name), name)
    return Counter(
        (ip, region[ip], run[0][0], run[-1][0], len(run), len({link for _, link in run}))
        for ip, runs in by_ip.items() if ip in region for run in runs)


def test_visits_match_a_plain_computation(spark):
    rows = made_up_log()
    odd = [None, "", "10.0.0.1", log_line("10.0.0.1", "20260230000000", "/a", "X/1"), log_line("10.0.0.1", "", "/a", "X/1")]
    log = lines(spark, [log_line(ip, at.strftime("%Y%m%d%H%M%S"), link, "X/1") for ip, at, link in rows] + odd)
    ips = lines(spark, ["\t".join(r) for r in REGIONS] + [None])
    for gap, piece in ((1800, 3600), (1800, 600), (7200, 3600), (0, 86400)):
        assert Counter(map(tuple, visits(log, ips, gap, piece).collect())) == expected(rows, gap)


def test_lines_are_counted_without_being_sorted(spark):
    plan = plan_text(visit_parts(lines(spark, [log_line("10.0.0.1", "20260301000000", "/a", "X/1")])))
    assert "Window" not in plan and "Sort" not in plan


def test_a_busy_ip_is_dealt_out_by_time(spark):
    start = datetime(2026, 3, 1)
    busy = [("10.0.0.1", start + timedelta(seconds=60 * i), "/a") for i in range(3000)]
    rest = [(f"10.1.{i % 50}.1", start + timedelta(seconds=30 * i), "/a") for i in range(6000)]
    log = lines(spark, [log_line(ip, at.strftime("%Y%m%d%H%M%S"), link, "X/1") for ip, at, link in busy + rest])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = visit_parts(log).where("ip = '10.0.0.1'").groupBy(F.spark_partition_id()).agg(F.sum("requests")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 4 and max(r[1] for r in tasks) < 1000


def raw(rows):
    return [log_line(ip, at.strftime("%Y%m%d%H%M%S"), link, "X/1") for ip, at, link in rows]


def test_steps_between_pages_match_a_plain_computation(spark):
    rows = [(ip, at, link + "?q=1" * (at.minute % 2)) for ip, at, link in made_up_log()]
    log, ips = lines(spark, raw(rows) + [None, ""]), lines(spark, ["\t".join(r) for r in REGIONS])
    listed, steps, seen = {ip for ip, _ in REGIONS}, Counter(), {}
    for ip in listed:
        before = None
        for at, link in [*sorted((at, link) for i, at, link in rows if i == ip), (None, None)]:
            page = link and link.split("?")[0]
            joined = before and at and (at - before[0]).total_seconds() <= 1800
            apart = ([(before[1], None)] if before else []) + ([(None, page)] if at else [])
            for step in [(before[1], page)] if joined else apart:
                steps[step] += 1
                seen.setdefault(step, set()).add(ip)
            before = (at, page)
    want = {(*step, n, len(seen[step])) for step, n in steps.items()}
    for piece in (600, 3600, 864000):
        assert set(map(tuple, page_transitions(log, ips, slice_seconds=piece).collect())) == want


def test_bursts_cross_slices_and_take_the_earliest_peak(spark):
    start = datetime(2026, 3, 1, 23, 59, 0)
    rows = [("a", start + timedelta(seconds=s), "/") for s in (0, 30, 59, 60, 61, 119, 500, 520, 530, 559, 560)] + [("", start, "/")]
    for span in (1, 60, 4000):
        want = set()
        for ip in ("a", ""):
            times = sorted(at for i, at, _ in rows if i == ip)
            inside = {t: sum(0 <= (u - t).total_seconds() < span for u in times) for t in times}
            peak = max(inside.values())
            want.add((ip, len(times), peak, min(t for t in times if inside[t] == peak)))
        for piece in (60, 3600):
            assert set(map(tuple, request_bursts(lines(spark, raw(rows) + [None]), span, piece).collect())) == want


def test_visitors_return_in_later_weeks(spark):
    sunday = datetime(2026, 3, 1, 12)
    rows = [(ip, sunday + timedelta(days=d), "/") for ip, d in (("10.0.0.1", 0), ("10.0.0.1", 1), ("10.0.0.1", 15), ("10.0.0.2", 0), ("10.0.0.2", 0), ("10.0.0.3", 1), ("10.0.0.5", 1))]
    ips = lines(spark, ["10.0.0.1\tr", "10.0.0.2\tr", "10.0.0.2\ts", "10.0.0.3\tr"])
    first, second = date(2026, 2, 23), date(2026, 3, 2)
    assert set(map(tuple, visitor_retention(lines(spark, raw(rows)), ips).collect())) == {
        ("r", first, 0, 2, 2, 1.0), ("r", first, 1, 1, 2, 0.5), ("r", first, 3, 1, 2, 0.5), ("r", second, 0, 1, 1, 1.0)}
