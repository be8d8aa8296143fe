"""Visitors over time: visits, steps between pages, bursts and returns.

A visit is a run of one IP's requests without a long silence.

A proxy IP may send a third of all lines, so no task ever gets all requests of an IP. Each IP's
time line is cut into slices, visits are found inside each slice, and what remains, a few
parts of visits per slice, is joined again where no silence lies at the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawreport.functions import field, instant_to_wall_clock, parse_ts14, ts14_instant
from rawreport.operators.staging import stage
from rawreport.plans.weblog import ip_dimension

#: Seconds of silence after which a request begins a new visit, and seconds of a slice.
GAP, SLICE = 30 * 60, 60 * 60


def _begin_of_run(previous_end: Column, gap: int, window: Window) -> tuple[Column, Column]:
    """Whether a row comes more than ``gap`` after the one before, and where its run began."""
    opens = F.coalesce(F.col("begin") - previous_end > gap, F.lit(True))
    return opens, F.max(F.when(F.col("_opens"), F.col("begin"))).over(window)


def visit_parts(log_raw: DataFrame, gap: int = GAP, slice_seconds: int = SLICE) -> DataFrame:
    """``[ip, slice, link, begin, end, requests]``: requests per link of each part of a visit.

    No slice of time is longer than ``gap``, so what an IP requests in one belongs to one
    visit, and lines only need counting, not sorting. ``begin`` and ``end`` are the first and last
    request times of the link there, in seconds. Lines without a valid request time are left out.
    """
    slice_seconds = max(1, min(slice_seconds, gap))
    lines = log_raw.where(F.col("data").isNotNull()).select(
        field("data", 1).alias("ip"), F.unix_seconds(ts14_instant(field("data", 4))).alias("begin"), field("data", 5).alias("link"),
    ).where(F.col("begin").isNotNull()).withColumn("slice", F.floor(F.col("begin") / slice_seconds))
    return lines.groupBy("ip", "slice", "link").agg(
        F.min("begin").alias("begin"), F.max("begin").alias("end"), F.count(F.lit(1)).alias("requests"))


def visits(log_raw: DataFrame, ip_raw: DataFrame, gap: int = GAP, slice_seconds: int = SLICE) -> DataFrame:
    """``[ip, region, visit_start, visit_end, requests, n_links]``, a row per visit of a listed IP.

    A request at most ``gap`` seconds after the one before belongs to the same visit, over
    midnight and for any length. ``region`` is the IP's smallest. ``slice_seconds`` only decides
    how finely the work is divided.
    """
    by_link = stage(visit_parts(log_raw, gap, slice_seconds), "visit_parts")
    parts = by_link.groupBy("ip", "slice").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).join(ip_dimension(ip_raw).select("ip", "region"), "ip")
    window = Window.partitionBy("ip").orderBy("begin")
    opens, begin = _begin_of_run(F.lag("end").over(window), gap, window)
    placed = parts.withColumn("_opens", opens).withColumn("visit_start", begin).select("ip", "slice", "region", "visit_start")
    found = by_link.join(placed, ["ip", "slice"]).groupBy("ip", "region", "visit_start").agg(
        F.max("end").alias("visit_end"), F.sum("requests").alias("requests"), F.count_distinct("link").alias("n_links"))
    return found.select(
        "ip", "region", *(instant_to_wall_clock(F.timestamp_seconds(c)).alias(c) for c in ("visit_start", "visit_end")), "requests", "n_links")


def _steps(last: Column, following: Column, gap: int) -> Column:
    """Steps from one request to the next of its IP: one within a visit, else an exit and an entry."""
    nothing = F.lit(None).cast("string")

    def step(a: Column, b: Column) -> Column:
        return F.struct(a.alias("from_page"), b.alias("to_page"))

    leave, enter = step(last["page"], nothing), step(nothing, following["page"])
    return (
        F.when(following.isNull(), F.array(leave)).when(last.isNull(), F.array(enter))
        .when(following["at"] - last["at"] <= gap, F.array(step(last["page"], following["page"]))).otherwise(F.array(leave, enter)))


def page_transitions(log_raw: DataFrame, ip_raw: DataFrame, gap: int = GAP, slice_seconds: int = SLICE) -> DataFrame:
    """``[from_page, to_page, n_steps, n_visitors]``: which page follows which within visits.

    A page is a link without its query. Requests of one second follow each other by link. The
    first request of a visit comes from page NULL and the last one leads there. As in
    ``visits``, an IP's requests are ordered in slices of time; only the first and last
    request of each slice are then put in order over the whole time.
    """
    lines = log_raw.where(F.col("data").isNotNull()).select(
        field("data", 1).alias("ip"), F.unix_seconds(ts14_instant(field("data", 4))).alias("at"), field("data", 5).alias("link"),
    ).where(F.col("at").isNotNull())
    window = Window.partitionBy("ip", F.floor(F.col("at") / slice_seconds)).orderBy("at", "link")
    request = F.struct("at", F.substring_index("link", "?", 1).alias("page"))
    ordered = lines.select(
        "ip", F.floor(F.col("at") / slice_seconds).alias("slice"), request.alias("request"),
        F.lead(request).over(window).alias("following"), F.lag("at").over(window).isNull().alias("first"))
    # Steps inside a slice are known now; its first and last request still wait for their neighbours.
    known = F.when(F.col("following").isNotNull(), _steps(F.col("request"), F.col("following"), gap))
    kinds = F.concat(
        F.transform(F.coalesce(known, F.array().cast("array<struct<from_page:string,to_page:string>>")),
                    lambda s: F.struct(s.alias("step"), F.lit(None).cast("struct<at:bigint,page:string>").alias("first"),
                                       F.lit(None).cast("struct<at:bigint,page:string>").alias("last"))),
        F.when(F.col("first") | F.col("following").isNull(), F.array(F.struct(
            F.lit(None).cast("struct<from_page:string,to_page:string>").alias("step"),
            F.when(F.col("first"), F.col("request")).alias("first"), F.when(F.col("following").isNull(), F.col("request")).alias("last"),
        ))).otherwise(F.array()))
    counted = stage(
        ordered.select("ip", "slice", F.explode(kinds).alias("k")).groupBy("ip", "slice", "k.step", "k.first", "k.last")
        .agg(F.count(F.lit(1)).alias("n")), "page_steps")

    over_time = Window.partitionBy("ip").orderBy("slice")
    ends = counted.where("step is null").groupBy("ip", "slice").agg(F.max("first").alias("first"), F.max("last").alias("last"))
    joined = ends.withColumn("next", F.lead("first").over(over_time)).withColumn("before", F.lag("slice").over(over_time))
    entry = F.when(F.col("before").isNull(), _steps(F.lit(None).cast("struct<at:bigint,page:string>"), F.col("first"), gap)).otherwise(F.array())
    between = joined.select("ip", F.explode(F.concat(_steps(F.col("last"), F.col("next"), gap), entry)).alias("step"), F.lit(1).alias("n"))
    per_ip = counted.where("step is not null").select("ip", "step", "n").unionByName(between).groupBy("ip", "step").agg(F.sum("n").alias("n"))
    return (
        per_ip.join(ip_dimension(ip_raw).select("ip"), "ip", "left_semi")
        .groupBy("step.from_page", "step.to_page").agg(F.sum("n").alias("n_steps"), F.count(F.lit(1)).alias("n_visitors")))


def request_bursts(log_raw: DataFrame, span: int = 60, slice_seconds: int = SLICE) -> DataFrame:
    """``[ip, n_requests, peak_requests, peak_start]``: the busiest ``span`` seconds of every IP.

    Requests are counted per second first. Each slice of an IP's time also sees the seconds
    just after it, so windows that begin in it are counted whole and no task needs the
    whole time of an IP. The earliest busiest window counts.
    """
    slice_seconds = max(slice_seconds, span)
    seconds = (
        log_raw.where(F.col("data").isNotNull())
        .select(field("data", 1).alias("ip"), F.unix_seconds(ts14_instant(field("data", 4))).alias("at")).where(F.col("at").isNotNull())
        .groupBy("ip", "at").agg(F.count(F.lit(1)).alias("n")))
    own = F.floor(F.col("at") / slice_seconds)
    slices = F.when(F.col("at") % slice_seconds < span - 1, F.array(own, own - 1)).otherwise(F.array(own))
    window = Window.partitionBy("ip", "slice").orderBy("at").rangeBetween(0, span - 1)
    starts = (
        seconds.withColumn("own", own).withColumn("slice", F.explode(slices))
        .withColumn("inside", F.sum("n").over(window)).where("slice = own"))
    best = starts.groupBy("ip").agg(
        F.sum("n").alias("n_requests"), F.max(F.struct("inside", (-F.col("at")).alias("back"))).alias("peak"))
    return best.select(
        "ip", "n_requests", F.col("peak.inside").alias("peak_requests"),
        instant_to_wall_clock(F.timestamp_seconds(-F.col("peak.back"))).alias("peak_start"))


def visitor_retention(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[region, cohort_week, weeks_later, visitors, cohort_size, share]``: who comes back when.

    Weeks begin on Monday, and an IP belongs to the week of its first request. Lines become one
    row per IP and week before anything is joined.
    """
    week = F.date_trunc("week", parse_ts14(field("data", 4))).cast("date")
    weeks = log_raw.where(F.col("data").isNotNull()).select(field("data", 1).alias("ip"), week.alias("week")).where(
        F.col("week").isNotNull()).groupBy("ip").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    seen = weeks.join(ip_dimension(ip_raw).select("ip", "region"), "ip").select("region", "cohort_week", F.explode("weeks").alias("week"))
    counts = seen.groupBy("region", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("visitors"))
    size = F.max("visitors").over(Window.partitionBy("region", "cohort_week"))  # all of a cohort are there in week 0
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("visitors") / F.col("cohort_size"))
