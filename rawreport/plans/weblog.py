"""Web-log report: parse raw lines, attach a region by client IP, rank browsers.

Inputs are two one-column line tables (``data`` string):

* IP lookup lines: ``ip <TAB> region``.
* Log lines: ``ip <TAB> - <TAB> - <TAB> yyyyMMddHHmmss <TAB> link <TAB> status <TAB>
  bytes <TAB> user agent``.

Plans that only need counts aggregate the log per client IP (or per IP and another
key) *before* joining the lookup. Partial aggregation then collapses a proxy IP that
sends a large share of all lines inside each map task, so neither the shuffle nor the
join sees it as a hot key. Only the enriched detail table joins every line, and that
join is left to a sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawreport.functions import browser_token, char_count, field, field_count, is_ts14, parse_ts14
from rawreport.operators.staging import stage
from rawreport.operators import (
    HOT_KEY_ROWS,
    copies_of,
    split_hot_keys_join,
    top_per_group,
    top_with_ties,
)

# Column widths of the stored log tables, in characters.
DETAIL_WIDTHS = {"link": 50, "user_agent": 200, "region": 30}
REPORT_WIDTHS = {"region": 30, "browser": 10}
DETAIL_DDL = "dt DATE, link VARCHAR(50), user_agent VARCHAR(200), region VARCHAR(30)"
REPORT_DDL = "region VARCHAR(30), browser VARCHAR(10)"


# ---------------------------------------------------------------- parsing


def parse_ips(ip_raw: DataFrame) -> DataFrame:
    """``[ip, region]``: fields 1 and 2 of every lookup line, literally split.

    One row per input row; a missing field is '' and a NULL line gives NULLs.
    """
    return ip_raw.select(field("data", 1).alias("ip"), field("data", 2).alias("region"))


def parse_lines(log_raw: DataFrame, on_bad_time: str = "null") -> DataFrame:
    """``[ip, dt, link, user_agent]`` of every log line.

    A request time that is not a valid 14-digit timestamp gives a NULL ``dt`` by
    default; with ``on_bad_time="fail"`` the query fails when it meets such a line.
    """
    if on_bad_time not in ("null", "fail"):
        raise ValueError("on_bad_time must be 'null' or 'fail'")
    text = field("data", 4)
    ts = parse_ts14(text)
    if on_bad_time == "fail":
        ts = F.when(F.col("data").isNotNull() & ts.isNull(), F.raise_error(
            F.concat(F.lit("invalid request time: "), text))).otherwise(ts)
    return log_raw.select(
        field("data", 1).alias("ip"),
        ts.cast("date").alias("dt"),
        field("data", 5).alias("link"),
        field("data", 8).alias("user_agent"),
    )


def lookup_lines(ip_raw: DataFrame) -> DataFrame:
    """Lookup lines that can match a log line: ``[ip, region]`` with a non-NULL region.

    The region is NULL only for a NULL line, so this drops exactly the NULL lines; an
    empty region is kept.
    """
    return parse_ips(ip_raw).where(F.col("region").isNotNull())


def ip_dimension(ip_raw: DataFrame) -> DataFrame:
    """``[ip, region, n_lines]``: one row per IP, placed in its smallest region.

    ``region`` is the minimum by code point ('' sorts first) and ``n_lines`` counts the
    lookup lines of the IP, repeats included. Values are not trimmed or folded.
    """
    return (
        lookup_lines(ip_raw)
        .groupBy("ip")
        .agg(F.min("region").alias("region"), F.count(F.lit(1)).alias("n_lines"))
    )


def _region_multiplicity(ip_raw: DataFrame) -> DataFrame:
    """``[ip, region, _k]``: how many lookup lines pair each IP with each region."""
    return lookup_lines(ip_raw).groupBy("ip", "region").agg(F.count(F.lit(1)).alias("_k"))


# ---------------------------------------------------------------- enriched detail


def enrich(
    log_raw: DataFrame,
    ip_raw: DataFrame,
    keep_ip: bool = False,
    on_bad_time: str = "null",
    ip_sizes: DataFrame | None = None,
    rows_per_split: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Enriched log: one row per (log line, lookup line) pair with equal IPs.

    ``[dt, link, user_agent, region]`` (plus ``ip`` when ``keep_ip``). Unknown IPs are
    dropped, an IP listed k times yields k rows per line, repeated lines repeat.
    ``on_bad_time`` is passed to ``parse_lines``. With ``ip_sizes`` (``[ip, n]`` lines
    per IP, e.g. from ``line_stats``) IPs with more than ``rows_per_split`` lines are
    split over several join tasks; otherwise skewed partitions are left to adaptive
    execution.
    """
    lines = parse_lines(log_raw, on_bad_time).where(F.col("ip").isNotNull())
    if ip_sizes is None:
        joined = lines.join(lookup_lines(ip_raw), "ip")
    else:
        joined = split_hot_keys_join(lines, lookup_lines(ip_raw), "ip", ip_sizes, "inner", rows_per_split)
    cols = ["dt", "link", "user_agent", "region"]
    return joined.select(*(["ip"] if keep_ip else []), *cols)


def detail_counts(
    log_raw: DataFrame, ip_raw: DataFrame, line_keys: list[str], where=None
) -> DataFrame:
    """Row counts of the enriched log grouped by ``region`` and ``line_keys``.

    Equal to ``enrich(...).groupBy("region", *line_keys).count()``, computed without
    materialising the enriched rows: lines are counted per (ip, *line_keys) first,
    joined to the per-(ip, region) lookup multiplicity, and the products summed.
    ``where`` optionally filters parsed lines before counting.
    """
    lines = parse_lines(log_raw).where(F.col("ip").isNotNull())
    if where is not None:
        lines = lines.where(where)
    per_ip = lines.groupBy("ip", *line_keys).agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_ip.join(_region_multiplicity(ip_raw), "ip")
        .groupBy(*line_keys, "region")
        .agg(F.sum(F.col("_c") * F.col("_k")).cast("bigint").alias("hits"))
    )


# ---------------------------------------------------------------- popularity report


def distinct_visitors(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[ip, browser, region]``: distinct (IP, browser) pairs of matched lines.

    The region is the IP's smallest region. Time plays no part. Pairs are made
    distinct before the lookup join, which is equivalent because an IP's region does
    not depend on the browser.
    """
    pairs = (
        log_raw.select(field("data", 1).alias("ip"), browser_token(field("data", 8)).alias("browser"))
        .where(F.col("ip").isNotNull())
        .distinct()
    )
    return pairs.join(ip_dimension(ip_raw).select("ip", "region"), "ip").select("ip", "browser", "region")


def browser_usage(visitors: DataFrame) -> DataFrame:
    """``[region, browser, use_count]``: distinct IPs per region and browser."""
    return visitors.groupBy("region", "browser").agg(F.count(F.lit(1)).alias("use_count"))


def browser_rank(usage: DataFrame) -> DataFrame:
    """Usage rows with ``rank`` within the region by descending ``use_count`` (ties share)."""
    return top_per_group(usage, ["region"], F.desc("use_count")).select(
        "region", "browser", "use_count", "rank"
    )


def top_browsers(usage: DataFrame, keep_count: bool = False) -> DataFrame:
    """The most used browser, or all tied ones, per region."""
    top = top_with_ties(usage, ["region"], F.desc("use_count"))
    return top.select("region", "browser", *(["use_count"] if keep_count else []))


def browser_share(usage: DataFrame) -> DataFrame:
    """Usage rows with ``share`` = use_count / region total."""
    total = F.sum("use_count").over(Window.partitionBy("region"))
    return usage.withColumn("share", F.col("use_count") / total)


def top_browsers_for_days(
    log_raw: DataFrame, ip_raw: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """``[region, browser, use_count]`` winners counting only lines dated in the range."""
    lines = parse_lines(log_raw).where(
        F.col("ip").isNotNull() & F.col("dt").between(F.lit(first_day), F.lit(last_day))
    )
    pairs = lines.select("ip", browser_token("user_agent").alias("browser")).distinct()
    visitors = pairs.join(ip_dimension(ip_raw).select("ip", "region"), "ip")
    return top_browsers(browser_usage(visitors), keep_count=True)


def top_browsers_daily(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[dt, region, browser, use_count]``: winners per region and request day."""
    triples = (
        parse_lines(log_raw)
        .where(F.col("ip").isNotNull())
        .select("dt", "ip", browser_token("user_agent").alias("browser"))
        .distinct()
    )
    usage = (
        triples.join(ip_dimension(ip_raw).select("ip", "region"), "ip")
        .groupBy("dt", "region", "browser")
        .agg(F.count(F.lit(1)).alias("use_count"))
    )
    return top_with_ties(usage, ["dt", "region"], F.desc("use_count")).select(
        "dt", "region", "browser", "use_count"
    )


def top_browsers_weekly(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[week_start, region, browser, use_count]``: top browsers per region and week from Monday.

    A visitor counts once a week; lines with invalid times form a week of their own (NULL).
    """
    visitors = log_raw.where(F.col("data").isNotNull()).select(
        F.date_trunc("week", parse_ts14(field("data", 4))).cast("date").alias("week_start"),
        field("data", 1).alias("ip"), browser_token(field("data", 8)).alias("browser"),
    ).distinct()
    usage = visitors.join(ip_dimension(ip_raw).select("ip", "region"), "ip").groupBy("week_start", "region", "browser").agg(
        F.count(F.lit(1)).alias("use_count"))
    return top_with_ties(usage, ["week_start", "region"], F.desc("use_count")).select(
        "week_start", "region", "browser", "use_count")


def approx_browser_usage(log_raw: DataFrame, ip_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``[region, browser, approx_count]``: HyperLogLog++ estimates of distinct IPs.

    Lines are first reduced to distinct (IP, browser) pairs by partial aggregation, so
    no plan shuffles every line and a busy IP is one row.
    """
    pairs = log_raw.where(F.col("data").isNotNull()).select(
        field("data", 1).alias("ip"), browser_token(field("data", 8)).alias("browser")
    ).distinct()
    return pairs.join(ip_dimension(ip_raw).select("ip", "region"), "ip").groupBy("region", "browser").agg(
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("approx_count")
    )


# ---------------------------------------------------------------- traffic reports


def daily_visitors(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[dt, region, visitors]``: distinct IPs per request day and region."""
    ip_days = parse_lines(log_raw).where(F.col("ip").isNotNull()).select("ip", "dt").distinct()
    return (
        ip_days.join(ip_dimension(ip_raw).select("ip", "region"), "ip")
        .groupBy("dt", "region")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


def top_links(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[region, link, hits]``: the most requested link or tied links per region."""
    hits = detail_counts(log_raw, ip_raw, ["link"])
    return top_with_ties(hits, ["region"], F.desc("hits")).select("region", "link", "hits")


def visitor_activity_percentiles(
    log_raw: DataFrame, ip_raw: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """``[region, n_ips, p50, p90, p99]`` of matched lines per IP, approximately.

    ``percentile_approx`` returns actual per-IP counts with rank error at most
    n / accuracy.
    """
    per_ip = (
        log_raw.select(field("data", 1).alias("ip"))
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pct = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        per_ip.join(ip_dimension(ip_raw).select("ip", "region"), "ip")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_ips"), pct.alias("_p"))
        .select(
            "region",
            "n_ips",
            F.col("_p")[0].cast("bigint").alias("p50"),
            F.col("_p")[1].cast("bigint").alias("p90"),
            F.col("_p")[2].cast("bigint").alias("p99"),
        )
    )


def hourly_hits(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[window_start, region, hits]``: enriched rows per request hour and region.

    Lines with invalid times are left out. This is the batch form of the hourly
    stream's result.
    """
    hour = F.date_trunc("hour", parse_ts14(field("data", 4)))
    per_ip = (
        log_raw.select(field("data", 1).alias("ip"), hour.alias("window_start"))
        .where(F.col("ip").isNotNull() & F.col("window_start").isNotNull())
        .groupBy("ip", "window_start")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return (
        per_ip.join(_region_multiplicity(ip_raw), "ip")
        .groupBy("window_start", "region")
        .agg(F.sum(F.col("_c") * F.col("_k")).cast("bigint").alias("hits"))
    )


def daily_match_rate(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[dt, lines, matched_lines, match_rate]`` per request day (NULL for bad times).

    A line is matched when its IP has a lookup line with a region. Lines are counted
    per (IP, day) first, so the lookup join sees one row per IP and day.
    """
    per_ip_day = (
        parse_lines(log_raw)
        .where(F.col("ip").isNotNull())
        .groupBy("ip", "dt")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    known = lookup_lines(ip_raw).select("ip").distinct().withColumn("_m", F.lit(1))
    return (
        per_ip_day.join(known, "ip", "left")
        .groupBy("dt")
        .agg(
            F.sum("_c").cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.when(F.col("_m") == 1, F.col("_c"))), F.lit(0)).cast("bigint").alias("matched_lines"),
        )
        .withColumn("match_rate", F.col("matched_lines") / F.col("lines"))
    )


def first_visits_daily(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[dt, region, new_visitors]``: IPs whose first valid request falls on each day.

    Each matched IP, placed in its smallest region, counts once, on the earliest
    valid request date among its lines; IPs with no valid time are left out.
    """
    first = (
        parse_lines(log_raw)
        .where(F.col("ip").isNotNull() & F.col("dt").isNotNull())
        .groupBy("ip")
        .agg(F.min("dt").alias("dt"))
    )
    return (
        first.join(ip_dimension(ip_raw).select("ip", "region"), "ip")
        .groupBy("dt", "region")
        .agg(F.count(F.lit(1)).alias("new_visitors"))
    )


def errors_by_page(log_raw: DataFrame) -> DataFrame:
    """``[page, n_lines, n_client_errors, n_server_errors, error_rate]`` over all lines.

    A page is a link without its query; 4xx and 5xx statuses are errors.
    """
    status = field("data", 6)
    counts = (
        log_raw.where(F.col("data").isNotNull())
        .select(F.substring_index(field("data", 5), "?", 1).alias("page"), status.alias("status"))
        .groupBy("page").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("status").rlike("\\A4[0-9][0-9]\\z"), 1)).alias("n_client_errors"),
            F.count(F.when(F.col("status").rlike("\\A5[0-9][0-9]\\z"), 1)).alias("n_server_errors"))
    )
    return counts.withColumn("error_rate", (F.col("n_client_errors") + F.col("n_server_errors")) / F.col("n_lines"))


def top_ips(log_raw: DataFrame, n: int = 20) -> DataFrame:
    """``[ip, lines, share]``: the ``n`` busiest client IPs plus any tied with the n-th.

    The log is read once, for the stored counts per IP. The n-th count comes from a
    distributed top-n over them (each partition keeps n rows).
    """
    lines = log_raw.where(F.col("data").isNotNull()).select(field("data", 1).alias("ip"))
    counts = stage(lines.groupBy("ip").agg(F.count(F.lit(1)).alias("lines")), "lines_per_ip")
    nth = counts.orderBy(F.desc("lines")).limit(n).agg(F.min("lines")).scalar()
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= nth).select("ip", "lines", (F.col("lines") / total).alias("share"))


# ---------------------------------------------------------------- data quality


def invalid_timestamps(log_raw: DataFrame) -> DataFrame:
    """``[data, ts_text]``: non-NULL lines whose field 4 is not a valid request time."""
    ts_text = field("data", 4)
    return log_raw.where(F.col("data").isNotNull() & ~is_ts14(ts_text)).select(
        "data", ts_text.alias("ts_text")
    )


def unmatched_ips(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """``[ip, n_lines]``: log IPs equal to field 1 of no non-NULL lookup line."""
    per_ip = (
        log_raw.where(F.col("data").isNotNull())
        .select(field("data", 1).alias("ip"))
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    known = parse_ips(ip_raw).where(F.col("ip").isNotNull()).select("ip").distinct()
    return per_ip.join(known, "ip", "left_anti")


def conflicting_ips(ip_raw: DataFrame) -> DataFrame:
    """``[ip, n_regions, regions]``: IPs listed with two or more distinct regions."""
    pairs = parse_ips(ip_raw).where(F.col("ip").isNotNull()).distinct()
    return (
        pairs.groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("n_regions"),
            F.sort_array(F.collect_list("region")).alias("regions"),
        )
        .where(F.col("n_regions") >= 2)
    )


def duplicate_lines(log_raw: DataFrame) -> DataFrame:
    """``[data, copies]``: non-NULL lines occurring more than once."""
    return copies_of(log_raw.where(F.col("data").isNotNull()), ["data"])


def overlong_values(
    log_raw: DataFrame, ip_raw: DataFrame, report: DataFrame, rows_per_split: int = HOT_KEY_ROWS
) -> DataFrame:
    """``[column_name, value, length, n_rows]``: values longer than their table width.

    Link, user agent and region are counted over enriched detail rows, in one pass over the
    log and without materialising the rows; browser over the given report rows. A region too long for
    both tables is counted from the detail rows only, and every report region is a
    detail region.
    """
    parsed = parse_lines(log_raw.where(F.col("data").isNotNull()))
    long = [F.struct(F.lit(c).alias("column_name"), F.when(char_count(c) > DETAIL_WIDTHS[c], F.col(c)).alias("value"))
            for c in ("link", "user_agent")]
    # Every line also counts for its IP's regions, as a value that is not known yet.
    found = F.filter(F.array(*long, F.struct(F.lit("region").alias("column_name"), F.lit("").alias("value"))), lambda v: v["value"].isNotNull())
    per_ip = stage(
        parsed.select("ip", F.explode(found).alias("v")).groupBy("ip", "v.column_name", "v.value").agg(F.count(F.lit(1)).alias("_c")),
        "long_values_per_ip")
    listed = _region_multiplicity(ip_raw)
    values = per_ip.where("column_name <> 'region'")
    # A busy IP may send very many different long links.
    in_lines = split_hot_keys_join(
        values, listed.groupBy("ip").agg(F.sum("_k").alias("_k")), "ip", values.groupBy("ip").agg(F.count(F.lit(1)).alias("n")),
        rows_per_split=rows_per_split)
    in_regions = per_ip.where("column_name = 'region'").drop("value").join(
        listed.where(char_count("region") > DETAIL_WIDTHS["region"]).withColumnRenamed("region", "value"), "ip")
    details = in_lines.unionByName(in_regions).groupBy("column_name", "value").agg(
        F.sum(F.col("_c") * F.col("_k")).cast("bigint").alias("n_rows"))
    browsers = (
        report.where(char_count("browser") > REPORT_WIDTHS["browser"])
        .groupBy(F.col("browser").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("browser").alias("column_name"), "value", "n_rows")
    )
    return details.unionByName(browsers).select("column_name", "value", char_count("value").cast("int").alias("length"), "n_rows")


def match_summary(log_raw: DataFrame, ip_raw: DataFrame) -> DataFrame:
    """One row of line counts: total, NULL, short, bad time, matched, detail, empty region.

    Lines are first reduced to per-IP counts (NULL lines form the NULL-IP group), then
    joined to per-IP lookup counts and summed, all in one plan.
    """
    per_ip = log_raw.groupBy(field("data", 1).alias("ip")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(field_count("data") < 8, 1)).alias("n_short"),
        F.count(F.when(F.col("data").isNotNull() & ~is_ts14(field("data", 4)), 1)).alias("n_bad"),
    )
    known = (
        parse_ips(ip_raw)
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("k_all"),
            F.count(F.when(F.col("region").isNotNull(), 1)).alias("k"),
            F.count(F.when(F.col("region") == "", 1)).alias("k_empty"),
        )
    )
    j = per_ip.join(known, "ip", "left")
    n = F.col("n")
    return j.agg(
        F.sum(n).alias("total_lines"),
        F.sum(F.when(F.col("ip").isNull(), n).otherwise(0)).alias("null_lines"),
        F.sum("n_short").alias("short_lines"),
        F.sum("n_bad").alias("bad_time_lines"),
        F.sum(F.when(F.col("k_all") > 0, n).otherwise(0)).alias("matched_lines"),
        F.sum(n * F.coalesce(F.col("k"), F.lit(0))).alias("detail_rows"),
        F.sum(n * F.coalesce(F.col("k_empty"), F.lit(0))).alias("empty_region_rows"),
    ).select(*(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "total_lines", "null_lines", "short_lines", "bad_time_lines",
        "matched_lines", "detail_rows", "empty_region_rows"]))


def line_stats(log_raw: DataFrame) -> DataFrame:
    """``[ip, n, n_bad, n_ll, n_lu]`` per client IP of non-NULL lines: lines, invalid
    times, links over 50 and user agents over 200 characters."""
    lines = log_raw.where(F.col("data").isNotNull()).select(
        field("data", 1).alias("ip"),
        (~is_ts14(field("data", 4))).alias("bad"),
        (char_count(field("data", 5)) > DETAIL_WIDTHS["link"]).alias("ll"),
        (char_count(field("data", 8)) > DETAIL_WIDTHS["user_agent"]).alias("lu"),
    )
    return lines.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("bad"), 1)).alias("n_bad"),
        F.count(F.when(F.col("ll"), 1)).alias("n_ll"),
        F.count(F.when(F.col("lu"), 1)).alias("n_lu"),
    )


def detail_violations(log_raw: DataFrame, ip_raw: DataFrame, per_ip: DataFrame | None = None) -> DataFrame:
    """One row counting enriched rows that would fail the detail table.

    ``bad_time`` counts rows with an invalid request time, and ``long_link``,
    ``long_user_agent`` and ``long_region`` rows over the column widths. Computed from
    per-IP aggregates (``line_stats``, which may be passed in precomputed), so
    validating costs far less than building the rows.
    """
    per_ip = line_stats(log_raw) if per_ip is None else per_ip
    known = lookup_lines(ip_raw).groupBy("ip").agg(
        F.count(F.lit(1)).alias("k"),
        F.count(F.when(char_count("region") > DETAIL_WIDTHS["region"], 1)).alias("k_long"),
    )
    j = per_ip.join(known, "ip")
    return j.agg(
        F.coalesce(F.sum(F.col("n_bad") * F.col("k")), F.lit(0)).cast("bigint").alias("bad_time"),
        F.coalesce(F.sum(F.col("n_ll") * F.col("k")), F.lit(0)).cast("bigint").alias("long_link"),
        F.coalesce(F.sum(F.col("n_lu") * F.col("k")), F.lit(0)).cast("bigint").alias("long_user_agent"),
        F.coalesce(F.sum(F.col("n") * F.col("k_long")), F.lit(0)).cast("bigint").alias("long_region"),
    )
