"""Web-log reports over a folder of Parquet tables (``log_raw``, ``ip_raw``).

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rawreport.plans import weblog
from rawreport.plans.visits import page_transitions, request_bursts, visitor_retention, visits
from rawreport.sources import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "log_raw"), read_table(spark, data_dir, "ip_raw")


def log_parse_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP and region fields of every lookup line."""
    return weblog.parse_ips(read_table(spark, data_dir, "ip_raw"))


def log_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client IP, request date (NULL when invalid), link and user agent of every line."""
    return weblog.parse_lines(read_table(spark, data_dir, "log_raw"))


def log_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched log: request date, link, user agent and region of every matched pair."""
    return weblog.enrich(*_inputs(spark, data_dir))


def log_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (IP, browser) pairs of matched lines, each in its IP's smallest region."""
    return weblog.distinct_visitors(*_inputs(spark, data_dir))


def log_browser_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitor IPs per region and browser."""
    return weblog.browser_usage(weblog.distinct_visitors(*_inputs(spark, data_dir)))


def log_browser_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each browser in its region by distinct visitors."""
    return weblog.browser_rank(log_browser_usage(spark, data_dir))


def log_top_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most popular browser, ties kept, per region."""
    return weblog.top_browsers(log_browser_usage(spark, data_dir))


def log_browser_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each browser's share of its region's visitor-browser pairs."""
    return weblog.browser_share(log_browser_usage(spark, data_dir))


def log_top_browser_for_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 3, 8),
    last_day: date = date(2026, 3, 14),
) -> DataFrame:
    """Winners per region counting only lines dated from ``first_day`` to ``last_day``."""
    return weblog.top_browsers_for_days(*_inputs(spark, data_dir), first_day, last_day)


def log_top_browser_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners per region and request day."""
    return weblog.top_browsers_daily(*_inputs(spark, data_dir))


def log_approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitor IPs per region and browser."""
    return weblog.approx_browser_usage(*_inputs(spark, data_dir))


def log_approx_top_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners per region by approximate distinct visitors, with the estimate."""
    usage = weblog.approx_browser_usage(*_inputs(spark, data_dir)).withColumnRenamed(
        "approx_count", "use_count"
    )
    return weblog.top_browsers(usage, keep_count=True).withColumnRenamed("use_count", "approx_count")


def log_daily_hits_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows per request day and region."""
    return weblog.detail_counts(*_inputs(spark, data_dir), ["dt"]).select("dt", "region", "hits")


def log_daily_visitors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitor IPs per request day and region."""
    return weblog.daily_visitors(*_inputs(spark, data_dir))


def log_top_links_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most requested link, ties kept, per region."""
    return weblog.top_links(*_inputs(spark, data_dir))


def log_visitor_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of matched lines per visitor IP in each region."""
    return weblog.visitor_activity_percentiles(*_inputs(spark, data_dir))


def log_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 busiest client IPs, ties with the 20th kept."""
    return weblog.top_ips(read_table(spark, data_dir, "log_raw"))


def log_invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose request time is not a valid 14-digit timestamp."""
    return weblog.invalid_timestamps(read_table(spark, data_dir, "log_raw"))


def log_unmatched_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log IPs with no lookup line, with their line counts."""
    return weblog.unmatched_ips(*_inputs(spark, data_dir))


def log_ip_region_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One region (the smallest) and the lookup line count per IP."""
    return weblog.ip_dimension(read_table(spark, data_dir, "ip_raw"))


def log_conflicting_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs listed with more than one distinct region."""
    return weblog.conflicting_ips(read_table(spark, data_dir, "ip_raw"))


def log_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines occurring more than once."""
    return weblog.duplicate_lines(read_table(spark, data_dir, "log_raw"))


def log_overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values too long for the log tables' column widths, with row counts."""
    log_raw, ip_raw = _inputs(spark, data_dir)
    report = weblog.top_browsers(weblog.browser_usage(weblog.distinct_visitors(log_raw, ip_raw)))
    return weblog.overlong_values(log_raw, ip_raw, report)


def log_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data quality summary of a log run."""
    return weblog.match_summary(*_inputs(spark, data_dir))


def log_daily_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per request day and the share that match a region."""
    return weblog.daily_match_rate(*_inputs(spark, data_dir))


def log_first_visits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New visitor IPs per day and region, by their first valid request."""
    return weblog.first_visits_daily(*_inputs(spark, data_dir))


def log_hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows per request hour and region (lines with invalid times left out)."""
    return weblog.hourly_hits(*_inputs(spark, data_dir))


def log_top_browser_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most popular browser or tied browsers per region and week."""
    return weblog.top_browsers_weekly(*_inputs(spark, data_dir))


def log_errors_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed requests per page."""
    return weblog.errors_by_page(read_table(spark, data_dir, "log_raw"))


def log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each listed IP, separated by more than half an hour of silence."""
    return visits(*_inputs(spark, data_dir))


def log_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which page visitors open next within a visit."""
    return page_transitions(*_inputs(spark, data_dir))


def log_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest minute of each client IP."""
    return request_bursts(read_table(spark, data_dir, "log_raw"))


def log_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors of each region come back in later weeks."""
    return visitor_retention(*_inputs(spark, data_dir))
