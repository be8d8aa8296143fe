"""Command line for running the reports and jobs, e.g. with ``spark-submit``.

    python -m rawreport report log_top_browser --data-dir /data/logs --out /reports/top
    python -m rawreport log-job --data-dir /data/logs --detail-table rep.log_detail \\
        --report-table rep.log_report --mode append
    python -m rawreport lab-job --profile strict --data-dir /data/labs \\
        --table rep.lab_report --export-dir /exports/lab
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rawreport.plans import lab_jobs, lab_queries, log_jobs, log_queries
from rawreport.session import build_session
from rawreport.sources import read_table


def reports() -> dict:
    """Every report runner of the form ``name(spark, data_dir)``, by name."""
    out = {}
    for module in (log_queries, lab_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def main(argv: list[str] | None = None, spark=None) -> int:
    """Run one command; ``spark`` defaults to a session from ``build_session``."""
    parser = argparse.ArgumentParser(prog="rawreport")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="compute one report and write it as Parquet")
    rep.add_argument("name", choices=sorted(reports()))
    rep.add_argument("--data-dir", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])

    log = sub.add_parser("log-job", help="store the enriched log and the top browsers")
    log.add_argument("--data-dir", required=True)
    log.add_argument("--detail-table", required=True)
    log.add_argument("--report-table", required=True)
    log.add_argument("--mode", default="append", choices=["append", "overwrite"])

    lab_p = sub.add_parser("lab-job", help="store and export the laboratory report")
    lab_p.add_argument("--profile", default="strict", choices=["strict", "lenient"])
    lab_p.add_argument("--data-dir", required=True)
    lab_p.add_argument("--table", required=True)
    lab_p.add_argument("--export-dir", required=True)

    args = parser.parse_args(argv)
    spark = spark or build_session(f"rawreport-{args.command}")
    d = args.data_dir
    if args.command == "report":
        reports()[args.name](spark, d).write.mode(args.mode).parquet(args.out)
    elif args.command == "log-job":
        log_jobs.run_log_job(
            read_table(spark, d, "log_raw"), read_table(spark, d, "ip_raw"),
            args.detail_table, args.report_table, mode=args.mode,
        )
    else:
        inputs = (read_table(spark, d, "lab_results"), read_table(spark, d, "lab_tests"), read_table(spark, d, "patients"))
        job = lab_jobs.run_strict_job if args.profile == "strict" else lab_jobs.run_lenient_job
        job(*inputs, args.table, args.export_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
