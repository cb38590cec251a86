"""Run one report from the command line.

    python -m enrolstat <report> <data_dir> [--show N] [--output PATH]

``data_dir`` holds the tables as ``<name>.parquet``.  With ``--output`` the
result is written as Parquet to a path that must not exist yet; otherwise the
first N rows are shown.  ``--list`` prints the report names.

    python -m enrolstat reports_from_files <path> [--top K] [--buckets N] [--states A,B] [--strict]

runs all four long reports over delimited enrolment files at a path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from enrolstat.plans import jobs
from enrolstat.plans.file_reports import reports_from_files
from enrolstat.plans.statistics import DEFAULT_REJECTION_STATES

FILE_REPORTS = reports_from_files.__name__


def _reports() -> dict:
    """Jobs that need nothing but the data folder."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> int:
    reports = _reports()
    parser = argparse.ArgumentParser(prog="python -m enrolstat", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files, or path of delimited files")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    from_files = parser.add_argument_group(FILE_REPORTS)
    from_files.add_argument("--top", type=int, default=3, help="places of each ranking (default 3)")
    from_files.add_argument("--buckets", type=int, default=10, help="age buckets (default 10)")
    from_files.add_argument("--states", default=",".join(DEFAULT_REJECTION_STATES), help="states to sum rejections for")
    from_files.add_argument("--strict", action="store_true", help="fail on a malformed line instead of setting it aside")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted([*reports, FILE_REPORTS])))
        return 0
    if args.report not in [*reports, FILE_REPORTS] or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data_dir; see --list")
    from enrolstat.session import build_session
    spark = build_session(args.master, app_name=f"enrolstat {args.report}")
    if args.report == FILE_REPORTS:
        result = reports_from_files(spark, args.data_dir, args.top, args.buckets, args.states.split(","), args.strict)
    else:
        result = reports[args.report](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
