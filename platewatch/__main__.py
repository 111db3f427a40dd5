"""Run one job from the command line.

    spark-submit --py-files platewatch.zip platewatch/__main__.py daily_run /data/tables
    python -m platewatch top_violations_per_boro /data/tables --output /data/out/top --show 20

The job reads the input tables from ``source_dir``; with ``--output`` its
result is written there as Parquet (the folder must not exist yet), with
``--show`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from platewatch import jobs
from platewatch.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="platewatch", description="Run one platewatch job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"), dest="parameters",
                        help="a parameter of the job, such as scrape_date 2026-01-05 or boro Queens")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir, **dict(args.parameters))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
