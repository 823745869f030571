"""Run a job from the command line.

    python -m cohortlens list
    python -m cohortlens run top_countries /data/person-tables [--out /data/out/top] [--rows 20]
    python -m cohortlens run append_new_persons /data/person-tables --param table=/data/persons
    python -m cohortlens run run_live /data/person-tables --param url=https://... --param workspace=/data/live

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
The session comes from ``spark-submit`` settings when present, else a local one.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

#: Jobs that return data checks, with the rows that show a failed one; the command then fails.
FAILED_CHECKS = "metric = 'check_failures' AND value > 0"
CHECKING_JOBS = {
    "model_persons": "NOT passed",
    "fetch_and_report": FAILED_CHECKS,
    "run_live": f"{FAILED_CHECKS} OR metric = 'records_landed' AND value = 0",
}


def typed(job: Callable, name: str, text: str) -> object:
    """A parameter's text as the type of its default value: number, boolean or text."""
    default = inspect.signature(job).parameters[name].default if name in inspect.signature(job).parameters else None
    if isinstance(default, bool):
        return text.lower() in ("true", "yes", "1")
    return type(default)(text) if isinstance(default, (int, float)) else text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="cohortlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    run.add_argument(
        "--param", action="append", default=[], metavar="KEY=VALUE",
        help="job parameter, e.g. table=/data/persons or provider=gmail.com",
    )
    args = parser.parse_args(argv)

    from cohortlens.jobs import JOBS, run as run_job

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if "PYSPARK_GATEWAY_PORT" in os.environ:  # started by spark-submit: use its settings
        spark = SparkSession.builder.appName(f"cohortlens-{args.job}").getOrCreate()
    else:
        from cohortlens.session import local_session

        spark = local_session(app=f"cohortlens-{args.job}")
    given = dict(p.split("=", 1) for p in args.param)
    params = {k: typed(JOBS[args.job], k, v) for k, v in given.items()} if args.job in JOBS else given
    df = run_job(spark, args.job, args.folder, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        df.show(args.rows, truncate=False)
    if args.job in CHECKING_JOBS:
        failed = df.filter(CHECKING_JOBS[args.job]).count()
        if failed:
            print(f"{failed} data checks failed", file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
