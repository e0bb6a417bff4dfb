"""Command line: run one job over a folder of input tables.

    python -m tickframe list
    python -m tickframe technical_indicators /data/bars --out /data/out/technical
    python -m tickframe risk_metrics /data/bars --show 20

The job's result is written as Parquet to ``--out`` (replacing earlier
output) or its first rows are printed with ``--show``.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickframe.plans import jobs, steps


def available_jobs():
    """Job name -> function, for every ``*_job`` function of the job modules."""
    found = {}
    for module in (steps, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m tickframe", description="Run a tickframe job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the input <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    table = available_jobs()
    if args.job == "list":
        for name, fn in table.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = SparkSession.builder.appName(f"tickframe-{args.job}").getOrCreate()
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
