"""Run one job from the command line.

    python -m ridemart JOB FEEDS_DIR [--warehouse ROOT] [--other ROOT] [--output PATH] [--format parquet|csv] [--rows N]

JOB is any job of ``ridemart.jobs`` (``python -m ridemart --list`` prints
them). Without ``--output`` the first rows are printed; with it the whole
result is written to PATH, replacing what is there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ridemart import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ridemart", description="Run one ridemart job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("feeds_dir", nargs="?", help="folder holding the raw feed tables")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--warehouse", help="folder of the stored warehouse, for jobs that write or read one")
    parser.add_argument("--other", help="folder of a second warehouse, for jobs that compare two")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, such as local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip()}")
        return 0
    if args.job not in registry or not args.feeds_dir:
        parser.error(f"unknown job {args.job!r} or missing FEEDS_DIR; see --list")
    named = {name: value for name, value in (("warehouse", args.warehouse), ("other", args.other)) if value}
    if named.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} does not use {' and '.join(named)}")
    from ridemart.session import build_session

    spark = build_session(f"ridemart-{args.job}", master=args.master)
    result = registry[args.job](spark, args.feeds_dir, **named)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
