"""Command line: run one job over a folder of raw tables.

    python -m dealerlake <job> --folder DIR [--run-date YYYY-MM-DD] [--out DIR] [--show N]

Jobs are the ``*_job`` functions of the ``dealerlake.plans`` modules, named
without the suffix (``python -m dealerlake --list`` prints them). The result
is written as Parquet to ``--out`` (which must not exist yet) or its first
rows are shown. Spark settings come from the usual ``spark-submit``/
``spark-defaults.conf`` mechanisms.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from dealerlake.plans import (
    addresses,
    billing,
    customers,
    incremental,
    marts,
    models,
    price_repair,
    pseudonyms,
    quality,
    reports,
    sales_facts,
    sampling,
    sketches,
    timeline,
    vehicles,
    workshop,
)

_MODULES = (
    addresses,
    billing,
    customers,
    incremental,
    marts,
    models,
    price_repair,
    pseudonyms,
    quality,
    reports,
    sales_facts,
    sampling,
    sketches,
    timeline,
    vehicles,
    workshop,
)


def available_jobs() -> dict:
    """Job name to function, for every ``*_job`` function of the plan modules."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dealerlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("--folder", help="folder holding {table}.parquet raw tables")
    parser.add_argument("--run-date", help="run date for the daily reports (YYYY-MM-DD)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        width = max(len(name) for name in jobs)
        try:
            for name, fn in jobs.items():
                summary = (inspect.getdoc(fn) or "").split("\n")[0]
                print(f"{name:<{width}}  {summary}", flush=True)
        except BrokenPipeError:
            sys.stderr.close()
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.folder:
        parser.error("--folder is required")
    fn = jobs[args.job]
    kwargs = {}
    if args.run_date:
        if "run_date" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no run date")
        kwargs["run_date"] = dt.date.fromisoformat(args.run_date)
    spark = SparkSession.builder.appName(f"dealerlake-{args.job}").getOrCreate()
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
