"""Run one named job over a folder of tables and store its result as Parquet.

    python -m tessera daily_active_users /data/platform /data/reports/dau

The job name is a function of ``tessera.plans`` taking (spark, root); the
output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ["books", "cells", "certifications", "imports", "logins", "text", "users", "weather"]


def named_jobs() -> dict:
    """Every public (spark, root) function of the plan modules, by name."""
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tessera.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not fname.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                    jobs[fname] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parses the command line and runs the named job."""
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. daily_active_users")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(jobs))}")
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    jobs[args.job](spark, args.root).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
