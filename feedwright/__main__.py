"""Run one job from the command line and save its result.

    spark-submit --py-files feedwright.zip feedwright/__main__.py customer_spend_report /data/feeds /data/out/report
    python -m feedwright --list

The job reads its input tables from ``root`` (one ``<table>.parquet`` per
table) and its result is written to ``output`` as Parquet (or ``--format``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedwright.plans import bids, contacts, customers, database, exports, people, sales, transactions, trends

MODULES = [customers, transactions, sales, bids, contacts, people, database, trends, exports]


def jobs() -> dict:
    """Every public ``job(spark, root)`` of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to save the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(known))
        return 0
    if args.job not in known or not args.root or not args.output:
        parser.error("give a known job, the input folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"feedwright-{args.job}").getOrCreate()
    known[args.job](spark, args.root).write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
