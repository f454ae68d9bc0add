"""Run a job from the command line.

    python -m skyledger list
    python -m skyledger JOB TABLES_DIR [--show N] [--out PATH --format parquet|csv|json]
                        [--out-dir DIR] [--database NAME]

JOB is the name of a job in ``skyledger.plans`` (for example churn_frequency,
daily_loyalty_batch or build_customer_summary). The session is created with
the cluster's defaults; jobs that write need ``spark.checkpoint.dir`` (pass it
with ``--conf spark.checkpoint.dir=...`` to spark-submit, or set it in
spark-defaults).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ("churn", "retention", "segments", "reports", "trends", "activity", "quality", "exports", "batch", "upstream", "model", "steering", "membership")


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"skyledger.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fn_name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[fn_name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyledger", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--out-dir", help="folder for the files of a job that writes, replacing those of its last run")
    parser.add_argument("--database", help="database for the tables of a job that fills some")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("unknown job or missing tables_dir; try: python -m skyledger list")
    job = available[args.job]
    places = {k: v for k, v in (("out_dir", args.out_dir), ("database", args.database)) if v}
    if not places.keys() <= inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {' and '.join(places)}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"skyledger-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **places)
    if args.out:
        writer = result.write.mode("overwrite")
        getattr(writer, args.format)(args.out) if args.format != "csv" else writer.option("header", "true").csv(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
