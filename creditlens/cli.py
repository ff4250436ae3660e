"""Run jobs over a lake root and write each result as a Parquet table.

    python -m creditlens.cli --root /lake/credit --out /lake/features development_base screening_report
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from creditlens import jobs
from creditlens.session import recommended_conf
from creditlens.sources.sinks import write_table

JOB_NAMES = sorted(name for name, fn in vars(jobs).items()
                   if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--root", required=True, help="lake root holding <table>.parquet datasets")
    parser.add_argument("--out", required=True, help="folder to write <job>.parquet results into")
    parser.add_argument("--work", help="shared folder for intermediate tables, <out>/_work if neither it nor"
                                       " spark.checkpoint.dir is given")
    parser.add_argument("--all", action="store_true", help="run every job")
    parser.add_argument("names", nargs="*", help=f"jobs to run, any of: {', '.join(JOB_NAMES)}")
    args = parser.parse_args(argv)
    unknown = [n for n in args.names if n not in JOB_NAMES]
    if unknown:
        parser.error(f"unknown jobs: {', '.join(unknown)}")
    builder = SparkSession.builder.appName("creditlens")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    out = args.out.rstrip("/")
    spark = (builder.config("spark.checkpoint.dir", args.work) if args.work else builder).getOrCreate()
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(f"{out}/_work")
    for name in (JOB_NAMES if args.all else args.names):
        path = write_table(getattr(jobs, name)(spark, args.root), f"{out}/{name}.parquet")
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
