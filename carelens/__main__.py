"""Run one job from the command line.

    python -m carelens JOB SOURCE_DIR [--store DIR] [--output DIR] [--show N]
    spark-submit --py-files carelens.zip carelens/__main__.py JOB SOURCE_DIR ...

The session comes from the usual Spark configuration (``spark-submit``
options or ``spark-defaults.conf``). ``--output`` writes the job's rows as
Parquet; ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

import carelens
from carelens import jobs


def _job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelens", description="Run one carelens job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--store", help="folder for replaced tables, models and stream state")
    parser.add_argument("--output", help="write the job's rows here as Parquet (replaced)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"carelens {args.job}").getOrCreate()
    carelens.ship_to_executors(spark)
    fn = getattr(jobs, args.job)
    kwargs = {"store": args.store} if args.store and "store" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
