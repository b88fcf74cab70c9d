"""Run one job from the command line, for example under spark-submit.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        --py-files carestar.zip carestar/__main__.py readmission_by_rating /data/feeds \\
    --out /data/results/by_rating

Without ``--out`` the first rows are printed. The session comes from the
submitting environment (master, memory, checkpoint folder).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from carestar import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "quality_star"
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="carestar", description="Run one hospital-quality job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument(
        "inputs", nargs="+", metavar="input",
        help="folder holding the feed tables as Parquet; for warehouse_build_from_csv the hospital, "
        "readmission and timely-care CSV paths",
    )
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    expected = 3 if args.job == "warehouse_build_from_csv" else 1
    if len(args.inputs) != expected:
        parser.error(f"{args.job} takes {expected} input path{'s' if expected > 1 else ''}")
    spark = SparkSession.builder.appName(f"carestar-{args.job}").getOrCreate()
    result = catalog[args.job](spark, *args.inputs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
