"""Run one job from the command line.

    python -m vitrine JOB DATA_DIR [--out PATH] [--format parquet|csv] [--show N]

``DATA_DIR`` holds purchases.parquet, articles.parquet and customers.parquet.
With ``--out`` the job's result is written there (replacing earlier output);
otherwise its first rows are printed.  The same file works with
``spark-submit``, which supplies the cluster's session settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vitrine.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine", description="Run one retail analytics job.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("data_dir", help="folder with purchases, articles and customers as Parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vitrine {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
