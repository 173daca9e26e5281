"""Command line for the batch job.

    spark-submit --py-files tillroll.zip tillroll/__main__.py preprocess --input PATH --output PATH
    python -m tillroll preprocess --input PATH --output PATH

Reads CSV files under the fixed raw schema, cleans, fits label indexes and
scaling, and writes Parquet partitioned by month, replacing the target.  The
fitted model is saved beside the target; the four stage counts are printed.
"""

from __future__ import annotations

import argparse
import json


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("preprocess", help="CSV order lines -> month-partitioned featurised Parquet")
    job.add_argument("--input", required=True, help="CSV file, folder or pattern")
    job.add_argument("--output", required=True, help="target folder (replaced)")
    job.add_argument("--partitions", type=int, default=None, help="shuffle partitions (default: session setting)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tillroll.plans.landing import preprocess
    from tillroll.sources.csv_files import read_csv_files

    spark = SparkSession.builder.appName("tillroll-preprocess").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(args.partitions))
    funnel = preprocess(spark, read_csv_files(spark, args.input), args.output)
    print(json.dumps(funnel))


if __name__ == "__main__":
    main()
