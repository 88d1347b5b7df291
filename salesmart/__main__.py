"""Command-line entry: run the refresh as a Spark application.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files salesmart.zip \
        salesmart/__main__.py refresh --source <landed source tree> --lake <lake root>
    python -m salesmart refresh --source <landed source tree> --lake <lake root> [--publish]

Prints one line per written table with its row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from salesmart.plans.refresh import GOLD_TABLES, refresh
from salesmart.sources.lake import Lake


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="land the source tree and rebuild all tables")
    r.add_argument("--source", required=True, help="root of the landed source tree")
    r.add_argument("--lake", required=True, help="root folder of the table lake")
    r.add_argument("--raw", help="raw root (default <lake>/raw)")
    r.add_argument("--no-resume", action="store_true", help="rebuild every table")
    r.add_argument("--publish", action="store_true", help="publish gold as views")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("salesmart-refresh").getOrCreate()
    lake = Lake(spark, args.lake)
    counts = refresh(spark, args.source, lake, raw_root=args.raw, resume=not args.no_resume)
    for row in counts.collect():
        print(f"{row.layer}.{row.table}\t{row.rows}")
    if args.publish:
        lake.publish(GOLD_TABLES)


if __name__ == "__main__":
    main()
