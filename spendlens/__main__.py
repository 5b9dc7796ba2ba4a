"""Run a job or a query from the command line.

    python -m spendlens build    --tables DIR --target PATH
    python -m spendlens refresh  --tables DIR --target PATH --first 2025-03-22 --last 2025-03-31
    python -m spendlens validate --target PATH
    python -m spendlens query    --tables DIR --name platform_totals [--out PATH]

The session comes from ``SparkSession.builder``, so cluster settings (master,
``spark.checkpoint.dir`` and so on) come from the launcher or the Spark
configuration files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from spendlens.plans import catalog, jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendlens")
    parser.add_argument("command", choices=["build", "refresh", "validate", "query"])
    parser.add_argument("--tables", help="directory holding the feed and lookup tables")
    parser.add_argument("--target", help="location of the stored fact")
    parser.add_argument("--first", help="first day to refresh, inclusive")
    parser.add_argument("--last", help="last day to refresh, inclusive")
    parser.add_argument("--name", help="query to run, such as platform_totals")
    parser.add_argument("--out", help="write the query result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"spendlens-{args.command}").getOrCreate()
    if args.command == "build":
        jobs.build_unified_ads(spark, args.tables, args.target)
    elif args.command == "refresh":
        jobs.refresh_unified_ads_dates(spark, args.tables, args.target, args.first, args.last)
    elif args.command == "validate":
        jobs.validate_unified_ads(spark, args.target).show(truncate=False)
    else:
        result = getattr(catalog, args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
