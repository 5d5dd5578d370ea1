"""Run one query over a folder of raw tables and store its result.

    python -m cinelytics genre_avg_rating --tables /data/raw --out /results/genre_avg_rating
    python -m cinelytics --list

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); jobs that keep working state need
``spark.checkpoint.dir`` to name a shared folder.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cinelytics import jobs


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinelytics", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query to run; see --list")
    parser.add_argument("--tables", help="folder holding the raw tables as Parquet")
    parser.add_argument("--out", help="where to store the result; omitted: print the first rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(available()))
        return 0
    if args.query not in available() or not args.tables:
        parser.error("a known query and --tables are required")
    spark = SparkSession.builder.appName(f"cinelytics-{args.query}").getOrCreate()
    result = getattr(jobs, args.query)(spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
