r"""Command-line entry points, one per layer, for ``spark-submit``.

    spark-submit --py-files labormart.zip labormart/cli.py feeder    --incoming DIR --stats-url URL \
        --stats-table T --bronze DIR --run-date D
    spark-submit --py-files labormart.zip labormart/cli.py processor --bronze DIR --silver DIR --run-date D
    spark-submit --py-files labormart.zip labormart/cli.py datamart  --silver DIR (--mart-url URL | --mart-dir DIR)
    spark-submit --py-files labormart.zip labormart/cli.py all       --incoming DIR --stats-url URL \
        --stats-table T --root DIR (--mart-url URL | --mart-dir DIR) --run-date D
    spark-submit --py-files labormart.zip labormart/cli.py query NAME --tables DIR \
        [--country C] [--page P] [--page-size S] (--out DIR | --show N)

``query`` runs one named job of :mod:`labormart.plans.queries` over a tables
folder and writes its result as Parquet or prints its first rows.

Database credentials are read from the environment variables named by
``--user-env`` and ``--password-env``, never from the command line. A failed
layer exits with status 1; earlier layers' output stays as written.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys

from pyspark.sql import SparkSession

from labormart.plans import layers, queries
from labormart.sources import jdbc


def _db_properties(args: argparse.Namespace) -> dict[str, str]:
    props = {}
    if args.user_env and os.environ.get(args.user_env):
        props["user"] = os.environ[args.user_env]
    if args.password_env and os.environ.get(args.password_env):
        props["password"] = os.environ[args.password_env]
    if args.driver:
        props["driver"] = args.driver
    return props


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="labormart")
    parser.add_argument("--user-env", default="LABORMART_DB_USER")
    parser.add_argument("--password-env", default="LABORMART_DB_PASSWORD")
    parser.add_argument("--driver", default=None, help="JDBC driver class")
    sub = parser.add_subparsers(dest="layer", required=True)
    feeder = sub.add_parser("feeder", help="land postings files and statistics as Bronze")
    feeder.add_argument("--incoming", required=True)
    feeder.add_argument("--stats-url", required=True)
    feeder.add_argument("--stats-table", required=True)
    feeder.add_argument("--stats-partition-column", default=None)
    feeder.add_argument("--bronze", required=True)
    feeder.add_argument("--run-date", required=True)
    processor = sub.add_parser("processor", help="validate, join, count and rank into Silver")
    processor.add_argument("--bronze", required=True)
    processor.add_argument("--silver", required=True)
    processor.add_argument("--run-date", required=True)
    datamart = sub.add_parser("datamart", help="publish the three marts")
    datamart.add_argument("--silver", required=True)
    target = datamart.add_mutually_exclusive_group(required=True)
    target.add_argument("--mart-url")
    target.add_argument("--mart-dir")
    datamart.add_argument("--connections", type=int, default=jdbc.DEFAULT_WRITE_CONNECTIONS)
    datamart.add_argument("--snapshot", default="latest")
    everything = sub.add_parser("all", help="landing, refining and publishing in order")
    everything.add_argument("--incoming", required=True)
    everything.add_argument("--stats-url", required=True)
    everything.add_argument("--stats-table", required=True)
    everything.add_argument("--stats-partition-column", default=None)
    everything.add_argument("--root", required=True, help="folder for the bronze and silver tables")
    target = everything.add_mutually_exclusive_group(required=True)
    target.add_argument("--mart-url")
    target.add_argument("--mart-dir")
    everything.add_argument("--connections", type=int, default=jdbc.DEFAULT_WRITE_CONNECTIONS)
    everything.add_argument("--run-date", required=True)
    query = sub.add_parser("query", help="run one named job over a tables folder")
    query.add_argument("name", choices=sorted(_named_jobs()))
    query.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    query.add_argument("--country", default=None)
    query.add_argument("--page", type=int, default=None)
    query.add_argument("--page-size", type=int, default=None)
    shown = query.add_mutually_exclusive_group(required=True)
    shown.add_argument("--out", help="write the result here as Parquet")
    shown.add_argument("--show", type=int, help="print this many rows")
    return parser


def _named_jobs() -> dict:
    """Public jobs of :mod:`labormart.plans.queries` taking ``(spark, tables_dir, ...)``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def _run_query(spark: SparkSession, args: argparse.Namespace):
    job = _named_jobs()[args.name]
    accepted = inspect.signature(job).parameters
    options = {"country": args.country, "page": args.page, "page_size": args.page_size}
    kwargs = {k: v for k, v in options.items() if v is not None and k in accepted}
    df = job(spark, args.tables, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return spark.createDataFrame([(args.name, "done")], "query string, status string")


def _stats_loader(spark: SparkSession, args: argparse.Namespace):
    """Read the statistics table only when called, after the postings are landed."""
    return lambda: jdbc.read_table(
        spark, args.stats_url, args.stats_table, _db_properties(args), args.stats_partition_column
    )


def _store(spark: SparkSession, args: argparse.Namespace) -> layers.MartStore:
    if args.mart_url:
        return layers.JdbcMartStore(spark, args.mart_url, _db_properties(args), args.connections)
    return layers.ParquetMartStore(spark, args.mart_dir)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    owned = SparkSession.getActiveSession() is None
    spark = (
        SparkSession.builder.appName(f"labormart-{args.layer}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .getOrCreate()
    )
    try:
        if args.layer == "feeder":
            result = layers.feeder_run(spark, args.incoming, _stats_loader(spark, args), args.bronze, args.run_date)
        elif args.layer == "processor":
            postings = layers.read_bronze(spark, args.bronze, layers.BRONZE_POSTINGS)
            stats = layers.read_bronze(spark, args.bronze, layers.BRONZE_STATS)
            result = layers.processor_run(spark, postings, stats, args.silver, args.run_date)
        elif args.layer == "query":
            result = _run_query(spark, args)
        elif args.layer == "datamart":
            result = layers.datamart_run(spark, args.silver, _store(spark, args), args.snapshot)
        else:
            result = layers.run_layers(
                spark, args.incoming, _stats_loader(spark, args), args.root, _store(spark, args), args.run_date
            )
        for row in result.collect():
            logging.getLogger("labormart").info("%s", row.asDict())
        return 0
    except Exception as exc:
        logging.getLogger("labormart").error("%s failed: %s", args.layer, exc)
        return 1
    finally:
        if owned:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
