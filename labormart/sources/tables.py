"""Read the platform's tables from a folder holding one Parquet dataset per table.

A tables folder holds ``<name>.parquet`` for each table below. Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Postings as parsed from the delivered CSV files, one row per posting record.
POSTINGS = "job_postings"
# Job-seeker statistics as loaded from the statistics office's database.
STATS = "jobseeker_stats"
# Raw CSV deliveries: file_name, delivered_at, body.
POSTING_FILES = "posting_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTINGS)


def read_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATS)


def read_posting_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTING_FILES)
