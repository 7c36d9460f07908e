"""Database tables through Spark's JDBC source and sink.

Reads are split into parallel slices on a numeric, date or timestamp column:
the slice bounds come from one ``MIN``/``MAX`` query pushed to the database,
and Spark adds ``OR column IS NULL`` to the first slice, so every row is read
exactly once. Writes drop and refill the target table with a bounded number of
connections (one per written partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Connections a mart write may open at once.
DEFAULT_WRITE_CONNECTIONS = 4


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel slices when a column is given."""
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partition_column is None:
        return reader.load()
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
    bounds = (
        spark.read.format("jdbc").option("url", url).option("dbtable", bounds_query).options(**props).load().first()
    )
    if bounds is None or bounds[0] is None:
        return reader.load()
    lo, hi = bounds  # by position: some databases return aliases in upper case
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", num_partitions)
        .load()
    )


def overwrite_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    connections: int = DEFAULT_WRITE_CONNECTIONS,
) -> None:
    """Drop, recreate and fill ``table`` using at most ``connections`` connections.

    The three steps are not atomic together: readers may see an empty or
    partly filled table while it is written.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", connections)
        .options(**dict(properties or {}))
        .mode("overwrite")
        .save()
    )


def count_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Row count of a database table, computed by the database."""
    query = f"(SELECT COUNT(*) AS n FROM {table}) c"
    row = spark.read.format("jdbc").option("url", url).option("dbtable", query).options(**dict(properties or {})).load()
    return int(row.select(F.col(row.columns[0]).cast("long")).first()[0])
