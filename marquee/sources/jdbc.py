"""Relational databases through JDBC.

Connection settings (URL, user, password, driver) are passed in by the
caller; nothing is embedded. Reads run a query in parallel slices over a
numeric column, so no single task or process loads the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query(
    spark: SparkSession,
    options: Mapping[str, str],
    query: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Reads the result of ``query``, sliced on ``partition_column`` when given.

    The slice bounds come from a ``min``/``max`` query the database answers;
    rows outside them (and nulls) still fall into the first or last slice,
    so every row is read exactly once.
    """
    base = spark.read.format("jdbc").options(**options)
    subquery = f"({query}) q"
    if partition_column is None:
        return base.option("dbtable", subquery).load()
    bounds_query = f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {subquery}) b"
    bounds = base.option("dbtable", bounds_query).load().first()
    if bounds["lo"] is None:
        return base.option("dbtable", subquery).load()
    return (
        base.option("dbtable", subquery)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"] + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def read_ratings(spark: SparkSession, options: Mapping[str, str], table: str = "fct_ratings") -> DataFrame:
    """Subscriber, title and score of every stored rating event."""
    return read_query(
        spark, options, f"SELECT user_id, movie_id, rating FROM {table}", partition_column="movie_id"
    ).select(F.col("user_id").cast("long"), F.col("movie_id").cast("long"), F.col("rating").cast("int"))


def replace_table(df: DataFrame, options: Mapping[str, str], table: str, batch_size: int = 10_000) -> int:
    """Replaces ``table`` with ``df`` (an empty frame still replaces it) and
    returns the row count read back from the database."""
    df.write.format("jdbc").options(**options).option("dbtable", table).option("batchsize", str(batch_size)).mode(
        "overwrite"
    ).save()
    spark = df.sparkSession
    return spark.read.format("jdbc").options(**options).option("dbtable", table).load().count()
