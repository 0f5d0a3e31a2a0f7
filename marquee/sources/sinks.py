"""Publishing tables and views.

Marts are rebuilt in full. Each write makes a new version of the table in a
folder of its own, and only a finished version is named in the table's log,
by appending one small file. Readers open the version named last, so a write
that stops halfway changes nothing for them. Older versions stay for readers
that still use them; expire them with the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import warehouse_dir

_LOG = "number long, version string"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publishes ``df`` as a temporary view ``name`` and returns it."""
    df.createOrReplaceTempView(name)
    return df


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files under ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as Parquet table ``name`` under ``target``, replacing it.

    Returns the folder of the new version. An empty frame still writes its
    schema, so an empty output replaces the old table too.
    """
    spark, root, version = df.sparkSession, f"{target.rstrip('/')}/{name}", uuid.uuid4().hex
    path = f"{root}/versions/{version}"
    df.write.parquet(path, partitionBy=partition_by)
    last = read_if_written(spark, f"{root}/log", _LOG).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, version)], _LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return path


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Reads the current version of table ``name`` written by :func:`write_table`."""
    root = f"{target.rstrip('/')}/{name}"
    version = read_if_written(spark, f"{root}/log", _LOG).agg(F.max_by("version", F.struct("number", "version"))).first()[0]
    if version is None:
        raise LookupError(f"no version of table {name} is published under {target}")
    return spark.read.parquet(f"{root}/versions/{version}")


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Replaces table ``name`` in the session's warehouse folder and reads it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, warehouse_dir(spark), name))
