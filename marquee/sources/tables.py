"""Reading the raw inputs and upstream tables.

Each input is one Parquet table per name under a source folder. Reads select
and cast the declared columns, so a scan reads only the columns a job uses
(Catalyst prunes the rest) and filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns, in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_scan(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads table ``name``; raw inputs are conformed to their declared schema."""
    df = spark.read.parquet(table_path(base, name))
    schema = schemas.INPUTS.get(name)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class Inputs:
    """The five raw inputs of the platform."""

    movies: DataFrame
    genres: DataFrame
    movie_genres: DataFrame
    users: DataFrame
    user_ratings: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.INPUTS}


def load_inputs(spark: SparkSession, base: str) -> Inputs:
    """Reads the five raw inputs from folder ``base``."""
    return Inputs(**{name: table_scan(spark, base, name) for name in schemas.INPUTS})
