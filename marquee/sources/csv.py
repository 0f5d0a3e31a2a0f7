"""Reading comma-separated exports with a declared schema.

The readers never infer types. A header that differs from the declared columns,
a record of another length, or a field that isn't of its declared type fails
the read instead of becoming null, whichever columns a query uses.
Empty fields read as null; every other text, including ``NA`` and blanks,
reads verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructField, StructType

from marquee import schemas

_COMMON = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    # Check the header, and parse all columns even if few are used.
    "enforceSchema": False,
    "columnPruning": False,
}


def _is_written_as(field: StructField):
    """Whether a text has the form of its declared type; a cast alone takes ``2024`` for a day."""
    forms = {IntegralType: r"^-?\d+$", DateType: r"^\d{4}-\d\d-\d\d$"}
    form = next((f for kind, f in forms.items() if isinstance(field.dataType, kind)), "")
    return F.col(field.name).rlike(form) & F.col(field.name).try_cast(field.dataType).isNotNull()


def read_csv(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """Reads CSV files under ``path`` with a header row and the given schema.

    ``multiline`` keeps quoted line breaks inside one record; a file read that
    way cannot be split across tasks, so enable it only where fields hold
    free text.
    """
    text = StructType([StructField(field.name, StringType()) for field in schema.fields])
    rows = spark.read.options(**_COMMON, multiLine=multiline).schema(text).csv(path)
    wrong = F.lit(False)
    for field in schema.fields:
        wrong = wrong | (F.col(field.name).isNotNull() & ~_is_written_as(field))
    # A filter stays in the plan even if a query needs none of the columns.
    sound = rows.where(F.when(wrong, F.raise_error(F.concat(F.lit("malformed record: "), F.to_json(F.struct("*"))))).otherwise(F.lit(True)))
    return sound.select(*[F.col(field.name).cast(field.dataType) for field in schema.fields])


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """The title catalogue export; descriptions may span lines."""
    return read_csv(spark, path, schemas.MOVIES, multiline=True)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rating events export; malformed integers or dates fail the read."""
    return read_csv(spark, path, schemas.USER_RATINGS, multiline=False)
