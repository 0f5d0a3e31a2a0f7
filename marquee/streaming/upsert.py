"""A result table maintained as upserts by key from a streaming query.

Each micro-batch of an ``update``-mode query carries the new values of the
keys it changed. :func:`upsert_writer` writes them to a folder named after
the batch's epoch, replacing that folder, so a batch that is retried after a
failure writes the same folder again instead of adding a copy. Readers take
the newest version of each key (:func:`read_upserts`).

Every so many epochs, the writer folds all earlier ones into one snapshot. It
counts once a small file names it, so a stop in between loses nothing. Readers
start from the newest snapshot and open later epochs only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.sources.sinks import read_if_written

#: Epochs between two snapshots.
FOLD_EVERY = 50

_FOLDS = "upto long, version string"


def upsert_writer(path: str, key: str, finish=None, fold_every: int = FOLD_EVERY):
    """A ``foreachBatch`` function writing each batch's changed rows under ``path``.

    ``finish`` turns the aggregate rows into the published columns.
    """
    path = path.rstrip("/")

    def write(batch: DataFrame, epoch: int) -> None:
        if epoch and epoch % fold_every == 0:
            fold(batch.sparkSession, path, key, epoch - 1)
        rows = finish(batch) if finish is not None else batch
        rows.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{path}/updates/epoch={epoch:012d}")

    return write


def _newest(spark: SparkSession, path: str, key: str, upto: int | None = None) -> DataFrame:
    """The newest row of every key, from epochs to ``upto`` if given, with the ``_epoch`` that wrote it."""
    rows = spark.read.parquet(f"{path}/updates")
    if upto is not None:
        rows = rows.where(F.col("epoch") <= upto)
    last = read_if_written(spark, f"{path}/folds", _FOLDS).agg(F.max(F.struct("upto", "version"))).first()[0]
    if last is not None:
        # Epochs are folder names, so folded ones aren't read.
        rows = rows.where(F.col("epoch") > last["upto"]).unionByName(spark.read.parquet(f"{path}/snapshots/{last['version']}"), allowMissingColumns=True)
    columns = [c for c in rows.columns if c != "epoch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("_epoch")).alias("row")).select("row.*")


def fold(spark: SparkSession, path: str, key: str, upto: int) -> None:
    """Writes the table as of epoch ``upto`` as a snapshot that stands for all epochs so far."""
    version = uuid.uuid4().hex
    _newest(spark, path, key, upto).write.parquet(f"{path}/snapshots/{version}")
    spark.createDataFrame([(upto, version)], _FOLDS).coalesce(1).write.mode("append").parquet(f"{path}/folds")


def read_upserts(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """The current table: the newest written version of every key."""
    try:
        newest = _newest(spark, path.rstrip("/"), key)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return newest.select(*[c.strip().split(" ")[0] for c in schema.split(",")])
