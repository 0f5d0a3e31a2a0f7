"""The arriving rating stream."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def rating_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Rating events arriving as Parquet files in ``folder``, oldest file first.

    ``files_per_batch`` caps the files taken by one micro-batch; results of
    the jobs in this package do not depend on how the stream is batched.
    """
    reader = spark.readStream.schema(schemas.USER_RATINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


#: State kept in RocksDB scales to state larger than executor memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_store(spark: SparkSession, provider: str | None):
    """Sets the state store provider for queries started inside the block.

    A query fixes its provider in its checkpoint when it first starts, so a
    restarted query keeps the provider it began with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if provider is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, provider)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
