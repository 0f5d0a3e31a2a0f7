"""A join that splits hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_rows: int = 50_000,
) -> DataFrame:
    """Inner equi-join on ``key`` that splits keys frequent on the left.

    Keys with more than ``hot_rows`` left rows are hot. Their left rows are
    spread over salts by a hash of the whole row, one for every ``hot_rows``
    rows of the key, and their right rows are copied once per salt, so no task
    receives all rows of a hot key.
    Other keys join on salt 0 without copies. The result equals a plain inner
    join.
    """
    salt, hot = "__salt", "__hot"
    counts = (
        left.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > hot_rows)
        .select(key, F.ceil(F.col("count") / hot_rows).alias(hot))
    )
    left_s = left.join(counts, key, "left").withColumn(
        salt,
        F.when(F.col(hot).isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.col(hot))).otherwise(
            F.lit(0).cast("long")
        ),
    ).drop(hot)
    right_s = right.join(counts, key, "left").withColumn(
        salt,
        F.explode(
            F.when(F.col(hot).isNotNull(), F.sequence(F.lit(0).cast("long"), F.col(hot) - 1)).otherwise(
                F.array(F.lit(0).cast("long"))
            )
        ),
    ).drop(hot)
    return left_s.join(right_s, [key, salt], "inner").drop(salt)
