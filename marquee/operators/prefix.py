"""Running maximum in a global order, without a single-partition window.

A window ordered over the whole table runs in one task. Instead the rows are
range-partitioned on the order column, each part computes its own maximum and
a running maximum inside the part, and the maxima of all earlier parts (one
row per part, a tiny table) are carried in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize


def running_max_before(df: DataFrame, order: str, value: str, out: str, parts: int | None = None) -> DataFrame:
    """Adds ``out``: the maximum non-null ``value`` among rows with a smaller ``order``.

    Rows with equal ``order`` do not see each other. ``order`` must not be
    null. Rows are dealt into ``parts`` ranges (by default as many as shuffles
    use). The bounds of ranges come from a sample, so the dealt rows are
    written once and both uses below read the same ranges.
    """
    ranged = df.repartitionByRange(parts, order) if parts else df.repartitionByRange(order)
    ranged = materialize(ranged.withColumn("__part", F.spark_partition_id()))
    per_part = ranged.groupBy("__part").agg(F.max(value).alias("__part_max"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("__part", F.max("__part_max").over(earlier).alias("__carry"))
    inside = Window.partitionBy("__part").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max(value).over(inside))
    return local.join(carry, "__part", "left").withColumn(out, F.greatest("__local", "__carry")).drop("__part", "__local", "__carry")
