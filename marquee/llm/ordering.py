"""Order-dependent steps over a whole table without one task for all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize


def in_slabs(df: DataFrame, *order: str) -> DataFrame:
    """``df`` dealt into ranges of ``order``, with the range's number as ``slab``.

    The result is written once, so all that reads it later sees the same slabs.
    """
    return materialize(df.repartitionByRange(*order).withColumn("slab", F.spark_partition_id()))


def latest(slabs: DataFrame, value: Column, order: list[str], name: str) -> DataFrame:
    """Adds as ``name`` the last non-null ``value`` up to each row in ``order``.

    Within a slab a running window finds it. A row before the first value of its
    slab takes the last value of the slabs before, found over one row per slab.
    """
    rows = slabs.withColumn(name, F.last(value, ignorenulls=True).over(Window.partitionBy("slab").orderBy(*order)))
    key = F.struct(*order)
    ends = slabs.groupBy("slab").agg(F.max_by(value, F.when(value.isNotNull(), key)).alias("end"))
    before = Window.orderBy("slab").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("slab", F.last("end", ignorenulls=True).over(before).alias("carried"))
    return rows.join(carried, "slab").withColumn(name, F.coalesce(name, "carried")).drop("carried", "slab")


def successors(ids: DataFrame, name: str) -> DataFrame:
    """Each distinct, non-null id in column ``name`` with the next larger one.

    Returns ``name`` and ``next``; the largest id is followed by the smallest.
    """
    slabs = in_slabs(ids.select(name).where(F.col(name).isNotNull()).distinct(), name)
    inner = slabs.withColumn("next", F.lead(name).over(Window.partitionBy("slab").orderBy(name)))
    firsts = slabs.groupBy("slab").agg(F.min(name).alias("first"))
    ahead = Window.orderBy("slab")
    following = F.coalesce(F.lead("first").over(ahead), F.first("first").over(ahead))
    edges = firsts.select("slab", following.alias("following"))
    return inner.join(edges, "slab").select(name, F.coalesce("next", "following").alias("next"))
