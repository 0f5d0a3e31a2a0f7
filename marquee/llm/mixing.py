"""Mixing sources to target weights by Pareto order sampling.

A source's target is shared among its documents by their own weights, which says
how many copies each should have on average. The whole part is certain: a
document gets that many. The fraction is its chance of one more copy, and
documents are ranked by their random odds over the odds of that chance. Taking
them in this order until the target is full gives samples of a fixed size in
words, in which documents of greater weight stand more often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Steps into which each source's ranking is cut before the exact cut-off.
STEPS = 4096
#: Levels of document weight in a doubling.
LEVELS = 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """One row per source with ``weights`` dealt in turn, by source name, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    nth = (F.row_number().over(order) - 1) % len(weights)
    return docs.select("source").distinct().select("source", F.get(cycle, nth).alias("weight"))


def targets(sizes: DataFrame, max_copies: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``.

    Targets share the sum of all sizes by weight. One that exceeds
    ``max_copies`` times its source is cut to that, and the rest is shared anew
    until none is above. Only three sums come to the driver in each round.
    """
    limit = F.col("source_size") * F.lit(float(max_copies))
    share = 0.0
    while True:
        full = F.col("weight") * share >= limit
        left, weight = sizes.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if not weight or left / weight <= share * (1 + 1e-12):
            return sizes.withColumn("target", F.least(limit, F.col("weight") * share))
        share = left / weight


def expected_copies(levels: DataFrame, max_copies: float) -> DataFrame:
    """Adds ``expected``, the mean copies of a document, to one row per source and level of weight.

    ``levels`` has ``of``, ``level``, ``words`` and the source's ``target``. Copies
    are in proportion to the weight, but never above ``max_copies``: the heaviest
    levels reach that first, and the others share what is left of the target.
    """
    weight = F.pow(F.lit(2.0), F.col("level") / LEVELS)
    heavier = Window.partitionBy("of").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    lighter = Window.partitionBy("of").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("target") - max_copies * F.coalesce(F.sum("words").over(heavier), F.lit(0))
    rate = F.try_divide(left, F.sum(weight * F.col("words")).over(lighter))
    rates = levels.withColumns({"weight": weight, "rate": rate})
    open_rate = F.max_by(F.when(F.col("rate") * F.col("weight") <= max_copies, F.col("rate")), F.when(F.col("rate") * F.col("weight") <= max_copies, F.col("level")))
    share = F.col("weight") * open_rate.over(Window.partitionBy("of"))
    return rates.withColumn("expected", F.round(F.least(F.lit(float(max_copies)), F.coalesce(share, F.lit(float(max_copies)))), 9)).drop("weight", "rate")


def mix_sources(docs: DataFrame, weights: DataFrame, max_copies: int = 3, seed: int = 7, keep: Sequence[str] = (), weight: Column | None = None) -> DataFrame:
    """How often the mix reads each document.

    ``docs`` has ``doc_id``, ``text``, ``source``; ``weights`` has ``source`` and
    ``weight`` (above zero). Returns one row per input row: ``doc_id``, ``size``
    (words), ``source``, ``source_size``, ``target`` (words of its source),
    ``copies`` and ``taken`` (``copies`` times ``size``), then the columns of
    ``docs`` that ``keep`` names. The words taken from a
    source differ from its target by less than one document's size, mostly far
    less. The same rows and ``seed`` give the same mix, however they are partitioned.

    ``weight``, a column over ``docs`` above zero, says how much oftener one
    document of a source is read than another, to the nearest fifth. As it stands,
    longer documents are: by one for every doubling of their words.

    Null is a source of its own. A document without words, or whose source has
    no weight, is read zero times. Rows that share an id are drawn alike but
    counted on their own.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11).cast("double")
    rows = docs.select("doc_id", word_count(F.col("text")).alias("size"), "source", ((draw + 0.5) / float(1 << 53)).alias("draw"), (F.lit(None) if weight is None else weight).cast("double").alias("given"), *keep)
    own = F.coalesce("given", 1 + F.log2(F.greatest("size", F.lit(1))))
    rows = rows.withColumn("level", F.round(F.log2(own) * LEVELS).cast("int")).drop("given")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    levels = materialize(rows.groupBy(F.col("source").alias("of"), "level").agg(F.sum("size").alias("words")))
    sizes = levels.groupBy("of").agg(F.sum("words").alias("source_size"))
    given = weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight"))
    sizes = sizes.join(given, F.col("of").eqNullSafe(F.col("source")), "left").select("of", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    goals = targets(materialize(sizes), max_copies).select(F.col("of").alias("goal_of"), "source_size", "target")
    plan = expected_copies(levels.join(goals, F.col("of").eqNullSafe(F.col("goal_of"))), max_copies)
    plan = plan.withColumn("certain", F.floor("expected")).withColumn("chance", F.col("expected") - F.col("certain"))
    rest = F.col("target") - F.sum(F.col("certain") * F.col("words")).over(Window.partitionBy("of"))
    plan = materialize(plan.select("of", F.col("level").alias("of_level"), "source_size", "target", "certain", "chance", F.round(rest, 6).alias("rest")))

    # Odds of the draw over odds of inclusion, mapped to 0..1 to be cut in steps.
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.col("chance")
    drawn = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("level") == F.col("of_level"))).withColumn("rank", F.when(F.col("chance") > 1e-12, odds / (1 + odds)))
    drawn = materialize(drawn.withColumn("step", F.floor(F.col("rank") * STEPS)))
    steps = drawn.where("rank is not null").groupBy("of", "step").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy("of").orderBy("step"))
    cuts = steps.withColumn("before", so_far - F.col("words")).where("before <= rest").groupBy("of").agg(F.max("step").alias("cut"), F.max("before").alias("before"))

    # Whole steps before the cut are in; within the cut's step a running sum decides.
    cuts = materialize(cuts.withColumnRenamed("of", "cut_of"))
    placed = drawn.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
    edge = placed.where("step = cut").withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("rank", "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)))
    edge = materialize(edge.select("of", "row", "size", "upto", "rest", "before"))
    chosen = edge.where("upto <= rest")
    gaps = edge.groupBy("of").agg((F.first("rest") - F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))), F.first("before"))).alias("gap"))

    before_cut = F.coalesce(F.col("step") < F.col("cut"), F.lit(False)).cast("int")
    taken = placed.join(chosen.select("row", F.lit(1).alias("last")), "row", "left")
    taken = taken.withColumn("copies", (F.col("certain") + before_cut + F.coalesce("last", F.lit(0))).cast("long"))

    # What is left is less than one document: another copy of the largest that
    # fits, then of the one that brings the sum nearest, fill it.
    taken = materialize(taken.where("size > 0").select(*rows.columns, "of", "source_size", "target", "copies"))
    gaps = gaps.withColumnRenamed("of", "gap_of")
    for fits in (F.col("size") <= F.col("gap"), F.abs(F.col("size") - F.col("gap")) < F.col("gap")):
        missed = F.abs(F.col("size") - F.col("gap"))
        spare = taken.where(F.col("copies") < max_copies).join(gaps, F.col("of").eqNullSafe(F.col("gap_of"))).where(fits)
        fillers = materialize(spare.groupBy("gap_of", "gap").agg(F.min_by(F.struct("row", "size"), F.struct(missed, "draw", "doc_id", "row")).alias("f")).select("gap_of", "gap", "f.row", "f.size"))
        taken = taken.join(fillers.select("row", F.lit(1).alias("filler")), "row", "left")
        taken = taken.withColumn("copies", F.col("copies") + F.coalesce("filler", F.lit(0))).drop("filler")
        gaps = gaps.join(fillers.select(F.col("gap_of").alias("g"), "size"), F.col("gap_of").eqNullSafe(F.col("g")), "left")
        gaps = gaps.select("gap_of", (F.col("gap") - F.coalesce("size", F.lit(0))).alias("gap"))
    empty = placed.where("size = 0").select(*rows.columns, "of", "source_size", "target", F.lit(0).cast("long").alias("copies"))
    out = taken.unionByName(empty)
    return out.select("doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *keep)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source takes; weights 1, 2, 3 in turn."""
    docs = table_scan(spark, source_dir, "documents")
    mix = mix_sources(docs, cyclic_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
