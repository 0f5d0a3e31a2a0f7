"""A text corpus from raw documents to a training mix, in five written stages.

Every stage reads what the one before it wrote, so a lost executor or a restart
costs one stage at most. ``run`` applies all of them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_leaks
from marquee.llm.line_dedup import remove_spread_lines
from marquee.llm.mixing import cyclic_weights, mix_sources
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.toxicity import fit_on_open_labels, score_documents
from marquee.session import fresh_dir, materialize
from marquee.sources.tables import table_scan


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3. Rows without an id aren't scored and stay."""
    scored = score_documents(docs.where("doc_id is not null"), fit_on_open_labels(spark, sf_dir))
    toxic = scored.where("score >= 0.3").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_spread_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand on three or more sites; emptied ones go."""
    left = remove_spread_lines(docs).where("not emptied")
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Of rows that share an id and a text, one stays. Rows without an id all stay.
    """
    ids = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n"))
    ids = materialize(ids.where("not kept or n > 1"))
    single = docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
    delivered_again = ids.where("kept").select("doc_id")
    if delivered_again.isEmpty():
        return single
    return single.unionByName(docs.join(delivered_again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = find_leaks(docs, table_scan(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the training mix reads each document; sources weigh 1, 2, 3 in turn.

    Documents that the mix doesn't read are left out. Rows are told apart by a
    key of their own, so ids may be null or repeated. Columns that have the name of
    an added one are replaced.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    keyed = materialize(docs.select("doc_id", "text", "source", F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")))
    taken = mix_sources(keyed, cyclic_weights(docs), keep=["row_key"]).where("copies > 0").select("row_key", *added)
    return keyed.select("row_key", "row").join(taken, "row_key").select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_spread_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the mix."""
    docs = table_scan(spark, sf_dir, "documents")
    target = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{target}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
