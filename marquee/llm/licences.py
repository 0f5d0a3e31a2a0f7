"""Licence scan by canonical digests.

A text is brought to one form: lower case, no punctuation, no copyright lines,
one spelling for words that licences write in several ways. The digest of the
whole form is then looked up among those of known licence texts by a hash join.
Each line of a document is looked up as a text of its own too, which finds
notices such as "Released under the MIT License."
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.licence_texts import LICENCES, full_texts
from marquee.sources.tables import table_scan

#: Lines that name a rights holder and differ from copy to copy. A line after "(c)"
#: without a year and of more than five words is item c of a list.
COPYRIGHT_LINE = r"(?m)^\W*(?:portions )?(?:copyright\b.*(?:\d{4}|\(c\)|©)|\(c\) (?:.*\d{4}|(?:\S+[ \t]+){0,4}\S+[ \t]*$)|© |all rights reserved).*$"
#: Spellings that mean the same, as pattern and common form.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("copyright owner", "copyright holder")]


def canonical(text: Column) -> Column:
    """The canonical form of a text, with its line breaks."""
    form = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    form = F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, common in SPELLINGS:
        form = F.replace(form, F.lit(pattern), F.lit(common))
    return form


def digest(form: Column) -> Column:
    """Digest of a canonical form without regard to line breaks; null if it is blank."""
    words = F.trim(F.regexp_replace(form, r"[ \n]+", " "))
    return F.when(words != "", F.sha2(words, 256))


def known_licences(spark: SparkSession, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``licence`` for each known text, or for ``licences`` (identifier and text)."""
    texts = spark.createDataFrame(LICENCES + full_texts() if licences is None else licences, "licence string, text string")
    digests = texts.select(digest(canonical(F.col("text"))).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))
    # Only the short digests, one per text, go into the plans that look them up.
    known = F.array(*[F.struct(F.lit(row.digest).alias("digest"), F.lit(row.licence).alias("licence")) for row in digests.where("digest is not null").collect()])
    return spark.range(1).select(F.inline(known))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that whole texts or lines of ``docs`` (``doc_id``, ``text``) match.

    ``known`` has ``digest`` and ``licence``. Returns one row per id:
    ``doc_id``, ``digest`` of the whole text, ``licence`` that the whole text is,
    and ``notices``, the sorted licences of its lines. A null, empty or purely
    punctuated text has a null digest and matches nothing. Rows that share an
    id are reported together.
    """
    forms = docs.select("doc_id", canonical(F.col("text")).alias("form"))
    lines = F.transform(F.split("form", "\n"), lambda line: F.struct(digest(line).alias("digest"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(digest(F.col("form")).alias("digest"), F.lit(True).alias("whole")))
    units = forms.select("doc_id", F.explode(F.concat(whole, F.coalesce(lines, F.array()))).alias("u")).select("doc_id", "u.digest", "u.whole")
    found = units.join(known, "digest", "left").where("whole or licence is not null")
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence texts and notices among the documents."""
    return scan_licences(table_scan(spark, source_dir, "documents"), known_licences(spark))
