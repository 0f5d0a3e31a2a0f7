"""Analytics for a video-streaming catalogue, written as Spark DataFrame jobs.

From a title catalogue, a genre list, title-genre links, subscribers and their
rating events, the package builds a star schema (a title dimension and a rating
fact), summary marts per title, genre and subscriber, data-quality checks, a
collaborative-filtering recommender, a churn model, behavioural segments and
the datasets behind the content and subscriber dashboards.

Layout:

- ``marquee.sources``   readers and writers: Parquet tables, CSV exports,
  JDBC databases, landing tables and published tables.
- ``marquee.functions`` column expressions shared by the jobs (exact rounding,
  surrogate keys, day counts, label lookups).
- ``marquee.operators`` reusable DataFrame operators: data-quality checks,
  competition ranks, skew-safe joins, sparse cosine similarity and an ordered
  running maximum.
- ``marquee.plans``     the data products themselves, each a function of
  DataFrames plus a job of ``(spark, source_dir)`` that reads the raw tables.
- ``marquee.streaming`` Structured Streaming versions of the rating aggregates,
  de-duplication and quarantine.
"""

__version__ = "0.1.0"
