"""Refresh runs: load, transform, train and publish, as plain function calls.

Every run rebuilds its tables in full from the raw inputs, so a rerun, or a
restart after a stop or failure, ends with the same tables as one clean run.
Each table is replaced as a whole once its new version is written. A step that
fails is named in the error.
Downstream steps read the published tables back instead of recomputing
them, which also cuts the lineage between steps.

- :func:`run_transform` loads the raw inputs, publishes the staging views
  and writes the dimension, the fact and the three marts.
- :func:`run_daily` adds the recommender, as the scheduled daily run does.
- :func:`run_full` adds churn, segments, enriched recommendations and the
  quality report.
- :func:`run_insights` writes the seven dashboard datasets.
- :func:`refresh_marts` publishes dimension, fact and marts as one set, so that
  readers never mix two refreshes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.plans import churn, insights, marts, quality, recommend, segments, staging, warehouse
from marquee.session import warehouse_dir
from marquee.sources import landing
from marquee.sources.releases import release
from marquee.sources.sinks import read_table, write_table
from marquee.sources.tables import Inputs, table_scan

REPORT_SCHEMA = "table string, rows bigint"


class RefreshError(RuntimeError):
    """A step of a refresh run failed; the message names it."""


def parquet_sources(spark: SparkSession, source_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """The five raw inputs as Parquet tables under ``source_dir``."""
    return {name: (lambda n=name: table_scan(spark, source_dir, n)) for name in schemas.INPUTS}


def _step(name: str, fn: Callable, *args):
    try:
        return fn(*args)
    except Exception as exc:
        raise RefreshError(f"refresh step {name} failed: {exc}") from exc


def _publish(target: str, name: str, report: list, build: Callable[..., DataFrame], *args) -> DataFrame:
    """Builds and writes a table as one step, and returns it read back."""

    def run() -> DataFrame:
        df = build(*args)
        write_table(df, target, name)
        back = read_table(df.sparkSession, target, name)
        report.append((name, back.count()))
        return back

    return _step(name, run)


def _load(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], target: str) -> Inputs:
    landing_dir = f"{target.rstrip('/')}/landing"
    report = landing.raw_load(spark, sources, landing_dir)
    failed = landing.failed_tables(report)
    if failed:
        raise RefreshError(f"refresh step raw_load failed for: {', '.join(sorted(failed))}")
    return Inputs(**{name: read_table(spark, landing_dir, name) for name in schemas.INPUTS})


def _transform(inputs: Inputs, target: str, report: list, written: quality.WriteChecks) -> dict[str, DataFrame]:
    """Publishes staging views, dimension, fact and marts; ``written`` checks their rows on the way."""

    def publish(name: str, build: Callable[..., DataFrame], *args) -> DataFrame:
        return _publish(target, name, report, lambda: written.watch(name, build(*args)))

    staged = _step("staging", staging.publish_staging, inputs)
    dim = publish("dim_movies", warehouse.build_dim_movies, staged["stg_movies"], staged["stg_movie_genres"], staged["stg_genres"])
    fct = publish("fct_ratings", warehouse.build_fct_ratings, inputs.user_ratings)
    ratings = fct.withColumnRenamed("rated_at", "rating_date")
    performance = publish("mart_movie_performance", marts.build_movie_performance, dim, ratings)
    genres = publish("mart_genre_analysis", marts.build_genre_analysis, performance)
    activity = publish("mart_user_activity", marts.build_user_activity, staged["stg_users"], ratings)
    return {
        **staged,
        "dim_movies": dim,
        "fct_ratings": fct,
        "ratings": ratings,
        "mart_movie_performance": performance,
        "mart_genre_analysis": genres,
        "mart_user_activity": activity,
    }


def _report(spark: SparkSession, report: list) -> DataFrame:
    return spark.createDataFrame(report, REPORT_SCHEMA)


def run_transform(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], target: str) -> DataFrame:
    """Load, stage, and write the dimension, fact and marts under ``target``."""
    report: list = []
    inputs = _step("raw_load", _load, spark, sources, target)
    _transform(inputs, target, report, quality.WriteChecks())
    return _report(spark, report)


def run_daily(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], target: str) -> DataFrame:
    """The scheduled run: transform, then retrain and write the recommendations."""
    report: list = []
    inputs = _step("raw_load", _load, spark, sources, target)
    tables = _transform(inputs, target, report, quality.WriteChecks())
    _publish(target, "ai_recommendations", report, recommend.build_recommendations, tables["ratings"])
    return _report(spark, report)


def _train(tables: dict[str, DataFrame], target: str, report: list) -> dict[str, DataFrame]:
    ratings, activity = tables["ratings"], tables["mart_user_activity"]
    steps = {
        "ai_recommendations": (recommend.build_recommendations, ratings),
        "ai_churn_predictions": (churn.build_churn_predictions, activity, ratings),
        "ai_user_segments": (segments.build_user_segments, activity),
    }
    return {name: _publish(target, name, report, *step) for name, step in steps.items()}


def run_full(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], target: str) -> DataFrame:
    """Transform, train the three models, enrich recommendations, run the checks."""
    report: list = []
    inputs = _step("raw_load", _load, spark, sources, target)
    written = quality.WriteChecks()
    tables = _transform(inputs, target, report, written)
    models = _train(tables, target, report)
    lookups = (models["ai_recommendations"], tables["stg_users"], tables["dim_movies"])
    _publish(target, "user_recommendations", report, recommend.enrich_recommendations, *lookups)
    _publish(target, "quality_report", report, quality.build_quality_report, tables, written.failures())
    return _report(spark, report)


def build_insights(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven dashboard datasets from marts and model outputs."""
    activity = tables["mart_user_activity"]
    predictions = tables["ai_churn_predictions"]
    segmented = tables["ai_user_segments"]
    return {
        "content_ranking": insights.build_content_ranking(tables["mart_movie_performance"]),
        "genre_ranking": insights.build_genre_ranking(tables["mart_genre_analysis"]),
        "hidden_gems": insights.build_hidden_gems(tables["mart_movie_performance"]),
        "segment_churn_summary": insights.build_segment_churn_summary(segmented, predictions),
        "at_risk_users": insights.build_at_risk_users(activity, predictions),
        "user_360": insights.build_user_360(activity, predictions, segmented, tables["ai_recommendations"]),
        "most_active_users": insights.build_most_active_users(activity),
    }


def run_insights(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], target: str) -> DataFrame:
    """Rebuild marts and models, then write the seven dashboard datasets."""
    report: list = []
    inputs = _step("raw_load", _load, spark, sources, target)
    tables = _transform(inputs, target, report, quality.WriteChecks())
    tables.update(_train(tables, target, report))
    dashboards: list = []
    for name, df in _step("dashboards", build_insights, tables).items():
        _publish(target, name, dashboards, lambda df=df: df)
    return _report(spark, dashboards)


def mart_builders(inputs: Inputs) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """How the dimension, the fact and the marts are built from ``inputs`` and the tables before them, in order."""

    def ratings(built: dict[str, DataFrame]) -> DataFrame:
        return built["fct_ratings"].withColumnRenamed("rated_at", "rating_date")

    catalogue = staging.stage_movies(inputs.movies), staging.stage_movie_genres(inputs.movie_genres), staging.stage_genres(inputs.genres)
    return {
        "dim_movies": lambda built: warehouse.build_dim_movies(*catalogue),
        "fct_ratings": lambda built: warehouse.build_fct_ratings(inputs.user_ratings),
        "mart_movie_performance": lambda built: marts.build_movie_performance(built["dim_movies"], ratings(built)),
        "mart_genre_analysis": lambda built: marts.build_genre_analysis(built["mart_movie_performance"]),
        "mart_user_activity": lambda built: marts.build_user_activity(staging.stage_users(inputs.users), ratings(built)),
    }


def refresh_marts(spark: SparkSession, inputs: Inputs, target: str, run: str) -> dict[str, DataFrame]:
    """Builds dimension, fact and marts as refresh ``run`` and publishes them at once; see :func:`release`."""
    return release(spark, target, run, mart_builders(inputs))


def raw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the five raw inputs of ``source_dir`` in the warehouse folder, replacing what was there."""
    return landing.raw_load(spark, parquet_sources(spark, source_dir), f"{warehouse_dir(spark)}/landing")


def transform_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manual refresh over ``source_dir``, into the warehouse folder."""
    return run_transform(spark, parquet_sources(spark, source_dir), warehouse_dir(spark))


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled daily run over ``source_dir``, into the warehouse folder."""
    return run_daily(spark, parquet_sources(spark, source_dir), warehouse_dir(spark))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The end-to-end refresh over ``source_dir``, into the warehouse folder."""
    return run_full(spark, parquet_sources(spark, source_dir), warehouse_dir(spark))


def insights_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All dashboard datasets over ``source_dir``, into the warehouse folder."""
    return run_insights(spark, parquet_sources(spark, source_dir), warehouse_dir(spark))
