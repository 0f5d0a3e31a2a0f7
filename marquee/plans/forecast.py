"""Forecasting churn from the past, and how well that works.

Subscribers are described as of a cutoff day, 90 days before the latest
rating, and labelled by whether they rated anything after it. No later event
reaches the features, so the model learns to look ahead.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import elapsed_days, exact_round
from marquee.plans import churn, marts
from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Days after the cutoff in which a subscriber who stays rates something.
AHEAD_DAYS = 90
METRICS_SCHEMA = "cutoff_date date, train_users long, test_users long, test_churners long, auc double, log_loss double"


def state_on(users: DataFrame, ratings: DataFrame, day: date) -> DataFrame:
    """The model's inputs per subscriber with a rating, from events dated up to ``day``."""
    summary = marts.activity_summary(ratings.where(F.col("rating_date") <= F.lit(day)))
    return users.select("user_id").join(summary, "user_id").where("total_movies_rated > 0").select(
        "user_id",
        "total_movies_rated",
        exact_round("rating_sum", "total_movies_rated").alias("average_rating_given"),
        elapsed_days("last_day", F.lit(day)).alias("days_since_last_rating"),
    )


def labelled_on(users: DataFrame, ratings: DataFrame, day: date) -> DataFrame:
    """:func:`state_on` with ``is_churn``: 1 if no event is dated after ``day``."""
    later = ratings.where(F.col("rating_date") > F.lit(day)).select("user_id", F.lit(0).alias("stays")).distinct()
    state = state_on(users, ratings, day).join(later, "user_id", "left")
    return state.withColumn("is_churn", F.coalesce("stays", F.lit(1))).drop("stays")


def build_churn_forecast(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per subscriber active on the latest day, the probability of no rating in the next 90.

    If all past subscribers behaved alike, everyone gets that label. Without
    past subscribers there are no rows.
    """
    latest = ratings.agg(F.max("rating_date")).first()[0]
    if latest is None:
        return ratings.sparkSession.createDataFrame([], "user_id long, churn_probability double")
    training = materialize(churn.balanced(labelled_on(users, ratings, latest - timedelta(days=AHEAD_DAYS))))
    now, model, labels = state_on(users, ratings, latest), churn.fit_churn_model(training), churn.class_counts(training)
    if model is None:
        now = now.withColumn("is_churn", F.lit(max(labels, default=0))).where(F.lit(bool(labels)))
    return churn.score(now, model)


def build_holdout_metrics(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: ranking quality and log-loss on every fifth subscriber, fitted on the others.

    Both are null if either part holds one class only. Without dated events
    there is no row.
    """
    spark = ratings.sparkSession
    latest = ratings.agg(F.max("rating_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], METRICS_SCHEMA)
    cutoff = latest - timedelta(days=AHEAD_DAYS)
    rows = materialize(labelled_on(users, ratings, cutoff))
    training, test = materialize(churn.balanced(rows.where("user_id % 5 <> 0"))), rows.where("user_id % 5 = 0")
    fitted, held = churn.class_counts(training), churn.class_counts(test)
    auc = log_loss = None
    if len(fitted) == len(held) == 2:
        model = churn.fit_churn_model(training)
        scored = test.withColumn("margin", model.margin())
        # Without bins, the area counts every pair, ties by half.
        auc = BinaryClassificationEvaluator(rawPredictionCol="margin", labelCol="is_churn", numBins=0).evaluate(scored)
        against = F.when(F.col("is_churn") == 1, -F.col("margin")).otherwise(F.col("margin"))
        log_loss = scored.agg(F.avg(F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin"))))).first()[0]
    row = (cutoff, sum(fitted.values()), sum(held.values()), held.get(1, 0), auc, log_loss)
    return spark.createDataFrame([row], METRICS_SCHEMA)


def churn_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who is likely to stop rating within 90 days, learned from who just did."""
    return build_churn_forecast(table_scan(spark, source_dir, "users"), table_scan(spark, source_dir, "user_ratings"))


def churn_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the forecast would have done on subscribers it hasn't seen."""
    return build_holdout_metrics(table_scan(spark, source_dir, "users"), table_scan(spark, source_dir, "user_ratings"))
