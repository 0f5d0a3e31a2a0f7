"""Personalisation and trend datasets built from the fact and the title genres.

- :func:`build_genre_affinity`: per subscriber and genre, the rating events on
  titles listing the genre, their share of the subscriber's genre-listed
  events, and whether it is the subscriber's top genre (most events, ties to
  the first name), for personalised rows on the home screen.
- :func:`build_title_trend_monthly`: per title and month, rating volume and
  exact two-decimal mean score, to spot rising and fading titles.
- :func:`build_signup_cohort_retention`: per sign-up month, the share of its
  subscribers who still rate in each later month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import exact_round, guarded_percentage, sql_exact_round
from marquee.plans import staging
from marquee.sources.tables import table_scan
from marquee.plans.warehouse import genre_links

#: DuckDB SQL: events per subscriber and genre with share and top flag.
GENRE_AFFINITY_SQL = """
WITH links AS (
    SELECT DISTINCT mg.movie_id, g.genre_name AS genre
    FROM movie_genres mg JOIN genres g ON mg.genre_id = g.genre_id
    WHERE mg.movie_id IN (SELECT movie_id FROM movies)
),
c AS (
    SELECT r.user_id, l.genre, count(*) AS events
    FROM user_ratings r JOIN links l ON r.movie_id = l.movie_id
    WHERE r.user_id IS NOT NULL
    GROUP BY r.user_id, l.genre
)
SELECT user_id, genre, events,
       events / sum(events) OVER (PARTITION BY user_id) AS share,
       row_number() OVER (PARTITION BY user_id ORDER BY events DESC, genre) = 1 AS top_genre
FROM c
"""

#: DuckDB SQL: subscribers per sign-up month who rate in each month since.
SIGNUP_COHORT_RETENTION_SQL = f"""
WITH u AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
           FROM users WHERE signup_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY cohort_month),
a AS (
    SELECT u.cohort_month,
           CAST(date_diff('month', u.cohort_month, CAST(date_trunc('month', r.rating_date) AS DATE)) AS INTEGER)
               AS months_since_signup,
           count(DISTINCT u.user_id) AS active_users
    FROM u JOIN user_ratings r ON r.user_id = u.user_id
    WHERE date_trunc('month', r.rating_date) >= u.cohort_month
    GROUP BY ALL
)
SELECT cohort_month, months_since_signup, cohort_size, active_users,
       {sql_exact_round("100 * active_users", "cohort_size")} AS retention_percentage
FROM a JOIN sizes USING (cohort_month)
"""

#: DuckDB SQL: rating volume and mean score per title and month.
TITLE_TREND_MONTHLY_SQL = """
SELECT movie_id, CAST(date_trunc('month', rating_date) AS DATE) AS rated_month,
       count(*) AS events, count(rating) AS total_ratings,
       CASE WHEN count(rating) = 0 THEN 0.0 ELSE
         sign(sum(rating)) * ((abs(CAST(sum(rating) AS BIGINT)) * 200 + count(rating)) // (2 * count(rating))) / 100.0
       END AS average_rating
FROM user_ratings
WHERE movie_id IS NOT NULL AND rating_date IS NOT NULL
GROUP BY movie_id, date_trunc('month', rating_date)
"""


def build_genre_affinity(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Events per (subscriber, genre), share of the subscriber's total and top flag.

    Events are first counted per (subscriber, title) on the map side, then
    joined to the title-genre links, so a bulk account's repeats cost one row
    per title. The per-subscriber window spans at most one row per genre.
    """
    per_title = (
        ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A link may be delivered twice; it lists the genre once.
    per_genre = per_title.join(links.select("movie_id", "genre").distinct(), "movie_id").groupBy("user_id", "genre").agg(F.sum("n").alias("events"))
    by_user = Window.partitionBy("user_id")
    first = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("events"), "genre"))
    return per_genre.select(
        "user_id",
        "genre",
        F.col("events").cast("long").alias("events"),
        (F.col("events") / F.sum("events").over(by_user)).alias("share"),
        (first == 1).alias("top_genre"),
    )


def build_title_trend_monthly(ratings: DataFrame) -> DataFrame:
    """Events, non-null ratings and exact mean score per title and month."""
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating_date").isNotNull())
        .groupBy("movie_id", F.trunc("rating_date", "month").alias("rated_month"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("rating").alias("total_ratings"),
            F.sum("rating").alias("rating_sum"),
        )
        .select(
            "movie_id",
            "rated_month",
            "events",
            "total_ratings",
            exact_round(F.coalesce("rating_sum", F.lit(0)), "total_ratings").alias("average_rating"),
        )
    )


def genre_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre affinity of every subscriber with rated, genre-listed titles."""
    links = genre_links(
        staging.stage_movies(table_scan(spark, source_dir, "movies")),
        staging.stage_movie_genres(table_scan(spark, source_dir, "movie_genres")),
        staging.stage_genres(table_scan(spark, source_dir, "genres")),
    )
    return build_genre_affinity(staging.stage_user_ratings(table_scan(spark, source_dir, "user_ratings")), links)


def title_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rating volume and mean per title."""
    return build_title_trend_monthly(staging.stage_user_ratings(table_scan(spark, source_dir, "user_ratings")))


def build_signup_cohort_retention(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per sign-up month and month since, how many of its subscribers rate something.

    Undated events, months before the sign-up and subscribers without a sign-up
    day don't count. Months without an active subscriber have no row.
    """
    members = users.where("signup_date is not null").select("user_id", F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = ratings.where("rating_date is not null").select("user_id", F.trunc("rating_date", "month").alias("month")).distinct()
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = members.join(months, "user_id").where("month >= cohort_month")
    active = active.groupBy("cohort_month", since.alias("months_since_signup")).agg(F.count("*").alias("active_users"))
    percentage = guarded_percentage("active_users", "cohort_size").alias("retention_percentage")
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since_signup", "cohort_size", "active_users", percentage)


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """What share of each month's new subscribers is still rating later."""
    return build_signup_cohort_retention(table_scan(spark, source_dir, "users"), table_scan(spark, source_dir, "user_ratings"))
