"""Quality checks on the rating events, the star schema and the marts.

Besides the individual checks, :func:`build_quality_report` runs the twenty
declared checks and reports a violation count per check, and
:func:`classify_ratings` routes every delivered event to a clean or a
quarantine table with one reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import surrogate_key
from marquee.operators import checks
from marquee.plans import marts, staging, warehouse
from marquee.sources.tables import Inputs, load_inputs, table_scan

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rating_date"]

#: Quarantine reasons, in the order they are tested.
REASONS = ["null_key", "unknown_user", "unknown_movie", "bad_rating", "redelivered"]

#: DuckDB SQL: rating event ids delivered more than once.
RATING_ID_REPEATS_SQL = """
SELECT rating_id AS value, count(*) AS n_records
FROM user_ratings WHERE rating_id IS NOT NULL GROUP BY rating_id HAVING count(*) > 1
"""

#: DuckDB SQL: fact keys held by more than one event.
FACT_KEY_REPEATS_SQL = """
SELECT md5(coalesce(CAST(user_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(movie_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS rating_id,
       user_id, movie_id, count(*) AS n_records
FROM user_ratings GROUP BY user_id, movie_id HAVING count(*) > 1
"""

#: DuckDB SQL: events with a null subscriber or title, once per null column.
NULL_KEYS_SQL = """
SELECT 'user_id' AS "column", rating_id, user_id, movie_id, rating, rating_date
FROM user_ratings WHERE user_id IS NULL
UNION ALL
SELECT 'movie_id' AS "column", rating_id, user_id, movie_id, rating, rating_date
FROM user_ratings WHERE movie_id IS NULL
"""

#: DuckDB SQL: orphan subscriber and title ids of the rating events.
ORPHAN_IDS_SQL = """
SELECT 'user_ratings.user_id' AS child, user_id AS value, count(*) AS n_rows
FROM user_ratings r WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)
GROUP BY user_id
UNION ALL
SELECT 'user_ratings.movie_id' AS child, movie_id AS value, count(*) AS n_rows
FROM user_ratings r WHERE movie_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""

#: DuckDB SQL: titles whose mean score lies outside 1 to 5.
MEAN_OUT_OF_RANGE_SQL = f"""
SELECT movie_id, average_rating, total_ratings FROM ({marts.MOVIE_PERFORMANCE_SQL}) p
WHERE average_rating NOT BETWEEN 1 AND 5
"""

#: DuckDB SQL: every delivered event with its status and quarantine reason.
RATING_QUARANTINE_SQL = """
WITH flagged AS (
    SELECT r.*,
           CASE WHEN r.user_id IS NULL OR r.movie_id IS NULL THEN 'null_key'
                WHEN u.user_id IS NULL THEN 'unknown_user'
                WHEN m.movie_id IS NULL THEN 'unknown_movie'
                WHEN r.rating IS NOT NULL AND (r.rating < 1 OR r.rating > 5) THEN 'bad_rating'
           END AS reason0,
           row_number() OVER (PARTITION BY r.rating_id) AS copy_no
    FROM user_ratings r
    LEFT JOIN users u ON r.user_id = u.user_id
    LEFT JOIN movies m ON r.movie_id = m.movie_id
)
SELECT rating_id, user_id, movie_id, rating, rating_date,
       CASE WHEN reason0 IS NULL AND copy_no = 1 THEN 'clean' ELSE 'quarantined' END AS status,
       CASE WHEN reason0 IS NOT NULL THEN reason0
            WHEN copy_no > 1 THEN 'redelivered' END AS reason
FROM flagged
"""



def _sql_unique(model: str, source: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS \"column\", 'unique' AS \"check\", "
        f"(SELECT count(*) FROM (SELECT {col} FROM {source} WHERE {col} IS NOT NULL "
        f"GROUP BY {col} HAVING count(*) > 1)) AS failures"
    )


def _sql_not_null(model: str, source: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS \"column\", 'not_null' AS \"check\", "
        f"(SELECT count(*) FROM {source} WHERE {col} IS NULL) AS failures"
    )


def _sql_relationship(model: str, source: str, col: str, parent: str, field: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS \"column\", 'relationships' AS \"check\", "
        f"(SELECT count(*) FROM {source} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})) AS failures"
    )


_PERF = f"({marts.MOVIE_PERFORMANCE_SQL})"

#: DuckDB SQL: the twenty declared checks with their violation counts.
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        q
        for model, source, col in [
            ("stg_genres", "genres", "genre_id"),
            ("stg_movies", "movies", "movie_id"),
            ("stg_users", "users", "user_id"),
            ("dim_movies", f"({warehouse.DIM_MOVIES_SQL})", "movie_id"),
            ("mart_user_activity", f"({marts.USER_ACTIVITY_SQL})", "user_id"),
        ]
        for q in (_sql_unique(model, source, col), _sql_not_null(model, source, col))
    ]
    + [
        _sql_not_null(model, source, col)
        for model, source, col in [
            ("fct_ratings", f"({warehouse.FCT_RATINGS_SQL})", "rating_id"),
            ("fct_ratings", "user_ratings", "user_id"),
            ("fct_ratings", "user_ratings", "movie_id"),
            ("mart_movie_performance", _PERF, "movie_id"),
            ("mart_genre_analysis", f"({marts.GENRE_ANALYSIS_SQL})", "genre"),
        ]
    ]
    + [
        _sql_relationship("stg_user_ratings", "user_ratings", "user_id", "users", "user_id"),
        _sql_relationship("fct_ratings", "user_ratings", "user_id", "users", "user_id"),
        _sql_relationship("stg_user_ratings", "user_ratings", "movie_id", "movies", "movie_id"),
        _sql_relationship("fct_ratings", "user_ratings", "movie_id", f"({warehouse.DIM_MOVIES_SQL})", "movie_id"),
        "SELECT 'mart_movie_performance' AS model, 'average_rating' AS \"column\", 'accepted_range' AS \"check\", "
        f"(SELECT count(*) FROM {_PERF} WHERE average_rating NOT BETWEEN 1 AND 5) AS failures",
    ]
)


def rating_id_repeats(user_ratings: DataFrame) -> DataFrame:
    """Rating event ids delivered more than once, with their row counts."""
    return checks.check_unique(user_ratings, "rating_id")


def fact_key_repeats(user_ratings: DataFrame) -> DataFrame:
    """Fact keys held by more than one event, i.e. repeat ratings of a pair.

    Grouping by the two ids groups exactly as the hashed key would (nulls
    together), and hashes only the repeated pairs.
    """
    return (
        user_ratings.groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(surrogate_key("user_id", "movie_id").alias("rating_id"), "user_id", "movie_id", "n_records")
    )


def null_keys(user_ratings: DataFrame, columns=("user_id", "movie_id")) -> DataFrame:
    """Events with a null in each checked column, once per column."""
    parts = [
        checks.check_not_null(user_ratings, c).select(F.lit(c).alias("column"), *RATING_COLUMNS) for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_ids(user_ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Subscriber and title ids of events without a parent row, with row counts."""
    by_user = checks.check_relationships(user_ratings, "user_id", users, "user_id")
    by_movie = checks.check_relationships(user_ratings, "movie_id", movies, "movie_id")
    return by_user.select(F.lit("user_ratings.user_id").alias("child"), "value", "n_rows").unionByName(
        by_movie.select(F.lit("user_ratings.movie_id").alias("child"), "value", "n_rows")
    )


def mean_out_of_range(performance: DataFrame, low: float = 1, high: float = 5) -> DataFrame:
    """Titles whose rounded mean score lies outside ``[low, high]``."""
    return checks.check_accepted_range(performance, "average_rating", low, high).select(
        "movie_id", "average_rating", "total_ratings"
    )


def classify_ratings(user_ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every delivered event with ``status`` and, when quarantined, one ``reason``.

    Copies of an event id are identical, so events are first collapsed to one
    row per id with a copy count (combined map-side). The lookups against
    subscribers and titles then join distinct events only, and each id is
    expanded back to its copies: the first is clean unless an earlier reason
    applies, and every further copy is quarantined as re-delivered.
    """
    events = user_ratings.groupBy("rating_id").agg(
        *[F.any_value(c).alias(c) for c in RATING_COLUMNS if c != "rating_id"],
        F.count(F.lit(1)).alias("copies"),
    )
    known_users = users.select("user_id", F.lit(True).alias("known_user")).where(F.col("user_id").isNotNull())
    known_movies = movies.select("movie_id", F.lit(True).alias("known_movie")).where(F.col("movie_id").isNotNull())
    flagged = (
        events.join(known_users, "user_id", "left")
        .join(known_movies, "movie_id", "left")
        .withColumn(
            "reason0",
            F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), "null_key")
            .when(F.col("known_user").isNull(), "unknown_user")
            .when(F.col("known_movie").isNull(), "unknown_movie")
            .when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), "bad_rating"),
        )
    )
    expanded = flagged.withColumn("copy_no", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    reason = F.coalesce(F.col("reason0"), F.when(F.col("copy_no") > 1, F.lit("redelivered")))
    return expanded.select(
        *RATING_COLUMNS,
        F.when(reason.isNull(), "clean").otherwise("quarantined").alias("status"),
        reason.alias("reason"),
    )


#: Columns that identify a row, per table.
KEYS = {
    "stg_genres": "genre_id",
    "stg_movies": "movie_id",
    "stg_users": "user_id",
    "dim_movies": "movie_id",
    "mart_user_activity": "user_id",
}

#: Columns that may hold no null, per table.
REQUIRED = {
    **{table: [column] for table, column in KEYS.items()},
    "fct_ratings": ["rating_id", "user_id", "movie_id"],
    "mart_movie_performance": ["movie_id"],
    "mart_genre_analysis": ["genre"],
}

#: Columns with bounds, per table: lowest and highest value.
BOUNDS = {"mart_movie_performance": {"average_rating": (1, 5)}}

#: Columns whose values must stand in another table: table, column, parent, parent's column.
PARENTS = [
    ("stg_user_ratings", "user_id", "stg_users", "user_id"),
    ("fct_ratings", "user_id", "stg_users", "user_id"),
    ("stg_user_ratings", "movie_id", "stg_movies", "movie_id"),
    ("fct_ratings", "movie_id", "dim_movies", "movie_id"),
]

_REPORT = "model string, column string, check string, failures long"


def row_checks(table: str) -> dict[tuple[str, str], Column]:
    """The checks of ``table`` that look at one row at a time: failures by column and check."""
    nulls = {(c, "not_null"): F.count_if(F.col(c).isNull()) for c in REQUIRED.get(table, [])}
    ranges = {
        (c, "accepted_range"): F.count_if(~F.col(c).between(low, high)) for c, (low, high) in BOUNDS.get(table, {}).items()
    }
    return nulls | ranges


class WriteChecks:
    """Runs the row checks of tables while these are written, without a scan of their own."""

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def watch(self, table: str, df: DataFrame) -> DataFrame:
        """``df``, whose next write also counts the failures of ``table``.

        Hand the result straight to the write: failures are then counted once a
        row, also when tasks are repeated.
        """
        found = row_checks(table)
        if not found:
            return df
        self._observations[table] = Observation()
        return df.observe(self._observations[table], *[n.alias(" ".join(key)) for key, n in found.items()])

    def failures(self) -> dict[str, dict[tuple[str, str], int]]:
        """Failures by column and check of each watched table; call it once all of them are written."""
        return {
            table: {key: observation.get[" ".join(key)] for key in row_checks(table)}
            for table, observation in self._observations.items()
        }


def _report_row(model: str, column: str, check: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"), F.lit(column).alias("column"), F.lit(check).alias("check"), "failures"
    )


def _scanned(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """All row checks of one table, in one pass over it."""
    found = row_checks(table)
    counts = tables[table].agg(*[n.cast("long").alias(f"n{i}") for i, n in enumerate(found.values())])
    rows = ", ".join(f"'{table}', '{column}', '{check}', n{i}" for i, (column, check) in enumerate(found))
    return counts.selectExpr(f"stack({len(found)}, {rows}) AS (model, `column`, `check`, failures)")


def build_quality_report(
    tables: dict[str, DataFrame], written: Mapping[str, Mapping[tuple[str, str], int]] | None = None
) -> DataFrame:
    """The twenty declared checks with their violation counts.

    ``tables`` holds the staged tables (``stg_*``), ``dim_movies``,
    ``fct_ratings`` and the three marts. unique counts non-null values that
    occur more than once; not_null counts null rows; relationships counts
    non-null child rows without a parent; accepted_range counts non-null rows
    outside the bounds. A check passes at 0.

    ``written`` holds what :class:`WriteChecks` counted while tables were written;
    the others are scanned for their row checks.
    """
    written = written or {}
    counted = [(table, *key, n) for table, failures in written.items() for key, n in failures.items()]
    rows = [next(iter(tables.values())).sparkSession.createDataFrame(counted, _REPORT)] if counted else []
    rows += [_scanned(tables, table) for table in REQUIRED if table not in written]
    for table, column in KEYS.items():
        repeats = checks.check_unique(tables[table], column)
        rows.append(_report_row(table, column, "unique", checks.count_failures(repeats)))
    for table, column, parent, field in PARENTS:
        orphans = checks.check_relationships(tables[table], column, tables[parent], field)
        rows.append(_report_row(table, column, "relationships", checks.sum_failures(orphans, "n_rows")))
    return reduce(DataFrame.unionByName, rows)


def quality_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """Staged tables, dimension, fact and marts from the raw inputs."""
    staged = staging.publish_staging(inputs)
    dim = warehouse.build_dim_movies(staged["stg_movies"], staged["stg_movie_genres"], staged["stg_genres"])
    fct = warehouse.build_fct_ratings(inputs.user_ratings)
    performance = marts.build_movie_performance(dim, fct)
    return {
        **staged,
        "dim_movies": dim,
        "fct_ratings": fct,
        "mart_movie_performance": performance,
        "mart_genre_analysis": marts.build_genre_analysis(performance),
        "mart_user_activity": marts.build_user_activity(
            staged["stg_users"], fct.withColumnRenamed("rated_at", "rating_date")
        ),
    }


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating event ids delivered more than once."""
    return rating_id_repeats(table_scan(spark, source_dir, "user_ratings"))


def fct_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys shared by more than one event."""
    return fact_key_repeats(table_scan(spark, source_dir, "user_ratings"))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with a null subscriber or title."""
    return null_keys(table_scan(spark, source_dir, "user_ratings"))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan subscriber and title ids of the rating events."""
    return orphan_ids(
        table_scan(spark, source_dir, "user_ratings"),
        table_scan(spark, source_dir, "users"),
        table_scan(spark, source_dir, "movies"),
    )


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles whose mean score lies outside 1 to 5."""
    return mean_out_of_range(marts.mart_movie_performance(spark, source_dir))


def rating_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered event classified as clean or quarantined."""
    return classify_ratings(
        table_scan(spark, source_dir, "user_ratings"),
        table_scan(spark, source_dir, "users"),
        table_scan(spark, source_dir, "movies"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty declared checks over the tables built from ``source_dir``.

    One plan, so Spark shuffles the events once for all checks that group them alike.
    """
    return build_quality_report(quality_tables(load_inputs(spark, source_dir)))
