"""Late arrivals: how far behind the stream's high-water mark events arrive.

Delivery order is event-id order. An event is late when its rating day is
more than seven days before the latest rating day of all events delivered
before it (smaller ids; copies share their first delivery's id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.prefix import running_max_before
from marquee.sources.tables import table_scan

#: Days behind the high-water mark beyond which an event is late.
LATE_DAYS = 7

#: DuckDB SQL: per rating day, events, late events and the largest lag.
LATE_ARRIVALS_DAILY_SQL = f"""
WITH ids AS (SELECT rating_id, max(rating_date) AS d FROM user_ratings GROUP BY rating_id),
hw AS (SELECT rating_id, max(d) OVER (ORDER BY rating_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
       FROM ids),
ev AS (
    SELECT r.rating_date, hw.w,
           (r.rating_date IS NOT NULL AND hw.w IS NOT NULL AND hw.w - r.rating_date > {LATE_DAYS}) AS late
    FROM user_ratings r JOIN hw ON r.rating_id = hw.rating_id
)
SELECT rating_date, count(*) AS ratings, count(*) FILTER (WHERE late) AS late_ratings,
       CAST(max(w - rating_date) FILTER (WHERE late) AS INTEGER) AS max_lag_days
FROM ev GROUP BY rating_date
"""


def build_late_arrivals(ratings: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per rating day (nulls as one row): events, late events and the largest lag in days."""
    marked = running_max_before(ratings.select("rating_id", "rating_date"), "rating_id", "rating_date", "high_water")
    lag = F.datediff("high_water", "rating_date")
    late = F.col("rating_date").isNotNull() & F.col("high_water").isNotNull() & (lag > late_days)
    return marked.groupBy("rating_date").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(late).alias("late_ratings"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )


def late_arrivals_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-arrival counts per rating day of the events in ``source_dir``."""
    return build_late_arrivals(table_scan(spark, source_dir, "user_ratings"))
