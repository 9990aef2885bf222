"""How many users come back in the weeks after they were first active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Microseconds of a day, and days from a Monday to 1970-01-01.
DAY = 86_400_000_000
MONDAY = 3


def active_weeks(question_saves: DataFrame, reply_saves: DataFrame, link_appends: DataFrame) -> DataFrame:
    """(user_id, week): the weeks in which each user wrote, followed or liked something.

    Weeks run from Monday in UTC, whatever the session's time zone, and count
    from the one that holds 1970-01-01.
    """
    week = F.floor((F.floor(F.unix_micros("saved_at") / DAY) + MONDAY) / 7).cast("int").alias("week")
    actions = (
        link_appends.select("user_id", week)
        .unionByName(question_saves.where("id IS NULL").select(F.col("author_id").alias("user_id"), week))
        .unionByName(reply_saves.where("id IS NULL").select("user_id", week))
    )
    return actions.where("user_id IS NOT NULL").distinct()


def user_retention(question_saves: DataFrame, reply_saves: DataFrame, link_appends: DataFrame) -> DataFrame:
    """For each week's new users, how many were active in that and every later week, weeks without any included."""
    weeks = active_weeks(question_saves, reply_saves, link_appends)
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort"))
    active = weeks.join(first, "user_id").groupBy("cohort", "week").agg(F.count("*").alias("active_users"))
    sizes = active.where("week = cohort").select("cohort", F.col("active_users").alias("cohort_size"))
    last = weeks.agg(F.max("week")).first()[0]
    grid = sizes.withColumn("week", F.explode(F.sequence(F.col("cohort"), F.lit(last).cast("int"))))
    return grid.join(active, ["cohort", "week"], "left").select(
        F.date_from_unix_date(F.col("cohort") * 7 - MONDAY).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("bigint").alias("weeks_after"),
        "cohort_size", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
    )


# Expected-result SQL (DuckDB).
USER_RETENTION_SQL = """
WITH actions AS (
    SELECT user_id, saved_at FROM link_appends
    UNION ALL SELECT author_id, saved_at FROM question_saves WHERE id IS NULL
    UNION ALL SELECT user_id, saved_at FROM reply_saves WHERE id IS NULL
), weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', saved_at AT TIME ZONE 'UTC') AS DATE) AS week FROM actions WHERE user_id IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
grid AS (
    SELECT cohort, cohort_size, unnest(range(0, (SELECT max(week) FROM weeks) - cohort + 1, 7)) // 7 AS weeks_after FROM sizes
)
SELECT g.cohort AS cohort_week, g.weeks_after, g.cohort_size,
       (SELECT count(*) FROM weeks w JOIN cohorts c USING (user_id) WHERE c.cohort = g.cohort AND w.week = g.cohort + CAST(7 * g.weeks_after AS INTEGER)) AS active_users
FROM grid g
"""
