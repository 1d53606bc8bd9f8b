"""Reports on logged-in users over time.

Each report first aggregates a user's events to one row per day or week. This bounds each window
partition by the date range, even for a skewed account with a third of all events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
)

from playmart.functions import clock
from playmart.functions.events import is_logged_in, is_play, play_totals
from playmart.session import materialize


def build_listening_profiles(events: DataFrame) -> DataFrame:
    """Return each user's play totals, active days, longest streak, top artist and paid share."""
    plays = events.where(is_play() & is_logged_in())
    # Gaps and islands: date minus row number is constant across a user's consecutive dates.
    row_number = F.row_number().over(Window.partitionBy("userid").orderBy("day"))
    activity_stats = (
        plays.groupBy("userid", clock.utc_date().alias("day"))
        .agg(*play_totals(), expr("count_if(level = 'paid') AS paid"))
        .withColumn("streak", date_sub("day", row_number))
        .withColumn(
            "streak_days", count("*").over(Window.partitionBy("userid", "streak"))
        )
        .groupBy("userid")
        .agg(
            expr("sum(plays) AS plays"),
            expr("sum(total_seconds) AS total_seconds"),
            expr("int(count(*)) AS active_days"),
            expr("int(max(streak_days)) AS longest_streak"),
            expr("sum(paid) / sum(plays) AS paid_share"),
        )
    )
    artist_stats = (
        plays.groupBy("userid", "artist")
        .count()
        .groupBy("userid")
        .agg(
            expr("count(artist) AS artist_count"),
            expr(
                "min(if(artist IS NULL, NULL, struct(-count, artist))).artist AS top_artist"
            ),
        )
    )
    return activity_stats.join(artist_stats, "userid").selectExpr(
        "userid AS user_id",
        "plays",
        "total_seconds",
        "active_days",
        "longest_streak",
        "artist_count",
        "top_artist",
        "paid_share",
    )


def count_active_users(events: DataFrame) -> DataFrame:
    """Return exact counts of daily, 7-day and 28-day active users and new users for every date.

    On any date, a user is counted only through their latest active day. Each active day therefore
    covers the interval until the user's next one, which reduces rolling distinct counts to sums.
    """
    user_window = Window.partitionBy("userid").orderBy("day")
    intervals = materialize(
        events.where(is_play() & is_logged_in())
        .select("userid", clock.utc_date().alias("day"))
        .distinct()
        .select(
            "day",
            least(datediff(lead("day").over(user_window), "day"), lit(28)).alias(
                "days"
            ),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "days", "is_new")
        .count()
    )
    metric_conditions = {
        "daily_users": "age = 0",
        "users_7d": "age < 7",
        "users_28d": "age < 28",
        "new_users": "age = 0 AND is_new",
    }
    interval_days = intervals.selectExpr(
        "count",
        "is_new",
        "posexplode(sequence(day, day + days - 1)) AS (age, activity_date)",
    )
    date_spine = intervals.selectExpr(
        "explode(sequence(min(day), max(day))) AS activity_date"
    )
    return (
        date_spine.join(interval_days, "activity_date", "left")
        .groupBy("activity_date")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first play."""
    cohort_counts = materialize(
        events.where(is_play() & is_logged_in())
        .select("userid", clock.week_start().alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy("cohort_week", "week")
        .count()
    )
    last_week = cohort_counts.agg(F.max("week")).scalar()
    return (
        cohort_counts.where("week = cohort_week")
        .select(
            "cohort_week",
            col("count").alias("cohort_size"),
            last_week.alias("last_week"),
        )
        .withColumn("last_no", expr("int(datediff(last_week, cohort_week) div 7)"))
        .withColumn("week_no", expr("explode(sequence(0, last_no))"))
        .withColumn("week", expr("cohort_week + 7 * week_no"))
        .join(cohort_counts, ["cohort_week", "week"], "left")
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "coalesce(count, 0) AS retained_users",
            "coalesce(count, 0) / cohort_size AS retention",
        )
    )
