"""Monthly statements per user, from tables that are co-located by user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from playmart.functions import clock
from playmart.functions.events import is_logged_in, is_play, play_totals


def compute_monthly_user_totals(events: DataFrame) -> DataFrame:
    """Aggregate plays and listening time per user and UTC month. Even skewed users yield few rows."""
    return (
        events.where(is_play() & is_logged_in())
        .groupBy(
            expr("userid AS user_id"), trunc(clock.utc_date(), "month").alias("month")
        )
        .agg(*play_totals())
    )


def build_monthly_statements(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's current name, level and cumulative play count to each monthly total.

    If both tables are bucketed identically by ``user_id``, neither the join nor the window shuffles.
    """
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    return totals.join(users, "user_id").select(
        "user_id",
        "first_name",
        "last_name",
        "level",
        "month",
        "plays",
        "total_seconds",
        F.sum("plays").over(cumulative_window).alias("plays_to_date"),
    )
