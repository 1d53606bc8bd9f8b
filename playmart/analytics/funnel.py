"""Conversion funnel from free to paid listening."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from playmart.functions.clock import SECOND_MS
from playmart.functions.events import PLAY_PAGE, is_logged_in
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join

# Funnel steps in order, each mapped to the SQL predicate that an event must satisfy.
UPGRADE_STEPS = {
    "free_play": f"page = '{PLAY_PAGE}' AND level = 'free'",
    "plans": "page = 'Plans'",
    "subscribe": "page = 'Subscribe'",
    "paid_play": f"page = '{PLAY_PAGE}' AND level = 'paid'",
}


def compute_funnel(
    events: DataFrame, steps: Mapping[str, str] = UPGRADE_STEPS
) -> DataFrame:
    """Compute each step's user count, conversion rate and mean time since the first step.

    A user reaches a step at their earliest matching event at or after the previous step.
    Each step joins its events to one row per user still in the funnel, so a user's events
    never need to be sorted or collected.
    """
    funnel_users, summaries = None, []
    for step_no, (name, condition) in enumerate(steps.items(), start=1):
        step_events = (
            events.where(is_logged_in()).where(condition).select("userid", "ts")
        )
        funnel_users = (
            _compute_first_step(step_events)
            if funnel_users is None
            else _compute_next_step(funnel_users, step_events)
        )
        summaries.append(
            funnel_users.agg(
                lit(step_no).alias("step_no"),
                lit(name).alias("step_name"),
                expr("count(*) AS user_count"),
                expr(f"avg(reached_ts - first_ts) / {SECOND_MS} AS mean_seconds"),
            )
        )
    conversion_expr = """transform(steps, (step, i) -> struct(
        step.step_no, step.step_name, step.user_count,
        try_divide(step.user_count, get(steps, i - 1).user_count) AS conversion,
        step.mean_seconds))"""
    sorted_steps = union_all(summaries).selectExpr(
        "sort_array(collect_list(struct(*))) AS steps"
    )
    return sorted_steps.selectExpr(f"inline({conversion_expr})")


def _compute_first_step(step_events: DataFrame) -> DataFrame:
    first_events = step_events.groupBy("userid").agg(expr("min(ts) AS first_ts"))
    return first_events.withColumn("reached_ts", col("first_ts"))


def _compute_next_step(funnel_users: DataFrame, step_events: DataFrame) -> DataFrame:
    # Group by a struct: aggregating on the bare join key keeps a skewed user in a single join task.
    return (
        lookup_join(step_events, funnel_users, "userid")
        .where("ts >= reached_ts")
        .groupBy(struct("userid", "first_ts").alias("entrant"))
        .agg(expr("min(ts) AS reached_ts"))
        .select("entrant.*", "reached_ts")
    )
