"""Listening usage metrics by time period and device."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    sequence,
    struct,
)

from playmart.functions import clock
from playmart.functions.clock import DAY_MS, HOURS_PER_WEEK, MINUTE_MS, SECOND_MS
from playmart.functions.events import is_play, logged_in_user_id, play_totals
from playmart.functions.text import extract_device
from playmart.operators.merge import deduplicate_by_fingerprint

# SQL expression for the period start date at each rollup grain.
GRAINS = {
    "day": "day",
    "week": "trunc(day, 'week')",
    "month": "trunc(day, 'month')",
    "year": "trunc(day, 'year')",
    "all": "date(NULL)",
}


def aggregate_usage_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Aggregate plays, listening time, listeners and play share for each UTC hour of the week."""
    hour_of_week = (clock.weekday(clock.utc_date()) * 24 + clock.utc_hour()).alias(
        "slot"
    )
    hourly_usage = (
        events.where(is_play())
        .groupBy(hour_of_week)
        .agg(
            struct(
                *play_totals(), count_distinct(logged_in_user_id()).alias("listeners")
            ).alias("use")
        )
    )
    weekly_usage = hourly_usage.selectExpr(
        "map_from_entries(collect_list(struct(slot, use))) AS uses",
        "sum(use.plays) AS all_plays",
    )
    return weekly_usage.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    ).selectExpr(
        "int(slot div 24) AS weekday",
        "slot % 24 AS hour",
        *(
            f"coalesce(uses[slot].{c}, 0) AS {c}"
            for c in ("plays", "total_seconds", "listeners")
        ),
        "coalesce(uses[slot].plays / all_plays, 0) AS play_share",
    )


def build_usage_rollup(events: DataFrame) -> DataFrame:
    """Roll up plays, listening time and listeners at five time grains, per level and overall.

    Distinct listener counts are not additive across periods. Plays are pre-aggregated by listener,
    day and level, so the date range bounds the rows per listener. After repartitioning by listener,
    all ten grouping sets are aggregated within each partition and only final counts are shuffled.
    """
    daily_usage = (
        events.where(is_play())
        .groupBy(
            logged_in_user_id().alias("listener"),
            clock.utc_date().alias("day"),
            "level",
        )
        .agg(*play_totals())
        .repartition("listener")
    )
    grouping_sets_sql = ", ".join(
        f"'{grain}', {period_start_sql}, {level_sql}"
        for grain, period_start_sql in GRAINS.items()
        for level_sql in ("false, level", "true, string(NULL)")
    )
    group_keys = ["grain", "period_start", "all_levels", "level"]
    sum_exprs = [
        expr("sum(plays) AS plays"),
        expr("sum(total_seconds) AS total_seconds"),
    ]
    return (
        daily_usage.selectExpr(
            "listener",
            "plays",
            "total_seconds",
            f"stack({2 * len(GRAINS)}, {grouping_sets_sql}) AS ({', '.join(group_keys)})",
        )
        .groupBy(*group_keys, "listener")
        .agg(*sum_exprs)
        .groupBy(*group_keys)
        .agg(*sum_exprs, expr("count(listener) AS listeners"))
    )


def aggregate_usage_by_device(events: DataFrame) -> DataFrame:
    """Aggregate requests, plays, HTTP errors and users by the device in the user agent."""
    return (
        events.groupBy("useragent", logged_in_user_id().alias("listener"))
        .agg(
            expr("count(*) AS requests"),
            count_if(is_play()).alias("plays"),
            expr("count_if(status >= 400) AS errors"),
        )
        .groupBy(extract_device("useragent").alias("device"))
        .agg(
            expr("sum(requests) AS event_count"),
            expr("sum(plays) AS plays"),
            expr("sum(errors) AS errors"),
            expr("sum(errors) / sum(requests) AS error_rate"),
            expr("count(DISTINCT listener) AS user_count"),
        )
    )


def compute_peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays per UTC date and when it was first reached.

    Plays are split at midnight and converted to +1 and -1 deltas, summed per millisecond. The
    running total is computed within each minute and then across a day's minutes, so no window
    partition exceeds 60,000 rows, regardless of play volume. Re-sent events are deduplicated.
    """
    plays = deduplicate_by_fingerprint(
        events.where(is_play()).where("length > 0"), ["ts", "length"]
    )
    intervals = plays.selectExpr("ts", f"ts + bigint(length) * {SECOND_MS} AS end_ts")
    epoch_days = sequence(
        clock.time_bucket(DAY_MS), clock.time_bucket(DAY_MS, "end_ts - 1")
    )
    deltas = (
        intervals.withColumn("day_no", explode(epoch_days))
        .selectExpr("*", f"day_no * {DAY_MS} AS midnight")
        .selectExpr(
            "midnight", "stack(2, greatest(ts, midnight), 1, end_ts, -1) AS (ts, step)"
        )
        .where(f"ts < midnight + {DAY_MS}")
        .groupBy("ts")
        .agg(expr("sum(step) AS step"))
        .withColumns(
            {"play_date": clock.utc_date(), "minute": clock.time_bucket(MINUTE_MS)}
        )
    )
    minute_peaks = (
        deltas.withColumn(
            "rise", F.sum("step").over(Window.partitionBy("minute").orderBy("ts"))
        )
        .groupBy("minute", "play_date")
        .agg(expr("sum(step) AS step"), expr("min(struct(-rise AS fall, ts)) AS top"))
    )
    running_total = F.sum("step").over(
        Window.partitionBy("play_date").orderBy("minute")
    )
    return (
        minute_peaks.withColumn("at_start", running_total - col("step"))
        .groupBy("play_date")
        .agg(expr("min(struct(top.fall - at_start AS fall, top.ts)) AS top"))
        .selectExpr("play_date", "-top.fall AS peak_plays", "top.ts AS peak_ts")
    )
