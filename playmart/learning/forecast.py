"""Forecast one week of hourly plays from daily and weekly seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, pmod

from playmart.functions import clock
from playmart.functions.clock import HOUR_MS, HOURS_PER_WEEK, SECOND_MS
from playmart.functions.events import is_play
from playmart.session import materialize

# Half-life of the exponential decay applied to past weeks when estimating the level.
_LEVEL_HALF_LIFE_WEEKS = 2


def forecast_hourly_plays(events_df: DataFrame, start: date) -> DataFrame:
    """Return actual, previous-week and forecast plays for the 168 UTC hours from ``start``.

    The forecast uses only plays before ``start``. Spark counts plays per hour and aggregates
    them by hour of the week; the model is fitted to those 168 rows.
    """
    start_ms = clock.epoch_ms(start)
    hourly_plays_df = (
        events_df.where(is_play())
        .where(f"ts < {start_ms + HOURS_PER_WEEK * HOUR_MS}")
        .groupBy(clock.time_bucket(HOUR_MS, f"ts - {start_ms}").alias("hour_no"))
        .count()
        .withColumn("slot", pmod("hour_no", HOURS_PER_WEEK))
        .withColumn("age", -clock.time_bucket(HOURS_PER_WEEK, "hour_no"))
    )
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_WEEKS)
    observed_stats_df = hourly_plays_df.groupBy("slot").agg(
        expr("sum(if(age = 0, count, 0)) AS actual_plays"),
        expr("sum(if(age = 1, count, 0)) AS last_week_plays"),
        expr("sum(if(age > 0, count, 0)) AS total"),
        expr("sum(if(age > 0, pow(count, 2), 0)) AS squares"),
        expr(f"sum(if(age > 0, count * pow({decay}, age - 1), 0)) AS recent"),
        expr("least(min(hour_no), 0) AS first_hour"),
    )
    all_slots_df = events_df.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).toDF(
        "slot"
    )
    slot_stats_df = materialize(
        all_slots_df.join(observed_stats_df, "slot", "left").fillna(0)
    )

    history = slot_stats_df.select(
        "slot", "total", "squares", "recent", "first_hour"
    ).collect()
    _, totals, sum_squares, decayed_totals, first_hours = np.array(sorted(history)).T
    forecast = lit(
        _fit_seasonal_model(
            totals, sum_squares, decayed_totals, first_hours.min(), decay
        ).round(6)
    )
    return slot_stats_df.select(
        clock.seconds_to_timestamp(
            f"({start_ms} + slot * {HOUR_MS}) div {SECOND_MS}"
        ).alias("hour_start"),
        "actual_plays",
        "last_week_plays",
        get(forecast, col("slot").cast("int")).alias("forecast_plays"),
    )


def _fit_seasonal_model(
    totals: np.ndarray,
    sum_squares: np.ndarray,
    decayed_totals: np.ndarray,
    first_hour: float,
    decay: float,
) -> np.ndarray:
    """Forecast each hour of the week as the recent level times its seasonal component.

    Seasonality is a day-of-week factor times an hour-of-day factor. It is adjusted towards each
    hour's own mean only to the extent that the residuals exceed week-to-week sampling variance.
    """
    num_weeks = np.maximum(
        (np.arange(HOURS_PER_WEEK) - first_hour) // HOURS_PER_WEEK, 0
    )
    has_history = num_weeks > 0
    if not totals.any():
        return np.zeros(HOURS_PER_WEEK)
    means = np.where(
        has_history, totals / np.maximum(num_weeks, 1), totals.sum() / num_weeks.sum()
    )
    day_hour_means = means.reshape(7, 24)
    pooled_means = (
        np.outer(day_hour_means.sum(axis=1), day_hour_means.sum(axis=0)).ravel()
        / day_hour_means.sum()
    )

    sampling_var = np.sum(
        has_history
        * (sum_squares - totals * means)
        / np.maximum(num_weeks * (num_weeks - 1), 1)
    )
    residual_ss = np.sum((means - pooled_means) ** 2)
    residual_weight = (
        1 - sampling_var / residual_ss
        if num_weeks.max() > 1 and residual_ss > max(sampling_var, 0)
        else 0
    )
    seasonality = pooled_means + min(residual_weight, 1) * (means - pooled_means)

    exposure = (1 - decay**num_weeks) / (1 - decay)
    return seasonality * decayed_totals.sum() / (seasonality @ exposure)
