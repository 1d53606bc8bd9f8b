"""An as-of join whose cost per event does not grow with the history of its join key.

Joining on the key alone would compare each event with every interval for that key. Instead, time is
bucketed at several scales, each sixteen times as wide as the previous one. An interval is assigned
to the finest scale whose bucket width covers its length, so it spans at most two buckets. An event
probes one bucket at each scale used by its key. Non-overlapping intervals cannot skew a bucket,
since each is at least a sixteenth of the bucket width.
"""

from collections.abc import Set

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from playmart.llm.columns import unique_column_name
from playmart.session import spill

_BITS_PER_SCALE = 4
# Sentinel end time for open-ended intervals, greater than any timestamp in epoch seconds.
_MAX_TIME_SECONDS = 2**47


def as_of_join(
    events_df: DataFrame, intervals_df: DataFrame, join_key: str, time_col: str
) -> DataFrame:
    """Join each event on ``join_key`` to the intervals that are valid at its ``time_col``.

    Intervals cover ``[valid_from, valid_to)``; a null ``valid_to`` is open-ended. Times may be dates
    or timestamps, with or without a time zone. A null key, time or start never matches, duplicate
    rows each match once, and an empty input yields no rows. The join key must be the only column
    the inputs share, and ``intervals_df`` is scanned twice.
    """
    joined_df = events_df.join(intervals_df, join_key)
    scale_col = unique_column_name(joined_df, "scale")
    bucket_col = unique_column_name(joined_df, "cell")
    time_types = {
        dtype
        for _, dtype in joined_df.selectExpr(time_col, "valid_from", "valid_to").dtypes
    }
    event_time_sql = _to_seconds_sql(time_col, time_types)
    start_sql = _to_seconds_sql("valid_from", time_types)
    end_sql = f"nvl({_to_seconds_sql('valid_to', time_types)}, {_MAX_TIME_SECONDS})"

    scale_sql = f"int(ceil(log2({end_sql} - {start_sql} + 1) / {_BITS_PER_SCALE})) * {_BITS_PER_SCALE}"
    scaled_df = intervals_df.withColumn(scale_col, expr(scale_sql))
    buckets_sql = f"sequence(shiftright({start_sql}, {scale_col}), shiftright({end_sql}, {scale_col}))"
    bucketed_df = scaled_df.withColumn(bucket_col, explode(expr(buckets_sql)))
    key_scales_df = spill(scaled_df.select(join_key, scale_col).distinct())
    return (
        events_df.join(key_scales_df, join_key)
        .withColumn(bucket_col, expr(f"shiftright({event_time_sql}, {scale_col})"))
        .join(bucketed_df, [join_key, scale_col, bucket_col])
        .where(f"valid_from <= {time_col} AND nvl({time_col} < valid_to, true)")
        .drop(scale_col, bucket_col)
    )


def _to_seconds_sql(time_col: str, time_types: Set[str]) -> str:
    """Return SQL for whole epoch seconds, preserving Spark's comparison order for these types."""
    if "timestamp" in time_types:
        return f"unix_seconds(timestamp({time_col}))"
    return f"bigint(CAST({time_col} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01')"
