"""Approximate metrics from bounded-size sketches, where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
)

from playmart.functions import clock
from playmart.functions.events import SESSION_KEY, in_session, is_logged_in, is_play
from playmart.tables import TableSpec

# 2**14 registers: 0.8% standard error in at most 16 KB, and only a few bytes at low cardinality.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of n counters undercounts by less than 3.5 / n of all rows.
_COUNTERS_PER_INVERSE_SHARE = 16
_SKETCH_MERGE_GROUPS = 256

# Later batches may append more rows for the same artist and day; sketches and counts are mergeable.
ARTIST_DAY_SKETCHES = TableSpec(
    "artist_day_sketches",
    {"artist": "string", "play_date": "date", "plays": "bigint", "listeners": "binary"},
)


def build_artist_day_sketches(events: DataFrame) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per artist and UTC date."""
    return (
        events.where(is_play() & is_logged_in())
        .where("artist IS NOT NULL")
        .groupBy("artist", clock.utc_date().alias("play_date"))
        .agg(
            count("*").alias("plays"),
            hll_sketch_agg("userid", _HLL_BITS).alias("listeners"),
        )
    )


def estimate_artist_listeners(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into each artist's monthly and all-time plays and estimated listeners."""
    agg_exprs = [
        expr("sum(plays) AS plays"),
        expr("hll_union_agg(listeners) AS listeners"),
    ]
    period_expr = "explode(array(left(string(play_date), 7), 'all')) AS period"
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("artist", "period")
        .agg(*agg_exprs)
        .withColumn("listeners", hll_sketch_estimate("listeners"))
    )


def estimate_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session duration (first to last event) by session start week."""
    sessions = (
        events.where(in_session())
        .groupBy(*SESSION_KEY)
        .agg(expr("min(ts) AS start_ts"), expr("max(ts) - min(ts) AS length_ms"))
    )
    quantiles = percentile_approx(
        "length_ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "lengths")
    return (
        sessions.groupBy(clock.week_start("start_ts").alias("week_start"))
        .agg(count("*").alias("session_count"), quantiles.alias("lengths"))
        .select("*", explode(percentile_map).alias("percentile", "length_ms"))
        .select("week_start", "percentile", "session_count", "length_ms")
    )


def find_frequent_tracks(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find tracks with at least ``min_share`` of all plays, in a single pass with fixed memory.

    Each task builds one frequent-items sketch, and the sketches are merged in two stages. The
    estimation error is below a quarter of the threshold, so a cutoff at 75% of the threshold keeps
    every heavy hitter and excludes tracks below half of ``min_share``.
    """
    num_counters = int(_COUNTERS_PER_INVERSE_SHARE / min_share)
    total_plays = expr("sum(plays) AS plays")
    sketches = (
        events.where(is_play())
        .where("artist IS NOT NULL AND song IS NOT NULL")
        .selectExpr(
            "concat(length(artist), ':', artist, song) AS track",
            "1 AS plays",
            f"spark_partition_id() % {_SKETCH_MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(track, {num_counters}) AS sketch"),
            total_plays,
        )
    )
    # Without a grouping key, Spark would try to combine sketches in an empty task and fail.
    return (
        sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"), total_plays
        )
        .selectExpr(
            "plays", f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))"
        )
        .where(f"count >= {0.75 * min_share}D * plays")
        .selectExpr(
            "int(substring_index(item, ':', 1)) AS artist_length",
            "substring(item, instr(item, ':') + 1) AS names",
            "count",
        )
        .selectExpr(
            "left(names, artist_length) AS artist",
            "substring(names, artist_length + 1) AS song",
            "count AS estimated_plays",
        )
    )
