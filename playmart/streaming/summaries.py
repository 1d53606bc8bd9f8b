"""Streaming aggregations for hourly usage, daily charts, user activity and listening sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, trunc
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import clock
from playmart.functions.events import is_logged_in, is_play, play_totals
from playmart.operators.merge import (
    collect_distinct_dates,
    upsert_rows,
    build_key_filter,
)
from playmart.operators.ranking import ranking_order, top_k_per_group
from playmart.operators.sequences import merge_spans
from playmart.plans.matching import TRACK_COLUMNS
from playmart.plans.questions import StagedStar
from playmart.session import cached, delete_spill_files, spill
from playmart.sources.commits import ProgressMarker
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import open_companion_table, start_table_stream
from playmart.tables import TableSpec

SESSION_GAP_MS = 30 * clock.MINUTE_MS

HOURLY_USAGE = TableSpec(
    "hourly_usage",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "total_seconds": "bigint",
        "month": "date",
    },
    key=("hour_start", "level"),
    partition_by="month",
)
TITLE_PLAYS = TableSpec(
    "daily_title_plays",
    {"play_date": "date", "title": "string", "plays": "bigint", "week": "date"},
    partition_by="week",
)
DAILY_CHART = TableSpec(
    "daily_chart",
    {"play_date": "date", "rank": "int", "title": "string", "plays": "bigint"},
    key=("play_date", "rank"),
)
USER_ACTIVITY = TableSpec(
    "user_activity",
    {
        "user_id": "string",
        "level": "string",
        "location": "string",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "plays": "bigint",
    },
    key=("user_id",),
    versioned=True,
)
LISTENING_SESSIONS = TableSpec(
    "listening_sessions",
    {
        "user_id": "string",
        "start_ts": "bigint",
        "end_ts": "bigint",
        "plays": "bigint",
        "total_seconds": "bigint",
        "end_week": "date",
    },
    key=("user_id", "start_ts"),
    partition_by="end_week",
    versioned=True,
)


def hourly_usage(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate plays and listening time per UTC hour and level, rewriting only affected months."""
    hourly_df = (
        events.where(is_play())
        .groupBy(clock.time_bucket(clock.HOUR_MS).alias("hour_no"), "level")
        .agg(*play_totals())
        .withColumn("hour_start", clock.seconds_to_timestamp("hour_no * 3600"))
        .withColumn("month", trunc("hour_start", "month"))
        .drop("hour_no")
    )

    def write_batch(table: Table, batch_df: DataFrame, marker: ProgressMarker) -> None:
        with cached(batch_df) as updates_df:
            months = collect_distinct_dates(updates_df, updates_df.month)
            merged_df = upsert_rows(
                table.read_partitions(months), updates_df, table.spec.key
            )
            table.replace(merged_df, months, marker)

    return start_table_stream(
        warehouse, HOURLY_USAGE, hourly_df, write_batch, every=every
    )


def user_activity(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each user's latest non-null level and location, first/last event time and play count.

    Each batch upserts only the changed users, without reading the target table.
    """
    latest_value_exprs = (
        expr(
            f"max(if({column} IS NULL, NULL, struct(ts, {column}))).{column} AS {column}"
        )
        for column in ("level", "location")
    )
    users_df = (
        events.where(is_logged_in())
        .groupBy(expr("userid AS user_id"))
        .agg(
            *latest_value_exprs,
            expr("min(ts) AS first_ts"),
            expr("max(ts) AS last_ts"),
            count_if(is_play()).alias("plays"),
        )
    )

    def write_batch(table: Table, batch_df: DataFrame, marker: ProgressMarker) -> None:
        table.upsert(batch_df, mark=marker)

    return start_table_stream(
        warehouse, USER_ACTIVITY, users_df, write_batch, every=every
    )


def daily_chart(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    k: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` titles per UTC date, counting plays as the standard batch query does.

    Per-title counts are stored in a table because the state store would grow with every new date.
    Each batch appends its own counts and re-ranks the affected dates.
    """
    plays_df = events.where(is_play()).select(*TRACK_COLUMNS, "page", "userid", "ts")

    def write_batch(
        chart_table: Table, batch_df: DataFrame, marker: ProgressMarker
    ) -> None:
        counts_table = open_companion_table(warehouse, TITLE_PLAYS, marker)
        with cached(_aggregate_title_plays(batch_df, records)) as batch_counts_df:
            counts_table.append(batch_counts_df, mark=marker)
            dates = collect_distinct_dates(batch_counts_df, batch_counts_df.play_date)
        is_affected_date = col("play_date").isin(dates)
        totals_df = (
            counts_table.read_partitions(
                {day - timedelta(day.weekday()) for day in dates}
            )
            .where(is_affected_date)
            .groupBy("play_date", "title")
            .agg(expr("sum(plays) AS plays"))
        )
        ranked_df = top_k_per_group(
            totals_df, ["play_date"], ranking_order("plays", "title"), k
        )
        chart_table.replace(
            chart_table.read().where(~is_affected_date).unionByName(ranked_df),
            mark=marker,
        )

    return start_table_stream(
        warehouse, DAILY_CHART, plays_df, write_batch, every=every
    )


def _aggregate_title_plays(plays_df: DataFrame, records: DataFrame) -> DataFrame:
    star = StagedStar(plays_df, records)
    return (
        star.plays_by_song_and({"play_date": clock.utc_date()})
        .join(star.songs, "song_id")
        .groupBy("play_date", "title")
        .agg(expr("sum(plays) AS plays"))
        .withColumn("week", trunc("play_date", "week"))
    )


def listening_sessions(
    warehouse: Warehouse,
    events: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's plays, splitting on inactivity gaps longer than ``gap_ms``.

    Plays in the same ``gap_ms``-wide time bucket always share a session, so each batch is
    pre-aggregated to one span per user and bucket. The spans are merged with those users' stored
    sessions that end late enough to be affected, so a late-arriving play can extend a session or
    merge two. Earlier weekly partitions are pruned, and only changed sessions are written.
    """
    plays_df = events.where(is_play() & is_logged_in()).selectExpr(
        "userid AS user_id", "ts", "length"
    )

    def write_batch(table: Table, batch_df: DataFrame, marker: ProgressMarker) -> None:
        spans_df = spill(
            batch_df.groupBy("user_id", clock.time_bucket(gap_ms).alias("slot"))
            .agg(expr("min(ts) AS start_ts"), expr("max(ts) AS end_ts"), *play_totals())
            .drop("slot")
        )
        lookback_weeks = collect_distinct_dates(
            spans_df, clock.week_start(f"try_subtract(start_ts, {gap_ms})")
        )
        weeks = [
            week
            for week in table.partitions
            if lookback_weeks and week >= lookback_weeks[0]
        ]
        existing_df = table.read_partitions(
            weeks, narrow=build_key_filter(spans_df, ["user_id"])
        )
        combined_df = existing_df.drop("end_week").unionByName(spans_df)
        merged_df = merge_spans(
            combined_df, "user_id", gap_ms, ["plays", "total_seconds"]
        )
        table.upsert(
            merged_df.withColumn("end_week", clock.week_start("end_ts")),
            existing_df,
            marker,
        )
        delete_spill_files(spans_df)

    return start_table_stream(
        warehouse, LISTENING_SESSIONS, plays_df, write_batch, every=every
    )
