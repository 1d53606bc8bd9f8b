"""Ingest event deliveries that overlap with stored data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit

from playmart.functions import clock
from playmart.functions.events import is_play, logged_in_user_id, play_totals
from playmart.operators.frames import union_all
from playmart.operators.merge import (
    collect_distinct_dates,
    build_key_filter,
    find_new_rows,
    deduplicate_by_fingerprint,
)
from playmart.operators.sieves import distinct_rows
from playmart.sources.commits import ProgressMarker
from playmart.sources.table import Load, Table
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec

DAILY_TOTALS = TableSpec(
    "daily_totals",
    {
        "play_date": "date",
        "level": "string",
        "plays": "bigint",
        "total_seconds": "bigint",
        "listeners": "bigint",
    },
    key=("play_date", "level"),
    partition_by="play_date",
)


def find_new_events(table: Table, delivery: DataFrame) -> DataFrame:
    """Return the distinct delivered events that are not already in the table.

    Events have no id, so they are deduplicated on all columns. Since duplicates share a ``ts``,
    only the partitions covering the delivery's days are read, and a small delivery is compared only
    with rows that match its timestamps. The result is rebalanced by day to reduce the number of
    output files.
    """
    day = clock.clamp_to_calendar_date(clock.time_bucket(clock.DAY_MS))
    if table.is_empty:
        new_events = distinct_rows(delivery)
    else:
        rows_per_day = dict(delivery.groupBy(day).count().collect())
        ts_filter = build_key_filter(delivery, ["ts"], sum(rows_per_day.values()))
        existing = table.read_periods(rows_per_day, narrow=ts_filter)
        new_events = find_new_rows(delivery, existing, sifted=True)
    return new_events.withColumn("day", day).hint("rebalance", "day").drop("day")


def insert_unseen_events(
    table: Table, delivery: DataFrame, mark: ProgressMarker | None = None
) -> Load:
    """Append the result of ``find_new_events`` in a single commit."""
    return table.append(find_new_events(table, delivery), mark=mark)


def merge_new_events(table: Table, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into an event table in one commit and return row counts per UTC date."""
    existing = table.read()
    load = insert_unseen_events(table, delivery)
    dfs_by_metric = {
        "rows_before": existing,
        "delivered": delivery,
        "inserted": table.read(load),
    }
    tagged_dates = union_all(
        df.select(clock.utc_date().alias("event_date"), lit(metric).alias("part"))
        for metric, df in dfs_by_metric.items()
    )
    return (
        tagged_dates.groupBy("event_date")
        .agg(
            *(
                expr(f"count_if(part = '{metric}') AS {metric}")
                for metric in dfs_by_metric
            )
        )
        .withColumn("rows_after", expr("rows_before + inserted"))
    )


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Deduplicate plays and aggregate counts, listening time and listeners by UTC date and level."""
    return (
        deduplicate_by_fingerprint(
            events.where(is_play()), ["ts", "userid", "level", "length"]
        )
        .groupBy(clock.utc_date().alias("play_date"), "level")
        .agg(*play_totals(), count_distinct(logged_in_user_id()).alias("listeners"))
    )


def refresh_daily_totals(
    warehouse: Warehouse, staged_events: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Recompute and overwrite only the date partitions for which the delivery has plays.

    ``staged_events`` may or may not already include the delivery. Returns the full table, with
    ``refreshed`` set to true for the recomputed dates.
    """
    table = warehouse.table(DAILY_TOTALS.name)
    dates = collect_distinct_dates(delivery.where(is_play()), clock.utc_date())
    events = staged_events.where(clock.is_on_dates(dates)).unionByName(delivery)
    table.replace(compute_daily_totals(events), partitions=dates)
    return table.read().withColumn("refreshed", col("play_date").isin(dates))
