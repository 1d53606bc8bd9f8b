"""Row count reconciliation between the staging tables and the star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from playmart.functions import clock
from playmart.operators.frames import union_all
from playmart.plans import matching, star
from playmart.tables import WAREHOUSE_TABLES

_STAGING_SOURCE_BY_TABLE = {"time": "staging_events", "songs": "staging_songs"}


def reconcile_counts(events: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the row counts of all seven tables against the staged rows.

    ``source_rows`` is the input count and ``built_rows`` the count after join fan-out or
    deduplication. Of those, ``rejected_rows`` lack a required value and ``row_count`` are stored.
    """
    events_with_second = events.withColumn("second", clock.epoch_second())
    has_valid_time = clock.fits_timestamp("second")
    tracks = matching.count_plays_per_track(
        events_with_second, (isnotnull("userid") & has_valid_time).alias("is_whole")
    )
    tracks = matching.with_fact_row_count(tracks, records)
    counts_by_table = {
        "songplays": _aggregate_counts(
            tracks, "plays", "plays * fact_rows", kept=col("is_whole")
        ),
        "users": _aggregate_distinct_counts(events, list(star.USER_COLUMNS)),
        "songs": _aggregate_distinct_counts(records, list(star.SONG_COLUMNS)),
        "artists": _aggregate_distinct_counts(records, list(star.ARTIST_COLUMNS)),
        "time": _aggregate_counts(
            events_with_second.groupBy("second").count(),
            source="count",
            kept=has_valid_time,
        ),
    }
    return union_all(
        _build_report_rows(name, counts) for name, counts in counts_by_table.items()
    )


def _build_report_rows(table_name: str, counts: DataFrame) -> DataFrame:
    """Build the report rows for a star table and any staging table that reuses its source count."""
    count_exprs = {table_name: "built_rows, rejected_rows"}
    if table_name in _STAGING_SOURCE_BY_TABLE:
        count_exprs[_STAGING_SOURCE_BY_TABLE[table_name]] = "source_rows, 0L"
    ordinals = {
        spec.name: ordinal for ordinal, spec in enumerate(WAREHOUSE_TABLES, start=1)
    }
    stack_args = ", ".join(
        f"{ordinals[t]}, '{t}', source_rows, {exprs}"
        for t, exprs in count_exprs.items()
    )
    output_cols = "ordinal, table_name, source_rows, built_rows, rejected_rows"
    stacked = counts.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS ({output_cols})"
    )
    return stacked.selectExpr("*", "built_rows - rejected_rows AS row_count")


def _aggregate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _aggregate_counts(
        df.groupBy(*columns).count(), source="count", kept=isnotnull(columns[0])
    )


def _aggregate_counts(
    df: DataFrame, source: str = "1", built: str = "1", kept: Column | bool = True
) -> DataFrame:
    """Sum the ``source`` and ``built`` count expressions; rows failing ``kept`` are rejected."""
    return df.withColumn("kept", lit(kept)).selectExpr(
        f"coalesce(sum({source}), 0) AS source_rows",
        f"coalesce(sum({built}), 0) AS built_rows",
        f"coalesce(sum({built}) FILTER (WHERE NOT kept), 0) AS rejected_rows",
    )
