"""Entry points that run the maintenance jobs against a data directory.

Each job loads a table into a new warehouse from the directory's staging tables, then applies the
directory's next delivery to it.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.config import Settings
from playmart.jobs.counts import count_table_rows
from playmart.jobs.etl import append_star_tables
from playmart.jobs.reset import reset_warehouse
from playmart.maintenance import (
    cycle,
    deliveries,
    dimensions,
    erasure,
    facts,
    incremental,
    level_history,
    storage,
)
from playmart.operators.frames import literal_frame
from playmart.plans import questions, star
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.tables import (
    ARTISTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
    TableSpec,
)


def append_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after two appends, with ``load_no`` and keys unique across both."""
    table = Warehouse.scratch(spark).create(SONGPLAYS)
    records = inputs.records(spark, data_dir)
    table.append(star.repairable_songplays(inputs.events(spark, data_dir), records))
    table.append(star.repairable_songplays(inputs.new_events(spark, data_dir), records))
    key_col, *other_cols = SONGPLAYS.columns
    return table.read(with_load_no=True).select(key_col, "load_no", *other_cols)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return each user's current row with its merge action."""
    warehouse = Warehouse.scratch(spark)
    dimensions.upsert_users(warehouse, inputs.events(spark, data_dir))
    return dimensions.upsert_users(warehouse, inputs.new_events(spark, data_dir)).read()


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert supplier additions and corrections, and return each song with its merge action."""
    warehouse = Warehouse.scratch(spark)
    dimensions.upsert_songs(warehouse, inputs.records(spark, data_dir))
    return dimensions.upsert_songs(
        warehouse, inputs.new_records(spark, data_dir)
    ).read()


def resolve_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the artist dimension with one row per artist, using its most frequent values."""
    warehouse = Warehouse.scratch(spark)
    records = inputs.records(spark, data_dir)
    warehouse.store(ARTISTS, star.artists(records))
    return dimensions.resolve_artists(warehouse, records)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid periods, corrected for the delivery's late events."""
    warehouse = Warehouse.scratch(spark)
    level_history.merge_level_history(warehouse, inputs.events(spark, data_dir))
    return level_history.merge_level_history(
        warehouse, inputs.new_events(spark, data_dir)
    ).read()


def backfill_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill song and artist ids from the delivered records and return the updated plays."""
    warehouse = Warehouse.scratch(spark)
    append_star_tables(warehouse, *inputs.read_staging(spark, data_dir), [SONGPLAYS])
    repaired = facts.backfill_song_ids(warehouse, inputs.new_records(spark, data_dir))
    return repaired.select(
        "start_time", "user_id", "session_id", "song_id", "artist_id"
    )


def songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a fact table with one row per play, matched on normalized text."""
    songplays = facts.best_match_songplays(*inputs.read_staging(spark, data_dir))
    table = Warehouse.scratch(spark).store(facts.BEST_MATCH_SONGPLAYS, songplays)
    return table.read().drop(table.spec.identity)


def extend_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the delivery adds to the time dimension."""
    warehouse = Warehouse.scratch(spark)
    warehouse.store(TIME, star.time(inputs.events(spark, data_dir)))
    return dimensions.extend_time(warehouse, inputs.new_events(spark, data_dir))


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into staging and report the number of new events per date."""
    table = Warehouse.scratch(spark).store(
        STAGING_EVENTS, inputs.events(spark, data_dir)
    )
    return deliveries.merge_new_events(table, inputs.new_events(spark, data_dir))


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily listening totals after refreshing the dates affected by the delivery."""
    warehouse = Warehouse.scratch(spark)
    staged_events = inputs.events(spark, data_dir)
    warehouse.store(
        deliveries.DAILY_TOTALS, deliveries.compute_daily_totals(staged_events)
    )
    return deliveries.refresh_daily_totals(
        warehouse, staged_events, inputs.new_events(spark, data_dir)
    )


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery incrementally and report the row count changes for all seven tables."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    return incremental.apply_delivery(
        warehouse, "next", *inputs.read_delivery(spark, data_dir)
    )


def run_delivery_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, backfill, audit and report, then return the fact table with each row's ``origin``."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    delivery = inputs.read_delivery(spark, data_dir)
    cycle.run_delivery_cycle(
        spark, Settings(warehouse.folder.location), "next", *delivery
    )
    return cycle.read_songplays_with_origin(warehouse, "next")


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery, compact all seven tables and report their row and file counts."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    incremental.apply_delivery(
        warehouse, "next", *inputs.read_delivery(spark, data_dir)
    )
    return storage.compact_tables(warehouse)


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse, reclaim storage mid-load, and report row counts and bytes freed."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    dropped_counts = count_table_rows(warehouse)
    reset_warehouse(spark, Settings(warehouse.folder.location))
    events, records = inputs.read_delivery(spark, data_dir)
    loads = _build_table_loads(events, records.drop("received_at"))
    warehouse.store_all(load for load in loads if load[0] is not SONGPLAYS)
    with warehouse.table(SONGPLAYS.name).appending(
        star.build_star_table(SONGPLAYS, events, records)
    ):
        bytes_freed = storage.reclaim_storage(warehouse).select(
            "table_name", "bytes_freed"
        )
    counts = [
        {
            "table_name": name,
            "rows_dropped": dropped_counts[name],
            "row_count": count,
            "rows_in_files": storage.count_physical_rows(warehouse, name),
        }
        for name, count in count_table_rows(warehouse).items()
    ]
    ddl = (
        "table_name string, rows_dropped bigint, row_count bigint, rows_in_files bigint"
    )
    return literal_frame(spark, counts, ddl).join(bytes_freed, "table_name")


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase unsubscribed users and report the deletions per table."""
    unsubscribed_ids = (
        inputs.events(spark, data_dir).where("page = 'Unsubscribe'").select("userid")
    )
    return erasure.erase_users(
        _create_loaded_warehouse(spark, data_dir), unsubscribed_ids
    ).drop("left_to_delete")


def answers_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four standard queries with one row per play and dimension key to avoid fan-out."""
    events, records = inputs.read_staging(spark, data_dir)
    songplays = facts.best_match_songplays(events, records)
    deduplicated_star = questions.StoredStar(
        songplays=Warehouse.scratch(spark)
        .store(facts.BEST_MATCH_SONGPLAYS, songplays)
        .read(),
        users=dimensions.get_latest_users(events),
        songs=dimensions.get_latest_songs(records),
        artists=dimensions.build_resolved_artists(records),
    )
    return questions.all_answers(deduplicated_star)


def _build_table_loads(
    events: DataFrame, records: DataFrame
) -> list[tuple[TableSpec, DataFrame]]:
    star_loads = [
        (spec, star.build_star_table(spec, events, records)) for spec in STAR_TABLES
    ]
    return [*zip(STAGING_TABLES, (events, records)), *star_loads]


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with copies of the staging tables and the star schema built from them."""
    warehouse = Warehouse.scratch(spark)
    warehouse.store_all(_build_table_loads(*inputs.read_staging(spark, data_dir)))
    return warehouse
