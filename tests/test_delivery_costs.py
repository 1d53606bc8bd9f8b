"""Test that loading a delivery shuffles full event rows only for potential duplicates."""

from pyspark.sql.functions import expr

from playmart.maintenance.deliveries import find_new_events
from playmart.operators import merge
from playmart.session import spill
from playmart.tables import STAGING_EVENTS
from tests.support.compare import to_multiset
from tests.support.costs import costs
from tests.support.rows import make_event, make_events_df


def make_events_between(spark, start_ts, end_ts):
    timestamps = expr(f"explode(sequence({start_ts}L, {end_ts}L))")
    events_df = make_events_df(spark, [make_event()]).withColumn("ts", timestamps)
    return spill(events_df.withColumn("useragent", expr("sha2(string(ts), 512)")))


def test_large_delivery_joins_only_stored_events_with_matching_timestamps(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merge, "BROADCAST_ROW_LIMIT", 10)
    events_table = warehouse.store(STAGING_EVENTS, make_events_between(spark, 1, 5000))
    delivery_df = make_events_between(spark, 4951, 5050)
    with costs(spark) as metrics:
        actual = to_multiset(find_new_events(events_table, delivery_df))
    assert actual == to_multiset(make_events_between(spark, 5001, 5050))
    assert 0 < metrics["shuffled_rows"] < 500


def test_initial_delivery_shuffles_full_rows_only_once(spark, warehouse):
    events_df = make_events_between(spark, 1, 5000)
    duplicates_df = make_events_between(spark, 1, 50)
    with costs(spark) as baseline:
        expected = to_multiset(events_df.repartition("ts"))
    with costs(spark) as metrics:
        actual = to_multiset(
            find_new_events(
                warehouse.create(STAGING_EVENTS), events_df.union(duplicates_df)
            )
        )
    assert actual == expected
    assert metrics["shuffled_bytes"] < 1.3 * baseline["shuffled_bytes"]


def test_incremental_delivery_shuffles_full_rows_only_once(spark, warehouse):
    events_table = warehouse.store(STAGING_EVENTS, make_events_between(spark, 1, 100))
    delivery_df = make_events_between(spark, 51, 5000).union(
        make_events_between(spark, 91, 110)
    )
    new_events_df = make_events_between(spark, 101, 5000)
    with costs(spark) as baseline:
        expected = to_multiset(new_events_df.repartition("ts"))
    with costs(spark) as metrics:
        actual = to_multiset(find_new_events(events_table, delivery_df))
    assert actual == expected
    assert metrics["shuffled_bytes"] < 1.3 * baseline["shuffled_bytes"]
