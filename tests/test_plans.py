"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql import functions as F

from playmart.analytics import queries as analytics
from playmart.analytics.funnel import compute_funnel
from playmart.jobs.analysis import read_star_schema
from playmart.jobs.etl import append_star_tables
from playmart.operators.joins import lookup_join
from playmart.plans import queries as plans
from playmart.plans import star
from playmart.plans.questions import StagedStar, top_usage_hours, top_users
from playmart.quality.matches import unmatched_tracks
from playmart.session import materialize
from playmart.sources import inputs
from tests.support.compare import get_physical_plan
from tests.support.rows import (
    make_event,
    make_events_df,
    make_song_record,
    make_song_records_df,
)

# Spark defaults, with thresholds scaled down to the test data and broadcast joins disabled.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


def test_top_songs_prunes_columns_pushes_down_filter_and_avoids_global_sort(
    spark, small_dir
):
    plan = get_physical_plan(plans.top_songs(spark, small_dir))
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "page#" in line
    )
    columns = re.findall(r"(\w+)#", re.search(r"parquet \[(.*?)\]", scan)[1])
    assert columns == ["artist", "length", "page", "song", "userid"]
    assert "EqualTo(page,NextSong)" in scan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_song_match_uses_equi_join_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(star.songplays(*inputs.read_staging(spark, small_dir)))
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_top_usage_hours_aggregates_facts_before_shuffle(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    append_star_tables(
        warehouse,
        make_events_df(spark, [make_event()]),
        make_song_records_df(spark, [make_song_record()]),
    )
    plan = get_physical_plan(top_usage_hours(read_star_schema(warehouse)))
    plan_above_fact_scan = plan[
        : re.search(r"FileScan parquet \[start_time", plan).start()
    ]
    assert "partial_count" in plan_above_fact_scan.rpartition("Exchange")[2]
    assert plan.count("FileScan") == 2


def test_reconciliation_counts_staging_rows_without_extra_scans(spark, small_dir):
    assert (
        get_physical_plan(plans.reconcile_counts(spark, small_dir)).count("FileScan")
        == 6
    )


@pytest.fixture(scope="module")
def skewed_events(spark):
    """Return events where one user accounts for a third of the rows and one track for another third."""
    column_exprs = {
        "userid": "if(id % 3 = 0, 'venue', md5(string(id % 999)))",
        "song": "if(id % 3 = 1, 'Tide', string(id))",
        "page": "if(id % 2 = 0, 'NextSong', 'Plans')",
        "ts": "abs(xxhash64(id)) div 1000000",
    }
    base_df = make_events_df(spark, [make_event()]).selectExpr(
        "*", "explode(sequence(1, 60000)) AS id"
    )
    events = base_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return materialize(events.drop("id").repartition(8))


@pytest.mark.parametrize(
    "query",
    [
        star.songplays,
        unmatched_tracks,
        lambda events, records: top_users(StagedStar(events, records)),
        lambda events, records: compute_funnel(events),
    ],
    ids=["songplays", "unmatched_tracks", "top_users", "funnel"],
)
def test_event_level_joins_split_skewed_partitions(
    spark, configure, skewed_events, query
):
    configure(SKEW_SETTINGS)
    result = query(
        skewed_events,
        make_song_records_df(
            spark, [make_song_record(), make_song_record(song_id="S2")]
        ),
    )
    assert result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_lookup_join_to_aggregate_splits_skewed_partitions(spark, configure):
    configure(SKEW_SETTINGS)
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (analytics.monthly_user_statements, 0),
        (analytics.session_summary, 1),
        (analytics.track_skip_rates, 2),
    ],
)
def test_co_located_operations_add_no_shuffle(
    spark, small_dir, configure, query, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_physical_plan(query(spark, small_dir)).count("Exchange") == shuffles


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(analytics.top_artists_by_location(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
