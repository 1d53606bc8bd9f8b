"""Tests for the as-of join, using a brute-force range join as the reference."""

import pytest

from playmart.llm.as_of import as_of_join
from playmart.session import spill
from tests.support.compare import to_multiset, to_tuples


def timestamp_sql(origin: str, seconds: str, data_type: str) -> str:
    return f"CAST(TIMESTAMP_NTZ '{origin}' + make_dt_interval(0, 0, 0, {seconds}) AS {data_type})"


@pytest.mark.parametrize(
    ("origin", "event_type", "interval_type"),
    [
        ("1970-01-01", "timestamp_ntz", "date"),
        # In the session time zone, DST starts on 2024-03-10 and ends on 2024-11-03.
        ("2024-03-10 03:00", "timestamp_ntz", "timestamp_ntz"),
        ("2024-03-10 03:00", "timestamp", "timestamp_ntz"),
        ("2024-11-03 02:00", "timestamp", "timestamp"),
    ],
)
def test_matches_brute_force_join_across_interval_lengths(
    spark, origin, event_type, interval_type
):
    def offset_sql(exponent: str) -> str:
        return f"signum({exponent}) * pow(1.5, abs({exponent})) / 8"

    join_key_expr = "get(array('a', 'b'), int(pmod(id, 3))) AS name"
    start, end = (
        timestamp_sql(origin, offset_sql(n), interval_type)
        for n in ("id", "id + pmod(id, 5)")
    )
    intervals = spark.range(-50, 50, numPartitions=1).selectExpr(
        "explode(array('a', NULL)) AS name",
        f"if(id = 7, NULL, {start}) AS valid_from",
        f"if(id % 11 = 0, NULL, {end}) AS valid_to",
        "id AS scale",
    )
    event_time_expr = timestamp_sql(origin, offset_sql("id div 6 / 2"), event_type)
    events = spark.range(-660, 660, numPartitions=1).selectExpr(
        join_key_expr, f"if(id = 0, NULL, {event_time_expr}) AS seen", "'own' AS cell"
    )
    range_condition = "valid_from <= seen AND (valid_to IS NULL OR seen < valid_to)"
    expected = to_multiset(events.join(intervals, "name").where(range_condition))
    assert (
        expected
        and to_multiset(as_of_join(events, intervals, "name", "seen")) == expected
    )


def test_hot_key_with_long_history_avoids_cartesian_product(spark, configure):
    """A brute-force join would require 200 billion comparisons."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def timestamp_at_offset(seconds: str) -> str:
        return timestamp_sql("2024-01-01", seconds, "timestamp_ntz")

    intervals = spark.range(200_000).selectExpr(
        "'a' AS name",
        "id AS number",
        f"{timestamp_at_offset('id * 50')} AS valid_from",
        f"{timestamp_at_offset('id * 50 + 30')} AS valid_to",
    )
    events = spark.range(1_000_000).selectExpr(
        "'a' AS name", "id", f"{timestamp_at_offset('id * 10')} AS seen"
    )
    joined_df = as_of_join(spill(events), spill(intervals), "name", "seen")
    counts_df = joined_df.selectExpr(
        "count(*)", "count_if(number = id div 5 AND id % 5 < 3)"
    )
    assert to_tuples(counts_df) == [(600_000, 600_000)]
