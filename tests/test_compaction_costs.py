"""Test that compaction shuffles no more rows than the table layout requires."""

from dataclasses import replace

import pytest

from playmart.maintenance.storage import compact_tables
from playmart.operators import sieves
from playmart.sources import table as table_module
from playmart.tables import TableSpec
from tests.support.compare import to_multiset, to_tuples
from tests.support.costs import costs
from tests.support.rows import table

NOTES = TableSpec("notes", {"ts": "bigint", "note": "string"}, period=("ts", "day"))


@pytest.fixture
def notes(spark):
    """Return 6,000 rows of 136 bytes each across three days, including 100 duplicates."""
    numbers_df = spark.range(6000, numPartitions=4).selectExpr("id % 5900 AS n")
    return numbers_df.selectExpr(
        "n % 3 * 86400000 AS ts", "sha2(string(n), 512) AS note"
    )


def test_unsorted_table_is_compacted_and_counted_without_shuffling_full_rows(
    spark, warehouse, notes
):
    warehouse.store(NOTES, notes)
    with costs(spark) as metrics:
        report = compact_tables(warehouse, [NOTES.name])
    assert to_tuples(report) == [("notes", 6000, 5900, 12, 3)]
    assert to_multiset(warehouse.read(NOTES)) == to_multiset(notes)
    assert 0 < metrics["shuffled_bytes"] < 6000 * 30


def test_compacting_large_partitions_does_not_increase_file_count(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACTED_FILE_BYTES", 1000)
    notes_table = warehouse.store(NOTES, notes)
    notes_table.compact()
    assert 3 < len(notes_table.files()) <= 12
    assert to_multiset(notes_table.read()) == to_multiset(notes)


def test_highly_compressible_rows_are_sorted_by_multiple_tasks(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(table_module, "SORTED_ROWS_PER_TASK", 6000)
    notes_table = warehouse.create(replace(NOTES, period=None, order_by=("note",)))
    for _ in range(3):
        notes_table.append(notes)
    notes_table.compact()
    assert (len(notes_table.files()), notes_table.read().count()) == (3, 18_000)


def test_distinct_rows_handles_hash_collisions(spark):
    rows = [
        ("a", None),
        (None, "a"),
        (None, None),
        (None, None),
        ("", None),
        ("b", "c"),
    ]
    assert to_multiset(
        sieves.distinct_rows(table(spark, "x string, y string", rows))
    ) == to_multiset(set(rows))
