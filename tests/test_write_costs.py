"""Tests that table writes avoid unnecessary sorts, shuffles and storage overhead."""

import pytest

from playmart.operators import layout
from playmart.session import spill
from playmart.tables import TableSpec
from tests.support.compare import to_multiset
from tests.support.costs import costs

NOTES = TableSpec("notes", {"ts": "bigint", "note": "string"}, period=("ts", "day"))


def make_notes_df(spark, num_days):
    df = spark.range(5000, numPartitions=1)
    return df.selectExpr(
        f"id % {num_days} * 86400000 + id AS ts", "md5(string(id)) AS note"
    )


@pytest.mark.parametrize("days", [20, 140], ids=["few", "more_than_files_stay_open"])
def test_large_load_writes_daily_partitions_without_sorting(
    spark, warehouse, monkeypatch, days
):
    monkeypatch.setattr(layout, "SMALL_LOAD_BYTES", 1000)
    df = spill(make_notes_df(spark, days))
    original_conf = spark.conf.getAll
    with costs(spark) as metrics:
        table = warehouse.store(NOTES, df)
    assert (metrics["shuffled_bytes"], metrics["working_bytes"]) == (0, 0)
    assert to_multiset(table.read()) == to_multiset(df)
    assert len(table.folders) == days
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "playmart*")


@pytest.mark.parametrize(
    "small_load_bytes", [1000, 2**30], ids=["large_load", "small_load"]
)
def test_writes_use_high_compression_unless_session_sets_codec(
    spark, warehouse, configure, monkeypatch, small_load_bytes
):
    monkeypatch.setattr(layout, "SMALL_LOAD_BYTES", small_load_bytes)
    df = spill(make_notes_df(spark, 2))
    table = warehouse.create(NOTES)
    default_write = table.append(df)
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    snappy_write = table.append(df)
    assert sum(table.files(default_write).values()) < 0.7 * sum(
        table.files(snappy_write).values()
    )
    assert to_multiset(table.read()) == to_multiset(df.union(df))
