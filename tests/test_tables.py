"""Test warehouse tables: commits, quarantine, surrogate keys and file layout."""

from dataclasses import replace
from datetime import date
from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from playmart.session import spill
from playmart.sources import table as table_module
from playmart.sources.commits import ProgressMarker
from playmart.sources.table import ConstraintViolation, SchemaMismatch
from playmart.tables import TableSpec
from tests.support.compare import to_multiset, get_physical_plan, to_tuples
from tests.support.costs import costs
from tests.support.rows import table

PAIRS = TableSpec(
    "pairs", {"key": "string", "value": "bigint"}, required=("key",), key=("key",)
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: table(spark, "key string, value bigint", rows)


def read_rows_by_file(stored_table) -> list[list[tuple]]:
    paths = [unquote(urlparse(uri).path) for uri in stored_table.read().inputFiles()]
    return [
        to_tuples(pq.ParquetFile(path).read(list(stored_table.spec.columns)))
        for path in paths
    ]


def test_appends_accumulate_and_allow_duplicate_keys(warehouse, pairs):
    warehouse.store(PAIRS, pairs(("a", 1)))
    warehouse.store(PAIRS, pairs(("a", 1), ("", None)).select("value", "key"))
    actual = warehouse.table("pairs").read(with_load_no=True)
    assert to_multiset(actual) == to_multiset([("a", 1, 1), ("a", 1, 2), ("", None, 2)])


def test_not_null_violations_are_quarantined(warehouse, pairs):
    target = warehouse.store(PAIRS, pairs(("a", 1), (None, 2)))
    assert to_tuples(target.read()) == [("a", 1)]
    assert to_tuples(target.quarantine().select("value", "faults")) == [
        (2, "not_null:key")
    ]


def test_strict_append_rejects_batch_with_any_invalid_row(warehouse, pairs):
    target = warehouse.store(PAIRS, pairs(("a", 1)), strict=True)
    with pytest.raises(ConstraintViolation, match="1 bad rows, such as not_null:key"):
        target.append(pairs(("b", 2), (None, 3)), strict=True)
    assert to_tuples(warehouse.read(PAIRS)) == [("a", 1)]


def test_failed_strict_append_does_not_shuffle_or_write_valid_rows(spark, warehouse):
    target = warehouse.create(replace(PAIRS, distribute_by=("key",), identity="value"))
    df = spark.range(5000).selectExpr("if(id < 3, NULL, string(id)) AS key")
    with costs(spark) as metrics, pytest.raises(
        ConstraintViolation, match="3 bad rows"
    ):
        target.append(df, strict=True)
    assert metrics["shuffled_rows"] < 100
    assert target.is_empty and warehouse.unused_folders() == []
    assert (
        to_tuples(target.quarantine().select("value", "faults"))
        == [(None, "not_null:key")] * 3
    )
    target.append(df.dropna(), strict=True)
    assert to_multiset(target.read().select("key")) == to_multiset(df.dropna())


@pytest.mark.parametrize(
    "columns",
    [["key"], ["key", "value", "1 AS more"], ["key", "string(value) AS value"]],
)
def test_mismatched_schema_is_rejected(warehouse, pairs, columns):
    with pytest.raises(SchemaMismatch):
        warehouse.store(PAIRS, pairs(("a", 1)).selectExpr(*columns))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, pairs, write):
    target = warehouse.store(PAIRS, pairs(("a", 1)))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('disk full'), 'b') AS key", "id AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(target, write)(failing_df)
    assert to_tuples(warehouse.read(PAIRS)) == [("a", 1)]


def test_task_retries_write_each_row_and_key_exactly_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(60_000, numPartitions=2).selectExpr("string(id) AS key")
    spec = replace(PAIRS, identity="value")
    stored_df = warehouse.store(
        spec, df.mapInArrow(fail_first_attempt, df.schema)
    ).read()
    counts = stored_df.selectExpr(
        "count(*)", "count(DISTINCT key)", "count(DISTINCT value)"
    )
    assert to_tuples(counts) == [(60_000,) * 3]


def test_append_with_progress_marker_is_idempotent(warehouse, pairs):
    for sequence in (0, 0, 1, 0):
        warehouse.create(PAIRS).append(
            pairs(("a", sequence)), mark=ProgressMarker("feed", sequence)
        )
    assert to_multiset(warehouse.read(PAIRS)) == to_multiset([("a", 0), ("a", 1)])


def test_second_concurrent_writer_fails_on_commit_conflict(warehouse, pairs):
    first_writer = warehouse.create(PAIRS)
    second_writer = warehouse.create(PAIRS)
    first_writer.append(pairs(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(pairs(("b", 2)))
    assert to_tuples(warehouse.read(PAIRS)) == [("a", 1)]


def test_reader_keeps_its_snapshot_when_table_is_replaced(warehouse, pairs):
    target = warehouse.store(PAIRS, pairs(("a", 1)))
    snapshot = target.read()
    target.replace(snapshot.selectExpr("key", "value + 1 AS value"))
    assert (to_tuples(snapshot), to_tuples(warehouse.read(PAIRS))) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_partition_overwrite_preserves_files_of_other_partitions(warehouse, pairs):
    spec = replace(
        PAIRS, columns={"key": "date", "value": "bigint"}, partition_by="key"
    )

    def make_date_keyed_df(*rows):
        return pairs(*rows).selectExpr("date(key) AS key", "value")

    unchanged_day, updated_day, deleted_day = (date(2021, 1, day) for day in (1, 2, 3))
    target = warehouse.store(
        spec,
        make_date_keyed_df(
            *((str(day), 1) for day in (unchanged_day, updated_day, deleted_day))
        ),
    )
    files_before = target.read_partitions([unchanged_day]).inputFiles()
    target.replace(
        make_date_keyed_df((str(updated_day), 2)), partitions=[updated_day, deleted_day]
    )
    assert to_multiset(target.read()) == to_multiset(
        [(unchanged_day, 1), (updated_day, 2)]
    )
    assert target.read_partitions([unchanged_day]).inputFiles() == files_before


def test_surrogate_keys_stay_unique_across_appends_and_compaction(spark, warehouse):
    target = warehouse.create(replace(PAIRS, identity="value"))
    df = spark.range(50, numPartitions=3).selectExpr("string(id) AS key")
    for batch_df in (df, df.limit(0), df):
        target.append(batch_df)
    rows_before = to_multiset(target.read())
    target.compact()
    assert to_multiset(target.read()) == rows_before
    assert len(warehouse.unused_folders()) == 2
    target.append(df)
    ids = {value for _, value in to_tuples(target.read())}
    assert len(ids) == 150
    assert min(ids) >= 1


def test_create_keeps_existing_table_and_drop_ignores_missing_table(warehouse, pairs):
    warehouse.drop("pairs")
    warehouse.store(PAIRS, pairs(("a", 1)))
    assert warehouse.create(replace(PAIRS, required=())).spec == PAIRS
    assert to_tuples(warehouse.sql("SELECT sum(Value) FROM PAIRS")) == [(1,)]
    warehouse.drop("pairs")
    with pytest.raises(LookupError):
        warehouse.table("pairs")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.sql("SELECT * FROM pairs")
    assert warehouse.create(PAIRS).is_empty


def test_table_tolerates_missing_old_commit_file(warehouse, pairs, tmp_path):
    for value in (1, 2):
        warehouse.store(PAIRS, pairs(("a", value)))
    (tmp_path / "warehouse/pairs/commits/00000001.json").unlink()
    assert warehouse.store(PAIRS, pairs(("a", 3))).read().count() == 3


def test_load_is_orphaned_only_once_it_can_no_longer_commit(warehouse, pairs):
    with warehouse.create(PAIRS).appending(pairs(("a", 1))):
        assert (warehouse.unused_folders(), warehouse.free_own_folders()) == ([], 0)
    with pytest.raises(FileExistsError), warehouse.create(PAIRS).appending(
        pairs(("lost", 2))
    ):
        warehouse.store(PAIRS, pairs(("b", 3)))
    assert len(warehouse.unused_folders()) == 1
    assert warehouse.free_own_folders() > 0
    assert warehouse.unused_folders() == []
    assert to_multiset(warehouse.read(PAIRS)) == to_multiset([("a", 1), ("b", 3)])


def test_orphan_files_from_previous_run_are_listed_but_not_deleted(
    warehouse, pairs, monkeypatch
):
    warehouse.store(PAIRS, pairs(("a", 1)))
    monkeypatch.setattr("playmart.sources.files._OWN_TOKENS", set())
    warehouse.drop("pairs")
    assert warehouse.free_own_folders() == 0
    (folder,) = warehouse.unused_folders()
    assert list(Path(urlparse(folder).path).glob("*.parquet"))


def test_compaction_and_delete_preserve_hidden_columns_and_periods(
    spark, warehouse, pairs
):
    spec = replace(PAIRS, period=("value", "day"), hidden={"note": "string"})
    target = warehouse.store(spec, pairs(("a", -1), ("b", 2**63 - 1), (None, 5)))
    target.append(
        pairs(("c", -2), ("d", 5), ("e", 6)).selectExpr("*", "upper(key) AS note")
    )
    target.compact()
    assert (target.read().columns, len(target.files())) == (["key", "value"], 3)
    unaffected_files = target.read_periods([date(1969, 12, 31), date.max]).inputFiles()
    target.delete(pairs(("any", 5)).select("value"))
    assert set(unaffected_files) < set(target.read().inputFiles())
    notes = target.read(with_hidden=True).select("key", "note")
    assert dict(to_tuples(notes)) == {"a": None, "b": None, "c": "C", "e": "E"}
    assert target.quarantine().isEmpty()


def test_versioned_table_upserts_deletes_and_auto_compacts(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_VERSION_LOADS", 3)
    target = warehouse.create(replace(PAIRS, versioned=True))
    target.upsert(pairs(("same", 1), ("changed", 5), ("gone", 1)))
    target.upsert(pairs(("same", 1), ("changed", 2)), instead_of=target.read())
    assert to_multiset(target.read(with_load_no=True)) == to_multiset(
        [("same", 1, 1), ("changed", 2, 2)]
    )
    target.upsert(pairs(("gone", None)))
    assert to_multiset(target.read()) == to_multiset(
        [("same", 1), ("changed", 2), ("gone", None)]
    )
    assert len(target.folders) == 1


def test_ordered_table_writes_sorted_non_overlapping_files(spark, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(2000).selectExpr("md5(string(id)) AS key", "id AS value")
    rows_by_file = sorted(
        read_rows_by_file(warehouse.store(replace(PAIRS, order_by=("key",)), df))
    )
    assert len(rows_by_file) > 1
    assert all(rows == sorted(rows) for rows in rows_by_file)
    assert all(prev[-1] < curr[0] for prev, curr in pairwise(rows_by_file))


def test_distributed_table_co_locates_keys_but_splits_hot_key(
    spark, warehouse, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key", "xxhash64(id) AS value"
    )
    spec = replace(PAIRS, distribute_by=("key",), order_by=("value",))
    rows_by_file = read_rows_by_file(warehouse.store(spec, df))
    keys_by_file = [{key for key, _ in rows} for rows in rows_by_file]
    unskewed_key_sets = [keys for keys in keys_by_file if "hot" not in keys]
    assert max(map(len, rows_by_file)) < 20_000
    assert (
        len(set().union(*unskewed_key_sets)) == sum(map(len, unskewed_key_sets)) > 500
    )
    assert all(
        prev[1] <= curr[1] for rows in rows_by_file for prev, curr in pairwise(rows)
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "most_shuffled"), [("10m", 100), ("-1", 10_100)]
)
def test_delete_by_distribution_key_preserves_layout_without_repartitioning(
    spark, warehouse, pairs, configure, broadcast_limit, most_shuffled
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        }
    )
    df = spark.range(5000).selectExpr(
        "string(id % 100) AS key", "xxhash64(id) AS value"
    )
    target = warehouse.store(
        replace(PAIRS, distribute_by=("key",), order_by=("value",)), df
    )
    keys_to_delete = spill(pairs(("7", 1), ("7", 2), (None, 3)).select("key"))
    with costs(spark) as metrics:
        target.delete(keys_to_delete)
    assert metrics["shuffled_rows"] < most_shuffled
    assert to_multiset(target.read()) == to_multiset(df.where("key <> '7'"))
    rows_by_file = read_rows_by_file(target)
    assert sum(len({key for key, _ in rows}) for rows in rows_by_file) == 99
    assert all(
        prev[1] <= curr[1] for rows in rows_by_file for prev, curr in pairwise(rows)
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2**20, True), (10, False)])
def test_replicated_table_is_broadcast_only_within_size_limit(
    warehouse, pairs, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(table_module, "REPLICATE_LIMIT_BYTES", limit)
    target = warehouse.store(replace(PAIRS, replicated=True), pairs(("a", 1)))
    joined_df = pairs(("a", 2)).join(target.read_for_join(), "key")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
