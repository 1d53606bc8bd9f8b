"""Test the JSON loads and their reports against a pure Python reference implementation."""

from collections import Counter

import pytest

from playmart.jobs import queries as jobs
from playmart.plans.sql import ALL_ANSWERS_SQL, RECONCILE_COUNTS_SQL
from playmart.quality.queries import json_key_drift
from playmart.sources import json_records
from playmart.sources.raw import BODIES_DDL
from playmart.streaming.queries import stream_load_event_logs
from playmart.tables import STAGING_EVENTS, STAGING_SONGS, TableSpec
from tests.support import plain_json
from tests.support.compare import assert_same_table, to_multiset, run_sql, to_tuples
from tests.support.rows import LOG_KEYS, JSON_PATHS, read_rows, table, write_data_dir


@pytest.fixture
def lines(data_dir):
    return read_rows(data_dir, "log_lines")


@pytest.fixture
def logs(lines):
    return plain_json.load_logs(lines)


@pytest.fixture
def songs(data_dir):
    return plain_json.load_songs(read_rows(data_dir, "song_files"))


@pytest.fixture
def staged_dir(tmp_path, logs, songs):
    """A data directory whose staging tables hold the rows accepted by the reference loader."""
    return write_data_dir(tmp_path, staging_events=logs.rows, staging_songs=songs.rows)


def test_logs_load_by_json_path(spark, data_dir, logs):
    assert to_multiset(jobs.load_event_logs(spark, data_dir)) == to_multiset(logs.rows)


def test_songs_load_by_key_name(spark, data_dir, songs):
    assert to_multiset(jobs.load_song_files(spark, data_dir)) == to_multiset(songs.rows)


def test_reject_report_includes_location_reason_and_first_invalid_column(
    spark, data_dir, logs, songs
):
    expected = [("log_lines", *reject) for reject in logs.rejects]
    expected += [("song_files", *reject) for reject in songs.rejects]
    assert to_multiset(jobs.load_reject_report(spark, data_dir)) == to_multiset(
        expected
    )


def test_bad_line_fails_only_its_own_folder(spark, data_dir, lines, logs):
    def count_by_folder(paths):
        return Counter(path.rpartition("/")[0] for path in paths)

    rejected = count_by_folder(
        path for path, _ in {reject[:2] for reject in logs.rejects}
    )
    loaded = count_by_folder(logs.files)
    expected = [
        (
            name,
            count,
            rejected[name],
            *(("failed", 0) if rejected[name] else ("ok", loaded[name])),
        )
        for name, count in count_by_folder(line["file_path"] for line in lines).items()
    ]
    assert to_multiset(jobs.load_logs_all_or_nothing(spark, data_dir)) == to_multiset(
        expected
    )


def test_streaming_load_accounts_for_every_line(spark, data_dir, lines, logs):
    rejected = Counter(
        (reject.file_path, reject.object_no > 0) for reject in logs.rejects
    )
    loaded = Counter(logs.files)
    expected = [
        (path, count, rejected[path, False], rejected[path, True], loaded[path])
        for path, count in Counter(line["file_path"] for line in lines).items()
    ]
    assert to_multiset(stream_load_event_logs(spark, data_dir)) == to_multiset(expected)


def test_key_drift_counts_present_null_and_missing_keys(spark, data_dir):
    expected = []
    for source, keys in {
        "log_lines": LOG_KEYS,
        "song_files": STAGING_SONGS.columns,
    }.items():
        bodies = [
            plain_json.parse_objects(row["body"]) for row in read_rows(data_dir, source)
        ]
        records = [record for body in bodies for record in body or []]
        for key in set(keys).union(*records):
            values = [record[key] for record in records if key in record]
            counts = len(values), values.count(None), len(records) - len(values)
            expected.append((source, key, key in keys, *counts))
    assert to_multiset(json_key_drift(spark, data_dir)) == to_multiset(expected)


def test_full_load_counts_loaded_and_rejected_rows(
    spark, data_dir, staged_dir, logs, songs
):
    staging_rejects = {
        "staging_events": len(logs.rejects),
        "staging_songs": len(songs.rejects),
    }
    counts = to_tuples(run_sql(RECONCILE_COUNTS_SQL, staged_dir))
    expected = [
        (n, name, loaded, staging_rejects.get(name, rejected))
        for n, name, _, _, rejected, loaded in counts
    ]
    assert to_multiset(jobs.run_etl(spark, data_dir)) == to_multiset(expected)


def test_strict_load_fails_only_tables_with_bad_rows(
    spark, data_dir, tmp_path, logs, songs
):
    load_results = {"staging_events": logs, "staging_songs": songs}
    staging_rows = {
        name: read_rows(data_dir, name) + ([] if result.rejects else result.rows)
        for name, result in load_results.items()
    }
    expected = []
    for row in run_sql(
        RECONCILE_COUNTS_SQL, write_data_dir(tmp_path, **staging_rows)
    ).to_pylist():
        name, loaded = row["table_name"], (
            0 if row["rejected_rows"] else row["row_count"]
        )
        rejected = (
            len(load_results[name].rejects)
            if name in load_results
            else row["rejected_rows"]
        )
        expected.append(
            (row["ordinal"], name, "failed" if rejected else "ok", rejected, loaded)
        )
    assert to_multiset(jobs.run_etl_strict(spark, data_dir)) == to_multiset(expected)


def test_analysis_matches_reference_sql_on_accepted_rows(spark, data_dir, staged_dir):
    assert_same_table(
        jobs.files_to_answers(spark, data_dir), run_sql(ALL_ANSWERS_SQL, staged_dir)
    )


@pytest.mark.parametrize(
    "path_list",
    [
        JSON_PATHS[1:],
        [*JSON_PATHS, "$.more"],
        ["artist", *JSON_PATHS[1:]],
        ["$.a[*]", *JSON_PATHS[1:]],
    ],
    ids=["too few", "too many", "no root", "wildcard"],
)
def test_path_list_requires_one_single_valued_path_per_column(path_list):
    with pytest.raises(ValueError, match="JSON path"):
        json_records.paths_by_position(STAGING_EVENTS, path_list)


def test_json_paths_extract_nested_values_with_shared_parent_key(spark):
    spec = TableSpec("nested", {"name": "string", "second": "int", "dotted": "string"})
    paths = json_records.paths_by_position(
        spec, ["$.user.name", "$['user'].ids[1]", "$['a.b']"]
    )
    body = (
        '{"user": {"name": "Kim", "ids": [4, 5]}, "a.b": "flat", "a": {"b": "deep"}} {}'
    )
    lines = table(spark, BODIES_DDL, [("a.json", 1, body)])
    validated_df = json_records.parse_and_validate_bodies(lines, spec, paths)
    assert to_tuples(validated_df.select(*spec.columns, "faults")) == [
        ("Kim", 5, "flat", None),
        (None, None, None, None),
    ]


def test_json_paths_extract_values_with_deeply_nested_sibling(spark):
    spec = TableSpec("nested", {"name": "string", "second": "int", "absent": "string"})
    path_list = ["$.user['name']", "$.user.ids[1]", "$.user[0].name"]
    bodies = (
        f'{{"user": {{"extra": {"[" * depth}{"]" * depth}, "name": "Kim", "ids": [4, 5]}}}}'
        for depth in (1, 100, 2000)
    )
    lines = table(
        spark, BODIES_DDL, [("a.json", n, body) for n, body in enumerate(bodies, 1)]
    )
    paths = json_records.paths_by_position(spec, path_list)
    validated_df = json_records.parse_and_validate_bodies(lines, spec, paths)
    assert (
        to_tuples(validated_df.select(*spec.columns, "faults"))
        == [("Kim", 5, None, None)] * 3
    )
