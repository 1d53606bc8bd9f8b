"""Factories for synthetic events and song records, as DataFrames and Parquet files."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playmart.sources.inputs import NEW_SONGS
from playmart.tables import STAGING_EVENTS, STAGING_SONGS, to_ddl

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()
JSON_PATHS = [f"$['{key}']" if i % 2 else f"$.{key}" for i, key in enumerate(LOG_KEYS)]

INPUT_COLUMNS = {
    "staging_events": STAGING_EVENTS.columns,
    "staging_songs": STAGING_SONGS.columns,
    "new_events": STAGING_EVENTS.columns,
    "new_songs": NEW_SONGS.columns,
    "log_lines": {"file_path": "string", "line_no": "bigint", "body": "string"},
    "song_files": {"file_path": "string", "body": "string"},
    "log_paths": {"ordinal": "bigint", "json_path": "string"},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,0)": pa.decimal128(18, 0),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO-formatted UTC timestamp to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_event(**overrides) -> dict:
    """Build a play event that matches ``make_song_record()``, with optional field overrides."""
    return {
        **dict.fromkeys(STAGING_EVENTS.columns),
        "artist": "Ana",
        "song": "Tide",
        "length": Decimal(200),
        "page": "NextSong",
        "level": "free",
        "sessionid": 1,
        "ts": to_epoch_ms("2021-01-04 12:00"),
        "userid": "1",
        **overrides,
    }


def make_song_record(**overrides) -> dict:
    """Build a song record with optional field overrides."""
    return {
        **dict.fromkeys(STAGING_SONGS.columns),
        "artist_id": "A1",
        "artist_name": "Ana",
        "song_id": "S1",
        "title": "Tide",
        "duration": Decimal(200),
        **overrides,
    }


def make_arrow_table(rows, columns) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, rows, columns):
    return spark.createDataFrame(make_arrow_table(rows, columns), to_ddl(columns))


def table(spark, ddl: str, rows):
    """Create a DataFrame from tuples and a DDL schema of the form 'name type, name type'."""
    columns = dict(column.split() for column in ddl.split(", "))
    return make_df(spark, [dict(zip(columns, row)) for row in rows], columns)


def make_events_df(spark, rows):
    return make_df(spark, rows, STAGING_EVENTS.columns)


def make_song_records_df(spark, rows):
    return make_df(spark, rows, STAGING_SONGS.columns)


def write_data_dir(folder: Path, **tables) -> str:
    """Write the input tables as Parquet. Omitted tables are empty, except for ``log_paths``."""
    log_paths = [
        {"ordinal": i, "json_path": path} for i, path in enumerate(JSON_PATHS, start=1)
    ]
    tables.setdefault("log_paths", log_paths[::-1])
    folder.mkdir(exist_ok=True)
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
