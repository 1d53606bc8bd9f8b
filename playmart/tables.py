"""Definitions of the two staging tables and the five star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

TEXT_LIMIT_BYTES = 200
WHOLE_SECONDS_TYPE = "decimal(18,0)"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        columns: Spark SQL type of each column, in table order.
        required: Non-nullable columns. Every write quarantines rows with nulls in them.
        key: Primary key columns. Violations are reported, but the key is not enforced.
        text_limit: Maximum string length in UTF-8 bytes, validated at ingestion.
        identity: Column that is automatically populated with unique IDs.
        distribute_by: Distribution key. Rows with equal values are colocated in the same files.
        order_by: Sort order within files, and across files if no other distribution applies.
        partition_by: Date or label partition column. Each partition is a directory that can be
            pruned or overwritten independently.
        period: A timestamp or epoch milliseconds column and a granularity, 'day' or 'month'. The
            table is also partitioned by that UTC period.
        replicated: Whether joins may broadcast the table while it is small.
        hidden: Extra columns that writers may populate for downstream jobs. Readers must request
            them explicitly.
        versioned: Whether changes are appended as new row versions. Reads return the latest
            version of each key.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    text_limit: int = TEXT_LIMIT_BYTES
    identity: str | None = None
    distribute_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    partition_by: str | None = None
    period: tuple[str, str] | None = None
    replicated: bool = False
    hidden: dict[str, str] = field(default_factory=dict)
    versioned: bool = False

    @classmethod
    def from_json(cls, fields: dict) -> "TableSpec":
        """Rebuild a spec from ``dataclasses.asdict`` output after a JSON round trip."""
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in fields.items()}
        )

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]


STAGING_EVENTS = TableSpec(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "int",
        "lastname": "string",
        "length": WHOLE_SECONDS_TYPE,
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "bigint",
        "sessionid": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "useragent": "string",
        "userid": "string",
    },
    required=("ts",),
    period=("ts", "day"),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "string",
        "artist_longitude": "string",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": WHOLE_SECONDS_TYPE,
        "year": "int",
    },
)

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "string",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    required=("songplay_id", "start_time", "user_id"),
    key=("songplay_id",),
    identity="songplay_id",
    distribute_by=("user_id",),
    order_by=("start_time",),
    partition_by="match_state",
    period=("start_time", "month"),
    # ``match_state`` is matched, open or repaired. Unmatched plays retain the track reported by the
    # client. ``delivery`` identifies the delivery that inserted or repaired the row, if any.
    hidden={
        "match_state": "string",
        "song": "string",
        "artist": "string",
        "length": WHOLE_SECONDS_TYPE,
        "delivery": "string",
    },
)

USERS = TableSpec(
    "users",
    {
        "user_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    required=("user_id",),
    key=("user_id",),
    order_by=("user_id",),
    replicated=True,
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": WHOLE_SECONDS_TYPE,
    },
    required=("song_id",),
    key=("song_id",),
    distribute_by=("artist_id",),
    order_by=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "string",
        "longitude": "string",
    },
    required=("artist_id",),
    key=("artist_id",),
    order_by=("artist_id",),
    replicated=True,
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key=("start_time",),
    order_by=("start_time",),
    period=("start_time", "month"),
    replicated=True,
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES
