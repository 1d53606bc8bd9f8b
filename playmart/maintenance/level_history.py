"""Type 2 slowly changing dimension of users' free and paid periods, with late event handling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playmart.functions.clock import DAY_MS, clamp_to_calendar_date, time_bucket
from playmart.functions.events import is_logged_in
from playmart.maintenance.deliveries import find_new_events
from playmart.operators.groups import Groups
from playmart.operators.sequences import find_runs
from playmart.session import delete_spill_files, materialize, spill
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse
from playmart.tables import TableSpec

# A late-arriving event can split a period, which then resumes at the user's next event. That
# timestamp cannot be derived from the periods alone, so the raw observations are stored as well.
LEVEL_OBSERVATIONS = TableSpec(
    "level_sightings",
    {"user_id": "string", "ts": "bigint", "level": "string"},
    period=("ts", "month"),
)
LEVEL_HISTORY = TableSpec(
    "level_history",
    {
        "user_id": "string",
        "version": "int",
        "level": "string",
        "valid_from_ts": "bigint",
        "valid_to_ts": "bigint",
        "is_current": "boolean",
    },
    key=("user_id", "version"),
    distribute_by=("user_id",),
    order_by=("user_id", "version"),
    versioned=True,
)


def build_level_periods(observations: DataFrame) -> DataFrame:
    """Build one row per user and run of the same level. Timestamp ties use the greatest level."""
    user_groups = Groups.of(
        materialize(_find_candidate_changes(observations)), ["user_id"]
    )
    return (
        find_runs(user_groups, "ts", "level")
        .rows()
        .selectExpr(
            "user_id",
            "int(run_no) AS version",
            "level",
            "ts AS valid_from_ts",
            "next.ts AS valid_to_ts",
            "next IS NULL AS is_current",
        )
    )


def _find_candidate_changes(observations: DataFrame) -> DataFrame:
    """Reduce each single-level user-day to its first observation, since levels rarely change."""
    with_day = observations.withColumn("day", time_bucket(DAY_MS))
    daily_levels = spill(
        with_day.groupBy("user_id", "day", "level")
        .agg(expr("min(ts) AS ts"))
        .groupBy("user_id", "day")
        .agg(expr("min(ts) AS ts"), expr("if(count(*) = 1, max(level), NULL) AS level"))
    )
    mixed_day_observations = (
        with_day.join(
            daily_levels.where("level IS NULL"), ["user_id", "day"], "left_semi"
        )
        .groupBy("user_id", "ts")
        .agg(expr("max(level) AS level"))
    )
    return mixed_day_observations.unionByName(
        daily_levels.where("level IS NOT NULL").drop("day")
    )


def merge_level_history(warehouse: Warehouse, events: DataFrame) -> Table:
    """Merge events into the stored history, regardless of how late they arrive.

    Only users in the delivery are recomputed, each from their earliest delivered event onwards.
    Before that point, the start of each stored period is used in place of its observations.
    Unchanged periods are not rewritten.
    """
    observations = warehouse.create(LEVEL_OBSERVATIONS)
    history = warehouse.create(LEVEL_HISTORY)
    incoming = (
        events.where(is_logged_in())
        .where("level IS NOT NULL")
        .selectExpr("userid AS user_id", "ts", "level")
    )
    affected_users = spill(incoming.groupBy("user_id").agg(expr("min(ts) AS since")))
    (first_day,) = affected_users.select(
        F.min(clamp_to_calendar_date(time_bucket(DAY_MS, "since")))
    ).first()
    if first_day is not None:
        observations.append(
            incoming
            if observations.is_empty
            else find_new_events(observations, incoming)
        )
        existing = history.read(
            narrow=lambda df: df.join(affected_users, "user_id", "left_semi")
        )
        period_starts = existing.selectExpr("user_id", "valid_from_ts AS ts", "level")
        earlier = period_starts.join(affected_users, "user_id").where("ts < since")
        recent = (
            observations.read_between(first_day)
            .join(affected_users, "user_id")
            .where("ts >= since")
        )
        history.upsert(
            build_level_periods(earlier.unionByName(recent).drop("since")),
            instead_of=existing,
        )
    delete_spill_files(affected_users)
    return history
