"""The command line: ``python -m playmart COMMAND``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import queries as analytics_queries
from playmart.config import Settings
from playmart.jobs import analysis, etl, marts, reset, resume, staging
from playmart.jobs import queries as job_queries
from playmart.jobs.counts import build_row_count_report
from playmart.learning import propensity
from playmart.learning import queries as learning_queries
from playmart.maintenance import (
    cycle,
    dimensions,
    erasure,
    facts,
    level_history,
    storage,
)
from playmart.maintenance import queries as maintenance_queries
from playmart.maintenance.incremental import apply_delivery
from playmart.plans import queries as plan_queries
from playmart.plans.questions import QUESTIONS, TOP_K
from playmart.quality import queries as quality_queries
from playmart.quality import sources
from playmart.quality.audit import audit_star
from playmart.session import build_session
from playmart.sources import inputs
from playmart.sources.warehouse import Warehouse
from playmart.streaming import loads, runner, summaries
from playmart.streaming import queries as streaming_queries
from playmart.tables import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS

MAX_DISPLAY_ROWS = 100

_QUERY_MODULES = (
    plan_queries,
    job_queries,
    maintenance_queries,
    quality_queries,
    analytics_queries,
    streaming_queries,
    learning_queries,
)

# The jobs behind the merge and stream commands, by the table that they keep.
_MERGES = {
    dimensions.CURRENT_USERS.name: (dimensions.upsert_users, inputs.new_events),
    dimensions.CURRENT_SONGS.name: (dimensions.upsert_songs, inputs.new_records),
    level_history.LEVEL_HISTORY.name: (
        level_history.merge_level_history,
        inputs.new_events,
    ),
}
_MATCHING_STREAMS = {
    SONGPLAYS.name: loads.append_songplays,
    summaries.DAILY_CHART.name: summaries.daily_chart,
}
_OUTCOMES = {"churn": propensity.CHURN, "upgrade": propensity.UPGRADE}
_STREAMS = {
    **_MATCHING_STREAMS,
    loads.DISTINCT_EVENTS.name: loads.dedup_events,
    summaries.HOURLY_USAGE.name: summaries.hourly_usage,
    summaries.USER_ACTIVITY.name: summaries.user_activity,
    summaries.LISTENING_SESSIONS.name: summaries.listening_sessions,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of a session and a data folder that the ``query`` command can run."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """One method per command. Its docstring is the help text, and it returns the exit status."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self._spark = spark
        self._args = args

    def reset(self) -> int:
        """Drop and recreate the seven tables."""
        return self._emit(reset.reset_warehouse(self._spark, self._settings()))

    def etl(self) -> int:
        """Stage both JSON sources, fill the star and count all tables."""
        return self._emit_load(
            etl.run_etl(self._spark, self._settings(), self._args.strict)
        )

    def analyse(self) -> int:
        """Answer the four standard questions from the stored star."""
        options = self._args.top, self._args.through_time
        answers = analysis.run_analysis(self._spark, self._settings(), *options)
        return self._emit(answers) if self._args.output else _print_answers(answers)

    def all(self) -> int:
        """Reset, load and analyse."""
        load, answers = analysis.files_to_answers(
            self._spark, self._settings(), self._args.strict, self._args.top
        )
        return max(self._emit_load(load), _print_answers(answers))

    def build(self) -> int:
        """Fill the star from staging; run again with the same id to resume after a stop."""
        warehouse = self._warehouse()
        staged = etl.read_staging_tables(warehouse)
        return self._emit(resume.finish_build(warehouse, self._args.run_id, *staged))

    def deliver(self) -> int:
        """Add a folder's new_events and new_songs to all seven tables, each row once."""
        delivery = inputs.read_delivery(self._spark, self._args.data_dir)
        return self._emit(apply_delivery(self._warehouse(), self._args.name, *delivery))

    def backfill(self) -> int:
        """Give stored plays without a song the ids of a folder's new_songs."""
        records = cycle.filter_valid_records(
            inputs.new_records(self._spark, self._args.data_dir)
        )
        return self._emit(facts.backfill_song_ids(self._warehouse(), records))

    def cycle(self) -> int:
        """Deliver, backfill, audit and analyse."""
        delivery = inputs.read_delivery(self._spark, self._args.data_dir)
        settings, name = self._settings(), self._args.name
        reports = cycle.run_delivery_cycle(self._spark, settings, name, *delivery)
        self._emit(reports.growth)
        reports.audit.show(truncate=False)
        return _print_answers(reports.answers)

    def extract(self) -> int:
        """List the stored plays from one UTC date or time up to but excluding another."""
        period = map(datetime.fromisoformat, (self._args.start, self._args.end))
        return self._emit(marts.read_songplays_for_period(self._warehouse(), *period))

    def predict(self) -> int:
        """Score the users as of a date, and add the model's quality to model_quality."""
        warehouse = self._warehouse()
        cutoff = date.fromisoformat(self._args.cutoff)
        events = warehouse.read(STAGING_EVENTS)
        outcome = _OUTCOMES[self._args.outcome]
        return self._emit(propensity.predict(warehouse, events, outcome, cutoff))

    def merge(self) -> int:
        """Merge a folder's new_events or new_songs into a table that has one row per key."""
        merge, read = _MERGES[self._args.table]
        return self._emit(
            merge(self._warehouse(), read(self._spark, self._args.data_dir)).read()
        )

    def load_folders(self) -> int:
        """Stage each folder of logs only if all its lines are good."""
        return self._emit_load(staging.load_log_folders(self._spark, self._settings()))

    def stream_logs(self) -> int:
        """Stage the log files that have not been staged by this command yet."""
        loads.load_event_logs(
            self._spark, self._settings(), self._args.every
        ).awaitTermination()
        return self._emit(loads.read_loaded_log_files(self._warehouse()))

    def stream(self) -> int:
        """Keep a table current from the Parquet files of events that arrive in a folder."""
        warehouse = self._warehouse()
        table = self._args.table
        feeds = [
            runner.read_parquet(self._spark, self._args.events, STAGING_EVENTS.ddl)
        ]
        if table in _MATCHING_STREAMS:
            feeds.append(warehouse.read(STAGING_SONGS))
        _STREAMS[table](warehouse, *feeds, every=self._args.every).awaitTermination()
        return self._emit(warehouse.table(table).read())

    def pack(self) -> int:
        """Pack the many small files of the JSON sources into the tables of a data folder."""
        inputs.pack_sources(self._spark, self._settings(), self._args.data_dir)
        return 0

    def inventory(self) -> int:
        """Count the files and bytes under every folder of the two JSON sources."""
        return self._emit(sources.folder_inventory(self._spark, self._settings()))

    def drift(self) -> int:
        """List the JSON keys that the loads ignore or miss."""
        return self._emit(sources.key_drift_report(self._spark, self._settings()))

    def rejects(self) -> int:
        """List the JSON records that a load would refuse, without loading any."""
        return self._emit(staging.report_rejects(self._spark, self._settings()).read())

    def counts(self) -> int:
        """Count the seven tables."""
        return self._emit(build_row_count_report(self._warehouse()))

    def audit(self) -> int:
        """Check the keys and references of the stored star."""
        return self._emit(audit_star(self._warehouse()))

    def sql(self) -> int:
        """Run Spark SQL on the stored tables."""
        return self._emit(self._warehouse().sql(self._args.statement))

    def compact(self) -> int:
        """Rewrite the loads of some tables, or of all seven, as one each."""
        return self._emit(storage.compact_tables(self._warehouse(), self._args.tables))

    def reclaim(self) -> int:
        """List the folders that no table uses and no running load needs, for you to delete."""
        return self._emit(storage.reclaim_storage(self._warehouse()))

    def erase(self) -> int:
        """Remove the users in a text file from all tables; exit with 1 while old files remain."""
        report = erasure.erase_users(
            self._warehouse(), self._spark.read.text(self._args.user_ids)
        )
        self._emit(report)
        return 0 if report.where("size(left_to_delete) > 0").isEmpty() else 1

    def query(self) -> int:
        """Run a named report, check, model or job on a warehouse or on Parquet inputs."""
        return self._emit(
            discover_queries()[self._args.query](self._spark, self._args.data_dir)
        )

    def _settings(self) -> Settings:
        given = {
            field.name: getattr(self._args, field.name) for field in fields(Settings)
        }
        return Settings.load(self._spark, self._args.config, **given)

    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._settings().warehouse)

    def _emit(self, result: DataFrame) -> int:
        if self._args.output:
            result.write.parquet(self._args.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
        return 0

    def _emit_load(self, report: DataFrame) -> int:
        """A load goes on after a failure, so its report decides the exit status."""
        self._emit(report)
        return 0 if report.where("status = 'failed'").isEmpty() else 1


def _print_answers(answers: DataFrame) -> int:
    rows = answers.collect()
    for number, question in enumerate(QUESTIONS, start=1):
        print(f"\n{question.wording}")
        for row in rows:
            if row.question == number:
                print(f"{row.rank:>4}. {row.label}: {row.total}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--config", help="TOML file with the locations below")
    for field in fields(Settings):
        common.add_argument(f"--{field.name.replace('_', '-')}", metavar="LOCATION")
    common.add_argument(
        "--output", help="new folder that takes the whole result as Parquet"
    )

    parser = argparse.ArgumentParser(prog="playmart")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, **positional: Collection[str] | None
    ) -> argparse.ArgumentParser:
        """Add a command with its positional arguments, each with its choices if it has any."""
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, parents=[common], help=run.__doc__)
        command.set_defaults(run=run)
        for argument, choices in positional.items():
            listed = "one of: %(choices)s" if choices else None
            command.add_argument(
                argument, choices=choices, metavar=argument, help=listed
            )
        return command

    add(Commands.reset)
    load = add(Commands.etl)
    analyse = add(Commands.analyse)
    both = add(Commands.all)
    for command in (load, both):
        command.add_argument(
            "--strict", action="store_true", help="one bad row fails its table"
        )
    for command in (analyse, both):
        command.add_argument(
            "--top", type=int, default=TOP_K, help="rows in each answer"
        )
    analyse.add_argument(
        "--through-time", action="store_true", help="look hours up in time"
    )
    add(Commands.build, run_id=None)
    add(Commands.deliver, name=None, data_dir=None)
    add(Commands.backfill, data_dir=None)
    add(Commands.cycle, name=None, data_dir=None)
    add(Commands.extract, start=None, end=None)
    add(Commands.predict, outcome=_OUTCOMES, cutoff=None)
    add(Commands.merge, table=_MERGES, data_dir=None)
    add(Commands.load_folders)
    for command in (
        add(Commands.stream_logs),
        add(Commands.stream, table=_STREAMS, events=None),
    ):
        command.add_argument("--every", help="keep running, such as '1 minute'")
    add(Commands.pack, data_dir=None)
    add(Commands.inventory)
    add(Commands.drift)
    add(Commands.rejects)
    add(Commands.counts)
    add(Commands.audit)
    add(Commands.sql, statement=None)
    add(Commands.compact).add_argument(
        "tables", nargs="*", default=storage.WAREHOUSE_TABLE_NAMES
    )
    add(Commands.reclaim)
    add(Commands.erase, user_ids=None)
    add(Commands.query, query=discover_queries(), data_dir=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    return args.run(Commands(build_session(), args))
