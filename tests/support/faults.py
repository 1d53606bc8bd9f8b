"""Fault injection helpers that fail a job immediately before or after a commit."""

from unittest.mock import patch

from playmart.sources.commits import CommitLog


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stopping_before_commit(table: str):
    """Return a context that fails the job after writing the table's files, before committing."""
    return _inject_publish_failure(table, publishes=False)


def stopping_after_commit(table: str):
    """Return a context in which a commit succeeds but the job fails before it is acknowledged."""
    return _inject_publish_failure(table, publishes=True)


def _inject_publish_failure(table: str, publishes: bool):
    original_publish = CommitLog.publish

    def failing_publish(log, commit):
        should_fail = (
            commit is not None and commit.spec.name == table and commit.loads > 0
        )
        if publishes or not should_fail:
            original_publish(log, commit)
        if should_fail:
            raise Stopped(table)

    return patch.object(CommitLog, "publish", failing_publish)
