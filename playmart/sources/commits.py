"""Commit log that tracks the data folders belonging to a table.

Plain Parquet writes are not atomic: files become visible one at a time, and an overwrite deletes
the old data before it succeeds. Each load is therefore written to its own folder and becomes
visible only once a JSON manifest listing the table's current folders is published::

    users/commits/00000002.json
    users/data/load_no=1/write=2-5f0c.../rejected=false/part-*.parquet
    users/data/load_no=1/write=2-5f0c.../rejected=true/part-*.parquet

A job that fails before committing leaves the table unchanged, and readers never see a partial load.
Each write is named after its target version and cannot commit once that version already exists.
"""

import json
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import NamedTuple

from playmart.sources.files import Folder
from playmart.tables import TableSpec


class ProgressMarker(NamedTuple):
    """A writer's progress, committed together with the data so that retries can be detected."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state.

    Attributes:
        created_in: Version that created the table. Distinguishes a recreated table from the old one.
        accepted: Folders containing the table's rows.
        rejected: Folders containing quarantined rows.
        loads: Number of the latest load.
        highest_id: Maximum identity value before the latest load.
        marks: Last committed sequence number for each writer.
    """

    spec: TableSpec
    created_in: int
    accepted: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)
    loads: int = 0
    highest_id: int = 0
    marks: dict[str, int] = field(default_factory=dict)


class CommitLog:
    """A table's versioned commits, as of the time the log was opened."""

    def __init__(self, root: Folder, table: str):
        self._root = root
        self._folder = f"{table}/commits"
        names = root.glob(f"{self._folder}/[0-9]*.json")
        self.version = max((int(PurePosixPath(name).stem) for name in names), default=0)

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table was never created or has been dropped."""
        if not self.version:
            return None
        payload = json.loads(self._root.read_text(self._file(self.version)))
        if payload is None:
            return None
        return Commit(spec=TableSpec.from_json(payload.pop("spec")), **payload)

    def publish(self, commit: Commit | None) -> None:
        """Commit the next version; None drops the table. Fails if another job committed first."""
        payload = None if commit is None else asdict(commit)
        self._root.publish_text(self._file(self.version + 1), json.dumps(payload))
        self.version += 1

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"
