"""Helpers for writing synthetic JSON source files to nested directories."""

import json
from pathlib import Path

from playmart.config import Settings
from tests.support.rows import LOG_KEYS, JSON_PATHS, make_event, make_song_record


def make_log_line(**overrides) -> str:
    return json.dumps(
        dict(zip(LOG_KEYS, make_event(**overrides).values())), default=float
    )


def make_song_json(**overrides) -> str:
    return json.dumps(make_song_record(**overrides), default=float, indent=1)


def write_files(base_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text, encoding="utf-8")


def write_sources(
    base_dir: Path, logs: dict[str, list[str]], songs: dict[str, str]
) -> Settings:
    """Write the log, song and JSONPaths files; return settings with a sibling warehouse path."""
    write_files(
        base_dir / "logs",
        {name: "\n".join(lines) + "\n" for name, lines in logs.items()},
    )
    write_files(base_dir / "songs", songs)
    write_files(base_dir, {"paths.json": json.dumps({"jsonpaths": JSON_PATHS})})
    return Settings(
        *(str(base_dir / name) for name in ("warehouse", "logs", "songs", "paths.json"))
    )
