"""Configuration of source and warehouse locations."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.playmart."


@dataclass(frozen=True)
class Settings:
    """Source and warehouse paths on any file system that Spark can access.

    Attributes:
        warehouse: Root directory of the warehouse tables.
        log_data: Directory of JSON activity logs, or a ``.parquet`` table of their lines.
        song_data: Directory of JSON song files, or a ``.parquet`` table of their contents.
        log_paths: JSON file or ``.parquet`` table with one JSON path per event column.
    """

    warehouse: str
    log_data: str | None = None
    song_data: str | None = None
    log_paths: str | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        config_path: str | None = None,
        **overrides: str | None,
    ) -> "Settings":
        """Combine ``spark.playmart.*`` settings, a TOML file and arguments; later ones win."""
        field_names = [field.name for field in fields(cls)]
        values = {
            name: spark.conf.get(CONF_PREFIX + name, None) for name in field_names
        }
        if config_path:
            values.update(tomllib.loads(Path(config_path).read_text(encoding="utf-8")))
        values.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        if unknown := sorted(values.keys() - set(field_names)):
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        settings = cls(**values)
        settings.require("warehouse")
        return settings

    def require(self, *names: str) -> None:
        """Raise ``ValueError`` if a required setting is missing, so a job fails before writing."""
        if missing := [name for name in names if not getattr(self, name)]:
            raise ValueError(f"missing settings: {', '.join(missing)}")
