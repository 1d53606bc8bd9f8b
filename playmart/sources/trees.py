"""List and read all files in a source folder, including hidden files that Spark's readers skip.

Spark treats names starting with ``_`` or ``.`` as hidden, but suppliers don't follow that rule:
a song whose title starts with an underscore may be stored in ``songs/_/``. Hidden folders are read
by explicit path. That doesn't work for hidden files, which are read from copies with escaped names.
"""

import re
from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, substr, when

from playmart.session import new_scratch_location
from playmart.sources.files import Folder, as_pattern

# Marker, checksum and in-progress files that common tools write alongside the data.
_MARKER = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_.*|\.DS_Store|\._.*"
    r"|\.spark-staging-.*|[._].*\.(crc|tmp|part|swp|inprogress.*)|.*\._COPYING_"
)
_HIDDEN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_ESCAPE_PREFIX = "x"


class SourceTree:
    """A snapshot of the files under a folder or glob pattern, listed recursively.

    Attributes:
        root: The source's parent folder, or the folder before the first wildcard in its pattern.
        sizes: The size in bytes of each non-marker file, keyed by its path relative to ``root``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        source = Folder(spark, location)
        self.root = Folder(
            spark, re.split(r"[*?\[{]", source.location)[0].rpartition("/")[0] + "/"
        )
        prefix_len = len(self.root.location.rstrip("/")) + 1
        self._pattern = source.location[prefix_len:]
        # Number of leading path segments that the location matches explicitly, even if hidden.
        self._named = len(PurePosixPath(self._pattern).parts)
        self.sizes = {
            path[prefix_len:]: size
            for path, size in source.files().items()
            if not any(map(_MARKER.fullmatch, self._unnamed(path[prefix_len:])))
        }

    @property
    def hidden(self) -> list[str]:
        """The files that Spark skips when reading the source location directly."""
        return [name for name in self.sizes if self._last_hidden(name)]

    def read_text(self, whole_files: bool = False) -> DataFrame:
        """Read each line or file as ``value``, with its ``file_path`` and split ``offset``."""
        hidden_paths = {self._last_hidden(name) for name in self.hidden}
        folders = sorted(
            f"{self.root.location}/{name}" for name in hidden_paths - self.sizes.keys()
        )
        paths = [self._location, *map(as_pattern, folders)]
        file_path = col("_metadata.file_path")
        if hidden_files := hidden_paths & self.sizes.keys():
            copies = self.copy(hidden_files, new_scratch_location(self._spark))
            paths = [*paths, as_pattern(copies.location)]
            file_path = self.original_path(copies)
        text_df = self._spark.read.text(
            paths, wholetext=whole_files, recursiveFileLookup=True
        )
        offset = col("_metadata.file_block_start").alias("offset")
        return text_df.select(file_path.alias("file_path"), offset, "value")

    def copy(self, names: Iterable[str], location: str) -> Folder:
        """Copy files into a folder under escaped names, skipping those that already exist."""
        copies = Folder(self._spark, location)
        copies.make()
        existing = copies.files()
        for name in names:
            if f"{copies.location}/{_escape_path(name)}" not in existing:
                copies.publish_copy(_escape_path(name), f"{self.root.location}/{name}")
        return copies

    def prepare_stream(self, copies_location: str) -> tuple[str, Folder]:
        """Return a glob for the source and its hidden folders, and a folder of hidden file copies.

        A single glob is used because a stream must have the same number of sources across restarts.
        """
        copies = Folder(self._spark, copies_location)
        existing = copies.files()
        prefixes = {name: self._last_hidden(name) for name in self.hidden}
        # Streams track files by path, so reading the original of a copied file would duplicate it.
        copied = {
            prefixes[name]
            for name in prefixes
            if f"{copies.location}/{_escape_path(name)}" in existing
        }
        folders = set(prefixes.values()) - self.sizes.keys() - copied
        self.copy(
            (name for name in prefixes if prefixes[name] not in folders),
            copies_location,
        )
        if not folders:
            return self._location, copies
        # Hadoop strips one level of escaping from glob alternatives that contain a slash.
        patterns = [self._pattern, *map(as_pattern, sorted(folders))]
        alternatives = ",".join(
            as_pattern(glob).replace(",", r"\,") + "/" for glob in patterns
        )
        return f"{self.root.location.rstrip('/')}/{{{alternatives}}}", copies

    def original_path(self, copies: Folder) -> Column:
        """Return each row's file path in a text scan, mapping copies back to their originals."""
        path = col("_metadata.file_path")
        copies_uri = re.sub("^file:/+", "file:/", copies.uri)
        relative_path = substr(path, lit(len(copies_uri) + 1))
        unescaped = replace(relative_path, lit(f"/{_ESCAPE_PREFIX}"), lit("/"))
        root = lit(re.sub("^file:/+", "file:/", self.root.uri).rstrip("/"))
        return when(
            path.startswith(f"{copies_uri}/"), concat(root, unescaped)
        ).otherwise(path)

    def _unnamed(self, path: str) -> list[str]:
        """Return the path segments Spark filters on: those below the source, and the file name."""
        segments = path.split("/")
        return segments[self._named :] or segments[-1:]

    def _last_hidden(self, path: str) -> str:
        """Return the path prefix ending at the last hidden segment, or an empty string if none."""
        for levels_up, segment in enumerate(reversed(self._unnamed(path))):
            if _HIDDEN.fullmatch(segment):
                return path.rsplit("/", levels_up)[0]
        return ""


def _escape_path(path: str) -> str:
    return "/".join(_ESCAPE_PREFIX + segment for segment in path.split("/"))
