"""Small-file I/O and directory listings through the Hadoop FileSystem API used by Spark."""

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark.sql import SparkSession

_LISTING_THREADS = 32
_TOKEN = re.compile("[0-9a-f]{32}")
_OWN_TOKENS: set[str] = set()


def generate_run_token() -> str:
    """Generate a random token for a folder name, marking the folder as created by this run."""
    _OWN_TOKENS.add(token := uuid.uuid4().hex)
    return token


def as_pattern(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


class Folder:
    """A location on any file system accessible to the Spark session.

    Never overwrites files, and only deletes paths created by the current run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(location)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(root).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        paths = self._each(self._fs.globStatus(self._child(pattern)), "getPath")
        return sorted(path[len(self.location) + 1 :] for path in paths)

    def files(self, pattern: str = "") -> dict[str, int]:
        """Recursively list file paths and byte sizes under a glob pattern, including hidden files."""
        sizes, entries = {}, self._describe(self._fs.globStatus(self._child(pattern)))
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            while entries:
                sizes.update((path, size) for path, size in entries if size is not None)
                folders = [path for path, size in entries if size is None]
                entries = list(chain.from_iterable(pool.map(self._list, folders)))
        return sizes

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str = "") -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new text file; fail if it already exists."""
        temp_path = self._child(f"_drafts/{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self._publish(temp_path, name)

    def publish_copy(self, name: str, source_location: str) -> None:
        """Like ``publish_text``, but copy the content from a file on any file system."""
        temp_path = self._child(f"_drafts/{uuid.uuid4().hex}")
        source = self._path(source_location)
        conf = self._fs.getConf()
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            source.getFileSystem(conf), source, self._fs, temp_path, False, conf
        )
        self._publish(temp_path, name)

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._child(""))

    def remove_own(self, name: str = "") -> bool:
        """Delete a path at or under a folder created by this run. Return whether it was deleted."""
        if _OWN_TOKENS.isdisjoint(_TOKEN.findall(f"{self.location}/{name}")):
            return False
        return self._fs.delete(self._child(name), True)

    @property
    def uri(self) -> str:
        """The URI-encoded location, in the format Spark uses to report file paths."""
        return self._path(self.location).toUri().toString()

    def _publish(self, temp_path, name: str) -> None:
        target_path = self._child(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.location}/{name} was written by another job")

    def _list(self, folder: str) -> list[tuple[str, int | None]]:
        return self._describe(self._fs.listStatus(self._path(folder)))

    def _describe(self, statuses) -> list[tuple[str, int | None]]:
        """Return the path and byte size of each FileStatus. The size is None for directories."""
        fields = (
            self._each(statuses, getter)
            for getter in ("getPath", "getLen", "isDirectory")
        )
        return [
            (path, None if is_dir == "true" else int(size))
            for path, size, is_dir in zip(*fields)
        ]

    def _each(self, statuses, getter: str) -> list[str]:
        """Call a getter on all FileStatus objects in bulk to avoid a slow Py4J call per entry."""
        if not statuses:
            return []
        package = "org.apache.commons.collections4"
        transformer = getattr(
            self._jvm, f"{package}.TransformerUtils"
        ).invokerTransformer(getter)
        iterator = getattr(self._jvm, f"{package}.IteratorUtils").getIterator(statuses)
        values = getattr(self._jvm, f"{package}.CollectionUtils").collect(
            iterator, transformer
        )
        joined = getattr(self._jvm, "org.apache.hadoop.util.StringUtils").join(
            "\0", values
        )
        return joined.split("\0")

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")
