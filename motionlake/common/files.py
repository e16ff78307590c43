"""Hadoop file system operations that Spark's readers and writers don't provide."""

import re
import time
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Retention period for superseded data, so that in-flight queries can finish reading it.
KEEP_SECONDS = 24 * 3_600


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(self._path).toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values parsed from ``column=value`` subdirectory names."""
        return [name.partition("=")[2] for name in self.names(f"{column}=")]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Location") -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.uri}: is another job writing there?"
            )


class OwnedFolder(Location):
    """A directory created by this process. The library never deletes any other directory."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class RetiredFolders:
    """Superseded directories created by this process, retained so that readers can finish."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._waiting: deque[tuple[float, str]] = deque()

    def add(self, path: str) -> None:
        self._waiting.append((time.monotonic(), path))

    def remove_old(self, seconds: float | None = None) -> None:
        """Delete directories superseded at least ``seconds`` ago (default ``KEEP_SECONDS``)."""
        cutoff = time.monotonic() - (KEEP_SECONDS if seconds is None else seconds)
        while self._waiting and self._waiting[0][0] <= cutoff:
            OwnedFolder(self._spark, self._waiting.popleft()[1]).remove()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[Location]:
    """Yield a hidden staging directory and rename it to ``parent/name`` on success.

    Readers never see partial output. Like a streaming checkpoint, this requires a file system with
    atomic renames.
    """
    staging_dir = OwnedFolder(spark, f"{parent}/_attempt-{uuid.uuid4().hex}")
    try:
        yield staging_dir
        staging_dir.rename(Location(spark, f"{parent}/{name}"))
    finally:
        staging_dir.remove()
