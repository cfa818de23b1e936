"""File operations for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def is_on_mounted_disk(self) -> bool:
        """Return whether the path is on a locally mounted file system (``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since one Py4J call per entry is slow for large directories.
        jvm = self._spark._jvm
        statuses = self._files.listStatus(self._location)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._location)) as file:
            return file.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._location, False)) as file:
            file.write(bytearray(text.encode()))

    def set_modified(self, millis: int) -> None:
        """Set the file's modification time, which file stream sources use to order their input."""
        self._files.setTimes(self._location, millis, -1)

    def remove(self) -> None:
        """Delete this path recursively. Only call this on output written by the current run."""
        self._files.delete(self._location, True)

    def staging(self) -> Folder:
        """Return a unique staging path under this directory that Spark readers ignore."""
        return self / f"_staging/{uuid.uuid4().hex}"

    def publish_as(self, target: Folder) -> None:
        """Publish staged output atomically by renaming it to ``target``."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not publish {self.path} as {target.path}")
