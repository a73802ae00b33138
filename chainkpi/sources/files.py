"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of the direct children of `name`, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match the glob `pattern`."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(pattern)) or ()
        ]

    def modification_times(self) -> dict[str, float]:
        """Return each direct child's modification time in epoch seconds, according to the file system's clock.

        Names that start with an underscore, such as in-progress writes, are excluded.
        """
        mtimes = {
            status.getPath().getName(): status.getModificationTime()
            for status in self._fs.listStatus(self._at(""))
        }
        return {
            name: millis / 1000
            for name, millis in mtimes.items()
            if not name.startswith("_")
        }

    def usage(self, name: str = "") -> tuple[int, int]:
        """Return the recursive file count of `name` (1 if it is a file) and its total size in bytes."""
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def touch(self, name: str) -> None:
        self._fs.setTimes(self._at(name), time.time_ns() // 1_000_000, -1)

    def create(self, name: str = "") -> str:
        """Create this directory, or its subdirectory `name`, if missing. Always return this directory's path."""
        self._fs.mkdirs(self._at(name))
        return self.path

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on JVM exit, and return its path."""
        path = f"{self.path}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._hadoop_path(path))
        self._fs.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield the path of a uniquely named subdirectory that is deleted when the context exits."""
        path = self.new_subfolder(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)
            self._fs.cancelDeleteOnExit(self._hadoop_path(path))

    @contextmanager
    def kept_on_failure(self, name: str) -> Iterator[None]:
        """Create the new subdirectory `name`, and delete it only if the context exits without an error."""
        if self.exists(name) or not self._fs.mkdirs(self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
        yield
        self._fs.delete(self._at(name), True)

    @contextmanager
    def temporary_file(self, name: str, text: str) -> Iterator[None]:
        """Create the new file `name`, and delete it when the context exits."""
        self.create_text(name, text)
        try:
            yield
        finally:
            self._fs.delete(self._at(name), False)

    def reveal(self, temp_name: str, final_name: str) -> None:
        """Commit a completed write by renaming `temp_name` to `final_name`, which must not exist yet."""
        if self.exists(final_name) or not self._fs.rename(
            self._at(temp_name), self._at(final_name)
        ):
            raise FileExistsError(f"{self.path}/{final_name}")

    def read_text(self, name: str) -> str | None:
        """Return the contents of the file `name`, or None if it is missing or was deleted concurrently."""
        try:
            stream = self._fs.open(self._at(name))
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create the new file `name` atomically, so readers never see a partial write."""
        temp_name = make_temp_name()
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)


def make_temp_name() -> str:
    """Return a unique name with a leading underscore, so that Spark's file readers ignore it."""
    return f"_draft-{uuid.uuid4().hex}"
