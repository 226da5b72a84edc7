"""File utilities for any file system that Spark can write to."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system. Operations never overwrite existing files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path.rstrip('/')}/{name}")
        if cached_fs := vars(self).get("_file_system"):
            vars(child)["_file_system"] = cached_fs
        return child

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def date_files(self, epoch_seconds: int) -> None:
        """Set the modification time of every file in this directory."""
        for status in self._file_system.listStatus(self._hadoop_path):
            self._file_system.setTimes(status.getPath(), 1000 * epoch_seconds, -1)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory by renaming a temporary file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def discard_on_exit(self) -> None:
        """Mark this path for deletion on exit. Use only for scratch data the job just created."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard_now(self) -> None:
        """Delete this path now if ``discard_on_exit`` has marked it; otherwise do nothing."""
        if self._file_system.cancelDeleteOnExit(self._hadoop_path):
            self._file_system.delete(self._hadoop_path, True)
