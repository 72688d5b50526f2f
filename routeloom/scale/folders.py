"""Folder operations on any Hadoop-compatible file system configured for the cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import SparkSession

_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc,.spark-staging-*}"


class Folder:
    """A Hadoop path wrapper with metadata operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._system.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.uri}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme so it resolves consistently across nodes."""
        return self._location.toString()

    @property
    def escaped_uri(self) -> str:
        """The URI for Arrow, which unlike Hadoop needs percent-encoding and ``s3`` for ``s3a``."""
        scheme, path = self.uri.split(":", 1)
        return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def mark(self, marker_name: str) -> None:
        """Create an empty marker file in the folder."""
        self._system.create(self._location.suffix(f"/{marker_name}")).close()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder."""
        prefix = f"{self.uri}/"
        return sorted(
            f.getPath().toString().removeprefix(prefix) for f in self._glob(pattern)
        )

    def holds_only_spark_output(self) -> bool:
        """Return whether the path is missing, empty or contains only DataFrame writer output."""
        if not self.exists():
            return True
        return len(self._system.listStatus(self._location)) == len(
            self._glob(_SPARK_OUTPUT_GLOB)
        )

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def _glob(self, pattern: str) -> Sequence:
        escaped_prefix = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)
        glob_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            f"{escaped_prefix}/{pattern}"
        )
        return self._system.globStatus(glob_path) or ()


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``, deleted when the application exits.

    This is the only type of folder that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
