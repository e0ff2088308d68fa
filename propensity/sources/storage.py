"""Directory management on the cluster's shared file system.

Data is never overwritten. Each result is written as a new version, so a failed run leaves the last
successful one intact. A version can only be deleted by the run that wrote it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COMPLETE_MARKER = "_COMPLETE"
_VERSION_DIGITS = 8
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS + "*"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Where the session names none, local mode gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="propensity-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_job_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it on exit."""
    path = resolve_job_dir(spark, None, purpose)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class VersionedFolder:
    """A single-writer directory of numbered versions. Readers only see committed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last_number: int | None = None
        self._made: set[str] = set()

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        markers = self._matches(f"{_VERSION_PATTERN}/{_COMPLETE_MARKER}")
        return sorted(
            f"{self.path}/{marker.getParent().getName()}" for marker in markers
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No finished version in {self.path}")
        return versions[-1]

    @contextmanager
    def new_version(self, suffix: str = "") -> Iterator[str]:
        """Yield a new version path and commit it with a marker file if the block succeeds."""
        if self._last_number is None:
            names = [path.getName() for path in self._matches(_VERSION_PATTERN)]
            self._last_number = max(map(version_number, names), default=0)
        self._last_number += 1
        version = f"{self.path}/v{self._last_number:0{_VERSION_DIGITS}d}{suffix}"
        if exists(self.spark, version):
            raise FileExistsError(f"Another writer has made {version}")
        yield version
        fs, marker = _resolve_hadoop_path(self.spark, f"{version}/{_COMPLETE_MARKER}")
        fs.create(marker, False).close()
        self._made.add(version)

    def discard(self, version: str) -> None:
        """Delete a version if this instance committed it; otherwise do nothing."""
        if version in self._made:
            self._made.remove(version)
            fs, hadoop_path = _resolve_hadoop_path(self.spark, version)
            fs.delete(hadoop_path, True)

    def _matches(self, pattern: str) -> list:
        fs, glob_path = _resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        return [status.getPath() for status in fs.globStatus(glob_path) or []]


def version_number(version: str) -> int:
    """Parse the version number from a version's directory name or path."""
    return int(version.rpartition("/")[2][1 : 1 + _VERSION_DIGITS])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path``, since PySpark has no file listing API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
