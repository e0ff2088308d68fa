"""Output tables and reports written by a job run."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from propensity.sources.storage import VersionedFolder, resolve_job_dir
from propensity.threads import run_concurrently, with_inherited_properties

_log = logging.getLogger(__name__)

_REPORT_THREADS = 4


class JobOutput:
    """Writer for an active run's output directory. Create one with :func:`job_output`."""

    def __init__(self, spark: SparkSession, path: str, thread_pool: ThreadPoolExecutor):
        self.spark = spark
        self.path = path
        self._background = thread_pool
        self._reports: list[Future] = []

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        return self._read(self._save(name, df, partition_by), df)

    def write_parts(
        self, name: str, df: DataFrame, partition_col: str, values: Sequence[str]
    ) -> DataFrame:
        """Write one partition per value and return a DataFrame backed by the written files.

        ``values`` should be a few path-safe strings. This avoids the per-task sort that
        ``partition_by`` requires, at the cost of one scan per value. Empty partitions are written too.
        """

        def write_partition(value: str) -> str:
            partition_df = df.where(df[partition_col] == value).drop(partition_col)
            return self._save(f"{name}/{partition_col}={value}", partition_df, ())

        run_concurrently(
            self.spark, {value: partial(write_partition, value) for value in values}
        )
        return self._read(f"{self.path}/{name}", df)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a report to ``reports/<name>`` asynchronously."""
        write_fn = with_inherited_properties(
            self.spark, partial(self._save, f"reports/{name}", df, ())
        )
        self._reports.append(self._background.submit(write_fn))

    def await_reports(self) -> None:
        """Wait for all report writes, re-raising the first failure in submission order."""
        for future in self._reports:
            future.result()

    def _read(self, path: str, source_df: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(source_df.schema)
            .parquet(path)
            .select(*source_df.columns)
        )

    def _save(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        path = f"{self.path}/{name}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        _log.info("Wrote %s", path)
        return path


@contextmanager
def job_output(
    spark: SparkSession, output_dir: str | None, job: str
) -> Iterator[JobOutput]:
    """Open a new output version that atomically supersedes the previous run's on success.

    Without ``output_dir``, output goes to a new directory named after the job under the checkpoint
    directory.
    """
    runs = VersionedFolder(spark, resolve_job_dir(spark, output_dir, job))
    with runs.new_version() as path, ThreadPoolExecutor(_REPORT_THREADS) as thread_pool:
        output = JobOutput(spark, path, thread_pool)
        yield output
        output.await_reports()


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table, such as ``train`` or ``reports/fences``, from the latest successful run."""
    return spark.read.parquet(f"{VersionedFolder(spark, output_dir).latest()}/{name}")
