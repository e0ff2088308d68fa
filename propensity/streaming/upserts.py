"""A Parquet table that keeps the latest row per key."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from propensity.sources.storage import VersionedFolder, size_in_bytes, version_number
from propensity.streaming.runner import start

# A part named v00000009-from4 covers versions 4 to 9 and supersedes earlier parts in that range.
_FIRST_VERSION_SEPARATOR = "-from"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ascending ``order``, with nulls sorted first.

    Map-side partial aggregation limits skew from hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


class UpsertTable:
    """A merge-on-read table that keeps the latest row per key, as determined by ``order``.

    Upserts are idempotent and independent of arrival order, so a late row never overwrites a newer
    one, and replaying a batch after a failure is safe.

    Each upsert writes a new part. If the most recent parts together are at least as large as the
    preceding one, they are all compacted into the new part. The part count is therefore roughly
    logarithmic in the table size, and the bulk of the table is rewritten only after an equal
    amount of new data has arrived.

    A superseded part is retained for ``grace`` more upserts so that in-flight reads can finish,
    then deleted. Parts from earlier runs are never deleted; :meth:`replaced_parts` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        order: Sequence[str],
        grace: int = 8,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.order = order
        self._versions = VersionedFolder(spark, f"{folder}/table")
        self._expiring: deque[list[str]] = deque([[]] * grace)
        # Cache the active parts and their sizes so the writer only has to list the folder once.
        self._sizes: dict[str, int] = {}

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = _list_active_parts(self._versions.versions())
        if not parts:
            raise FileNotFoundError(f"Nothing has been upserted into {self.folder}")
        df = self.spark.read.parquet(*parts)
        return df if len(parts) == 1 else latest_per_key(df, self.keys, self.order)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows for new keys and update existing keys with newer rows."""
        if not self._sizes:
            parts = _list_active_parts(self._versions.versions())
            self._sizes = {part: size_in_bytes(self.spark, part) for part in parts}
        suffix = ""
        if to_compact := _select_parts_to_compact(self._sizes):
            df = df.unionByName(
                df.sparkSession.read.schema(df.schema).parquet(*to_compact)
            )
            suffix = f"{_FIRST_VERSION_SEPARATOR}{_first_version(to_compact[0])}"
        with self._versions.new_version(suffix) as path:
            latest_per_key(df, self.keys, self.order).write.parquet(path)
        self._sizes = {
            part: size for part, size in self._sizes.items() if part not in to_compact
        }
        self._sizes[path] = size_in_bytes(self.spark, path)
        self._expiring.append(to_compact)
        for part in self._expiring.popleft():
            self._versions.discard(part)

    def replaced_parts(self) -> list[str]:
        """List superseded parts, which new readers ignore and a retention policy may delete."""
        versions = self._versions.versions()
        return sorted(set(versions).difference(_list_active_parts(versions)))

    def follow(
        self,
        stream_df: DataFrame,
        transform_batch: Callable[[DataFrame, int], DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Upsert ``transform_batch(batch_df, batch_id)`` for each micro-batch, in update mode."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.upsert(transform_batch(batch_df, batch_id))
        )
        return start(self.spark, writer, self.folder, interval)


def _first_version(part: str) -> int:
    return int(
        part.rpartition("/")[2].partition(_FIRST_VERSION_SEPARATOR)[2]
        or version_number(part)
    )


def _list_active_parts(versions: Sequence[str]) -> list[str]:
    """Return the parts that have not been compacted into a later one, oldest first."""
    parts: list[str] = []
    for part in reversed(versions):
        if not parts or version_number(part) < _first_version(parts[-1]):
            parts.append(part)
    return parts[::-1]


def _select_parts_to_compact(sizes: dict[str, int]) -> list[str]:
    """Return the oldest part no larger than all newer parts combined, plus those newer parts."""
    remaining_bytes = sum(sizes.values())
    for index, size in enumerate(sizes.values()):
        remaining_bytes -= size
        if size <= remaining_bytes:
            return list(sizes)[index:]
    return []
