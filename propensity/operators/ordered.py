"""Running totals over groups of any size.

A window function sorts each group in a single task. To avoid that, large tables are
range-partitioned on the sort order. Windows run within each range, and cross-range values are
derived from one summary row per group and range.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from propensity.operators.buckets import with_bucket
from propensity.operators.joins import left_join
from propensity.sources.storage import checkpoint_reliably

ROWS_PER_RANGE = 100_000

_MAX_RANGES = 20_000
_RANGE, _SLICE = "_range", "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a sort order that must have no ties within a group.

    ``rows`` includes helper columns, so finish by selecting only the columns you need.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[Column]
    n_ranges: int

    @classmethod
    def by_number(
        cls, rows: DataFrame, by: Sequence[str], column: str, descending: bool = False
    ) -> OrderedGroups:
        """Order by a double column that contains no nulls or NaNs.

        Range boundaries come from approximate quantiles, which avoids a shuffle.
        """
        rows = checkpoint_reliably(rows)
        n_ranges = _num_range_partitions(rows)
        sort_key = -col(column) if descending else col(column)
        if n_ranges == 1:
            return cls(rows, by, [sort_key], n_ranges)
        probabilities = [i / n_ranges for i in range(1, n_ranges)]
        boundaries = rows.approxQuantile(column, probabilities, 0.25 / n_ranges)
        bucketed = with_bucket(
            rows, column, sorted(filter(math.isfinite, set(boundaries))), _RANGE
        )
        if descending:
            bucketed = bucketed.withColumn(_RANGE, -col(_RANGE))
        return cls(bucketed, by, [sort_key], n_ranges)

    @classmethod
    def by_keys(
        cls, rows: DataFrame, by: Sequence[str], keys: Sequence[Column]
    ) -> OrderedGroups:
        """Order by ascending keys of any type, at the cost of an extra shuffle."""
        rows = checkpoint_reliably(rows)
        n_ranges = _num_range_partitions(rows)
        if n_ranges > 1:
            # Spark resamples range boundaries on each execution; checkpoint to keep them stable.
            partitioned = rows.repartitionByRange(n_ranges, *by, *keys)
            rows = checkpoint_reliably(
                partitioned.withColumn(_RANGE, spark_partition_id())
            )
        return cls(rows, by, keys, n_ranges)

    def with_columns(self, columns: Mapping[str, Column]) -> OrderedGroups:
        """Add columns computed from row-level expressions."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def with_running_totals(self, *columns: str) -> OrderedGroups:
        """Add the inclusive running sum ``running_<column>`` and group sum ``total_<column>``."""
        cumulative = self._within_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        if self.n_ranges == 1:
            unbounded = cumulative.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return self.with_columns(
                {f"running_{name}": F.sum(name).over(cumulative) for name in columns}
                | {f"total_{name}": F.sum(name).over(unbounded) for name in columns}
            )

        preceding = self._across_ranges().rowsBetween(Window.unboundedPreceding, -1)
        unbounded = preceding.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        enriched = self._with_range_facts(
            [F.sum(name).alias(name) for name in columns],
            [F.sum(name).over(preceding).alias(f"_before_{name}") for name in columns]
            + [F.sum(name).over(unbounded).alias(f"total_{name}") for name in columns],
        )
        running_totals = {
            f"running_{name}": zeroifnull(f"_before_{name}")
            + F.sum(name).over(cumulative)
            for name in columns
        }
        return enriched.with_columns(running_totals)

    def with_next(self, *columns: str) -> OrderedGroups:
        """Add the lead value ``next_<column>``, which is null in each group's last row.

        The input columns must not contain nulls.
        """
        leads = {
            f"next_{name}": F.lead(name).over(self._within_range()) for name in columns
        }
        if self.n_ranges == 1:
            return self.with_columns(leads)

        enriched = self._with_range_facts(
            [min_by(name, struct(*self.order)).alias(name) for name in columns],
            [
                F.lead(name).over(self._across_ranges()).alias(f"next_{name}")
                for name in columns
            ],
        )
        return enriched.with_columns(
            {name: coalesce(lead, name) for name, lead in leads.items()}
        )

    def _within_range(self) -> WindowSpec:
        keys = self.by if self.n_ranges == 1 else [_SLICE]
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _across_ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(_RANGE)

    def _with_range_facts(
        self, aggs: list[Column], window_exprs: list[Column]
    ) -> OrderedGroups:
        """Aggregate each range, evaluate windows across ranges and join the results to the rows."""
        keys = [_RANGE, *self.by]
        range_stats = self.rows.groupBy(*keys).agg(*aggs).select(*keys, *window_exprs)
        if _SLICE not in self.rows.columns:
            # A surrogate key per group and range sorts much faster than the composite key.
            range_stats = range_stats.withColumn(_SLICE, monotonically_increasing_id())
        return replace(self, rows=left_join(self.rows, range_stats, keys))


def _num_range_partitions(rows: DataFrame) -> int:
    return min(max(math.ceil(rows.count() / ROWS_PER_RANGE), 1), _MAX_RANGES)
