"""Exact and approximate quantiles without sorting or shuffling the input rows.

The first scan builds a histogram with log-scaled bins, recording each bin's min and max. Only bins
that contain an unresolved target rank are then split and rescanned. Integers such as ages need one
scan and amounts in cents usually two, regardless of table size or skew. The number of bins does
not grow with the row count: a few thousand is typical, and the full range of a double needs
1.5 million.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from propensity.functions.literals import nested_literal, double_array_sql, sql_name
from propensity.functions.numeric import nan_to_null
from propensity.operators.buckets import with_bucket
from propensity.operators.joins import left_join
from propensity.operators.ordered import OrderedGroups
from propensity.operators.reshape import aggregate_columns, unpivot_columns
from propensity.sources.storage import checkpoint_reliably
from propensity.sources.tables import local_table

# Total number of sub-bins per refinement scan, divided among the bins being split.
_SUB_BINS_PER_SCAN = 2**15
_MIN_SUB_BINS_PER_BIN = 16


def _bin_key_sql(resolution: int) -> str:
    """Return the SQL for the initial bin key of ``value``. Each infinity gets its own bin.

    Bin width is 0.25 for magnitudes below ``resolution``, and ``abs(value) / resolution`` above.
    """
    log_key = f"{resolution} * signum(value) * ln(abs(value))"
    return f"floor(if(abs(value) < {resolution}, 4 * value, {log_key}))"


# Both need ln(resolution) >= 4, or the linear and log scales would overlap.
# Grouped quantiles use the coarse key to limit the number of bins per group.
_FINE_BIN = _bin_key_sql(1024)
_COARSE_BIN = _bin_key_sql(64)


class _Bin(NamedTuple):
    low: float
    high: float
    n: int


class Distributions:
    """Histograms of numeric columns for quantile queries. Nulls and NaNs are ignored per column.

    ``weight`` names a column of positive integer frequency weights.
    The input may be rescanned later, so it must not change between scans.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], weight: str | None = None
    ):
        self._names = {name: f"value_{index}" for index, name in enumerate(columns)}
        self._rows = rows.selectExpr(
            f"{sql_name(weight) if weight else 1} AS weight",
            *[
                f"double({sql_name(name)}) AS {alias}"
                for name, alias in self._names.items()
            ],
        )
        self._bins = self._count(self._rows, columns, _FINE_BIN)
        self.sizes = {
            name: sum(bin_.n for bin_ in bins) for name, bins in self._bins.items()
        }

    def quantiles(
        self, probs: Sequence[float | Fraction], relative_error: float = 0.0
    ) -> dict[str, list[float | None]]:
        """Return each column's values at ranks ``ceil(prob * n)``, or None if it has no values."""
        ranks = {name: _quantile_ranks(probs, n) for name, n in self.sizes.items() if n}
        quantiles = self.values_at(ranks, relative_error)
        return {name: quantiles.get(name, [None] * len(probs)) for name in self.sizes}

    def interpolated(self, probs: Sequence[float]) -> dict[str, list[float | None]]:
        """Return each column's quantiles, interpolated at 0-based positions ``prob * (n - 1)``."""
        positions = {
            name: [_to_exact_fraction(prob) * (n - 1) for prob in probs]
            for name, n in self.sizes.items()
            if n
        }
        ranks = {
            name: [
                round_fn(pos) + 1
                for pos in targets
                for round_fn in (math.floor, math.ceil)
            ]
            for name, targets in positions.items()
        }
        quantiles = {name: [None] * len(probs) for name in self.sizes}
        for name, values in self.values_at(ranks).items():
            neighbours = zip(positions[name], values[::2], values[1::2], strict=True)
            quantiles[name] = [
                low + (high - low) * float(pos % 1) for pos, low, high in neighbours
            ]
        return quantiles

    def cuts(self, max_bins: int) -> dict[str, tuple[float, ...]]:
        """Return inclusive upper bounds for at most ``max_bins`` equal-frequency bins per column.

        Columns known to have at most ``max_bins`` distinct values are omitted.
        """
        probs = [Fraction(i, max_bins) for i in range(1, max_bins)]
        ranks = {
            name: _quantile_ranks(probs, self.sizes[name])
            for name, bins in self._bins.items()
            if len(bins) > max_bins or any(bin_.low < bin_.high for bin_ in bins)
        }
        edges = self.values_at(ranks, relative_error=0.25 / max_bins)
        # A cut at the maximum splits nothing, so cap it just below to give the maximum its own bin.
        max_edges = {
            name: math.nextafter(self._bins[name][-1].high, -math.inf) for name in edges
        }
        return {
            name: tuple(sorted({min(value, max_edges[name]) for value in values}))
            for name, values in edges.items()
        }

    def values_at(
        self, ranks: Mapping[str, Sequence[int]], relative_error: float = 0.0
    ) -> dict[str, list[float]]:
        """Return the values at the given ranks, where rank 1 is the smallest value.

        Each result is an observed value within ``relative_error * n`` ranks of the requested rank.
        """
        bins = {name: self._bins[name] for name in ranks}
        while True:
            values, unresolved = {}, {}
            for name, target_ranks in ranks.items():
                rank_tolerance = relative_error * self.sizes[name]
                values[name], to_split = _locate_ranks(
                    bins[name], target_ranks, rank_tolerance
                )
                if to_split:
                    unresolved[name] = to_split
            if not unresolved:
                return values
            for name, sub_bins in self._split(unresolved).items():
                bins[name] = sorted(
                    [*set(bins[name]).difference(unresolved[name]), *sub_bins]
                )

    def _split(self, to_split: Mapping[str, set[_Bin]]) -> dict[str, list[_Bin]]:
        """Split the given bins into equal-width sub-bins and rescan to count them."""
        fanout = max(
            _SUB_BINS_PER_SCAN // sum(map(len, to_split.values())),
            _MIN_SUB_BINS_PER_BIN,
        )
        rows, key_exprs = self._rows, []
        for name, bins in to_split.items():
            alias = self._names[name]
            lows, highs, _ = zip(*sorted(bins), strict=True)
            low, high = (
                f"{double_array_sql(bounds)}[bin_of_{alias}]"
                for bounds in (lows, highs)
            )
            masked = expr(f"if({alias} >= {low} AND {alias} <= {high}, {alias}, NULL)")
            rows = with_bucket(rows, alias, lows[1:], f"bin_of_{alias}").withColumn(
                alias, masked
            )
            sub_bin_index = f"floor(({alias} - {low}) / ({high} - {low}) * {fanout})"
            key_exprs.append(f"bin_of_{alias} * {fanout + 1} + {sub_bin_index}")
        return self._count(
            rows, list(to_split), f"array({', '.join(key_exprs)})[position]"
        )

    def _count(
        self, rows: DataFrame, columns: Sequence[str], key: str
    ) -> dict[str, list[_Bin]]:
        """Build each column's sorted histogram in one scan, binning ``value`` by SQL ``key``."""
        bins: dict[str, list[_Bin]] = {name: [] for name in columns}
        if not columns:
            return bins
        values = ", ".join(self._names[name] for name in columns)
        unpivoted_df = rows.selectExpr(
            "*", f"posexplode(array({values})) AS (position, value)"
        )
        histogram_df = (
            unpivoted_df.where("value IS NOT NULL AND NOT isnan(value)")
            .groupBy("position", expr(f"{key} AS bin"))
            .agg(F.min("value"), F.max("value"), F.sum("weight"))
        )
        for position, _, *bin_stats in sorted(histogram_df.collect()):
            bins[columns[position]].append(_Bin(*bin_stats))
        return bins


def percentile_table(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0,
) -> DataFrame:
    """Return discrete (non-interpolated) percentiles as ``column_name, pct, n, value``."""
    distributions = Distributions(rows, columns)
    quantiles = distributions.quantiles(
        [Fraction(pct, 100) for pct in percentiles], relative_error
    )
    return local_table(
        rows.sparkSession,
        [
            (name, pct, distributions.sizes[name], value)
            for name in columns
            for pct, value in zip(percentiles, quantiles[name], strict=True)
        ],
        "column_name string, pct int, n bigint, value double",
    )


def quantiles_by_group(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute an exact :func:`percentile_table` per group, for any number of groups.

    Bins are not collected to the driver. Only the few rows in bins that contain an unresolved
    target rank are counted by value and sorted.
    """
    numeric_df = rows.select(
        *by, *[nan_to_null(col(name)).alias(name) for name in columns]
    )
    target_bins = checkpoint_reliably(
        _find_target_bins(numeric_df, columns, by, percentiles)
    )
    keys = [*by, "column_name", "pct", "n"]
    resolved = target_bins.where("low <=> high").select(
        *keys, col("low").alias("value")
    )
    unresolved = target_bins.where("low < high").select(*keys, "bin", "rank_in_bin")
    unresolved_cols = [
        name for (name,) in unresolved.select("column_name").distinct().collect()
    ]
    if not unresolved_cols:
        return resolved

    unpivoted_df = unpivot_columns(
        numeric_df, {name: name for name in unresolved_cols}, by
    )
    binned = unpivoted_df.withColumn("bin", expr(_COARSE_BIN))
    candidates = left_join(binned, unresolved, [*by, "column_name", "bin"]).where(
        "pct IS NOT NULL"
    )
    counts = candidates.groupBy(*keys, "rank_in_bin", "value").count()
    ranked = (
        OrderedGroups.by_number(counts, keys, "value").with_running_totals("count").rows
    )
    matched = ranked.where(
        "rank_in_bin BETWEEN running_count - count + 1 AND running_count"
    )
    return resolved.unionByName(matched.select(*keys, "value"))


def _find_target_bins(
    numeric_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Find the target rank's bin and ``rank_in_bin`` for each group, column and percentile.

    An all-null group has only the empty null bin, which is returned for every percentile.
    """
    bins = aggregate_columns(
        numeric_df,
        columns,
        [*by, expr(f"{_COARSE_BIN} AS bin")],
        expr("count(value) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    group_window = Window.partitionBy(*by, "column_name")
    preceding_count = F.sum("size").over(group_window.orderBy("bin")) - col("size")
    return (
        bins.withColumns(
            {"n": F.sum("size").over(group_window), "below": preceding_count}
        )
        .withColumn("pct", explode(nested_literal(list(percentiles), "array<int>")))
        .withColumn("rank_in_bin", expr("greatest((pct * n + 99) DIV 100, 1) - below"))
        .where("n = 0 OR rank_in_bin BETWEEN 1 AND size")
    )


def _to_exact_fraction(prob: float | Fraction) -> Fraction:
    """Convert a probability to an exact fraction; with floats, ``ceil(0.07 * 100)`` is rank 8."""
    if not 0 <= prob <= 1:
        raise ValueError(f"A quantile's share must lie between 0 and 1, not at {prob}")
    return Fraction(str(prob))


def _quantile_ranks(probs: Sequence[float | Fraction], n: int) -> list[int]:
    return [max(math.ceil(_to_exact_fraction(prob) * n), 1) for prob in probs]


def _locate_ranks(
    bins: Sequence[_Bin], ranks: Sequence[int], rank_tolerance: float
) -> tuple[list[float], set[_Bin]]:
    """Return the nearest bin bound for each rank, and the bins that exceed ``rank_tolerance``."""
    cumulative_counts = list(accumulate(bin_.n for bin_ in bins))
    values, to_split = [], set()
    for rank in ranks:
        index = bisect_left(cumulative_counts, rank)
        bin_ = bins[index]
        dist_to_high = cumulative_counts[index] - rank
        dist_to_low = bin_.n - 1 - dist_to_high
        values.append(bin_.low if dist_to_low <= dist_to_high else bin_.high)
        if bin_.low < bin_.high and min(dist_to_low, dist_to_high) > rank_tolerance:
            to_split.add(bin_)
    return values, to_split
