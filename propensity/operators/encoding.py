"""Categorical encoding and feature array assembly."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when

from propensity.functions.literals import sql_name
from propensity.operators.lookup import Lookup, collect_inline_entries
from propensity.operators.ordered import OrderedGroups
from propensity.operators.profiling import value_counts
from propensity.operators.reshape import unpivot_columns
from propensity.sources.storage import checkpoint_reliably
from propensity.sources.tables import local_table

_CODE_SCHEMA = "column_name string, value string, code int, weight bigint"


def index_name(column: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{column}_index"


@dataclass(frozen=True)
class Features:
    """A model's input columns in vector slot order. Columns not in ``categorical`` are numeric."""

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def numeric(self) -> tuple[str, ...]:
        """The numeric features, which need no encoding."""
        return tuple(name for name in self.names if name not in self.categorical)

    @property
    def encoded_names(self) -> list[str]:
        """The column name for each slot after :meth:`CodeBook.encode`."""
        return [
            index_name(name) if name in self.categorical else name
            for name in self.names
        ]

    def only(self, names: Iterable[str]) -> Features:
        """Select a subset of the features, in the given order."""
        names = tuple(names)
        if unknown := set(names) - set(self.names):
            raise ValueError(f"Not among the features: {sorted(unknown)}")
        return Features(
            names, tuple(name for name in names if name in self.categorical)
        )

    def has_all_numbers(self) -> Column:
        """Check that no numeric feature is null or NaN. Only categoricals encode missing values."""
        conditions = [
            f"{name} IS NOT NULL AND NOT isnan({name})"
            for name in map(sql_name, self.numeric)
        ]
        return expr(" AND ".join(conditions) or "true")


@dataclass(frozen=True)
class CodeBook:
    """Index encoder that maps the values of string columns to numeric codes.

    A column's ``k`` distinct values get codes 0 to ``k - 1`` by descending weight, with ties broken
    in code point order. Nulls and values unseen during fitting share code ``k``. Unlike MLlib's
    ``StringIndexer``, it supports row weights and keeps high-cardinality columns distributed.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    lookup: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: Column | None = None
    ) -> CodeBook:
        """Fit all columns in one pass. ``weight`` is an integer frequency weight per row."""
        return cls.from_counts(value_counts(df, columns, weight=weight), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> CodeBook:
        """Fit from ``column_name, value, n`` counts, with one row per column and value."""
        weights = counts.where("value IS NOT NULL").selectExpr(
            "column_name", "string(value) AS value", "n AS weight"
        )
        order = [-col("weight"), col("value")]
        inline_entries = collect_inline_entries(weights, columns, order)
        table = local_table(
            counts.sparkSession,
            [
                (name, row.value, code, row.weight)
                for name, rows in inline_entries.items()
                for code, row in enumerate(rows)
            ],
            _CODE_SCHEMA,
        )
        if distributed_cols := [name for name in columns if name not in inline_entries]:
            ranked = _rank_values(
                weights.where(col("column_name").isin(distributed_cols)), order
            )
            table = table.unionByName(checkpoint_reliably(ranked))
        inline_codes = {
            name: {row.value: code for code, row in enumerate(rows)}
            for name, rows in inline_entries.items()
        }
        return cls._sized(
            table, columns, Lookup(_to_lookup_entries(table), inline_codes)
        )

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> CodeBook:
        """Load a code book from its stored ``table``: ``column_name, value, code, weight``."""
        return cls._sized(table, columns, Lookup.of(_to_lookup_entries(table), columns))

    @classmethod
    def _sized(
        cls, table: DataFrame, columns: Sequence[str], lookup: Lookup
    ) -> CodeBook:
        sizes = {name: len(codes) for name, codes in lookup.inline.items()}
        if distributed_cols := [name for name in columns if name not in sizes]:
            grouped = table.where(col("column_name").isin(distributed_cols)).groupBy(
                "column_name"
            )
            sizes.update(map(tuple, grouped.agg(F.max("code") + 1).collect()))
        return cls(table, {name: sizes[name] for name in columns}, lookup)

    def encode(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add a non-null double ``<column>_index`` for each given column (default: all).

        The column metadata marks the codes as nominal (unordered) for MLlib's tree models.
        """
        outputs = {
            name: index_name(name)
            for name in (self.sizes if columns is None else columns)
        }
        base_df = df.drop(*outputs.values())
        index_cols = [
            expr(f"double(ifnull({sql_name(output)}, {self.sizes[name]}))").alias(
                output,
                metadata={
                    "ml_attr": {"type": "nominal", "num_vals": self.sizes[name] + 1}
                },
            )
            for name, output in outputs.items()
        ]
        return self.lookup.add_results(base_df, outputs).select(
            *base_df.columns, *index_cols
        )

    def is_unseen(self, column: str) -> Column:
        """Check whether the value is non-null and unseen during fitting. Requires encoded input."""
        return col(column).isNotNull() & (col(index_name(column)) == self.sizes[column])

    def indicators(self, column: str) -> Column:
        """One-hot encode ``<column>_index`` as ``k`` doubles; code ``k`` maps to all zeros."""
        code = f"int({sql_name(index_name(column))})"
        k = self.sizes[column]
        one_hot = f"concat(array_repeat(0D, {code}), array(1D), array_repeat(0D, {k} - {code}))"
        return expr(f"slice({one_hot}, 1, {k})")

    def active_slots(self, columns: Sequence[str]) -> Column:
        """Return nonzero indices of the concatenated one-hot vectors. Requires encoded input."""
        sizes = [self.sizes[name] for name in columns]
        codes = [f"int({sql_name(index_name(name))})" for name in columns]
        slots = [
            f"if({code} < {k}, {end - k} + {code}, -1)"
            for code, k, end in zip(codes, sizes, accumulate(sizes), strict=True)
        ]
        return expr(f"array_remove(array({', '.join(slots)}), -1)")


@dataclass(frozen=True)
class GivenCodes:
    """No-op replacement for ``CodeBook`` when ``<column>_index`` was already added upstream."""

    sizes: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> GivenCodes:
        """Read cardinalities from the column metadata set by ``CodeBook`` or ``StringIndexer``."""
        attrs = {
            name: df.schema[index_name(name)].metadata["ml_attr"] for name in columns
        }
        n_codes = {
            name: attr.get("num_vals") or len(attr["vals"])
            for name, attr in attrs.items()
        }
        return cls({name: n - 1 for name, n in n_codes.items()})

    def encode(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the input unchanged."""
        return df


Codes = CodeBook | GivenCodes


def feature_array(features: Features) -> Column:
    """Assemble encoded features as doubles in slot order; null if a numeric feature is missing."""
    values = array(*features.encoded_names).cast("array<double>")
    return when(features.has_all_numbers(), values)


def describe_slots(features: Features, codes: CodeBook) -> DataFrame:
    """Return ``slot, feature, kind, n_levels, levels`` per slot, with ``levels`` ordered by code.

    Levels are collected into one row, so use ``codes.table`` for high-cardinality columns.
    """
    slots = local_table(
        codes.table.sparkSession,
        [
            (
                (slot, name, "nominal", codes.sizes[name])
                if name in features.categorical
                else (slot, name, "numeric", None)
            )
            for slot, name in enumerate(features.names)
        ],
        "slot int, feature string, kind string, n_levels int",
    )
    levels = codes.table.groupBy(col("column_name").alias("feature")).agg(
        expr("sort_array(collect_list(struct(code, value))).value AS levels")
    )
    return slots.join(levels, "feature", "left").selectExpr(
        *slots.columns, "if(n_levels = 0, array(), levels) AS levels"
    )


def find_unseen_values(
    df: DataFrame, codes: CodeBook, id_columns: Sequence[str]
) -> DataFrame:
    """Return ``*id_columns, column_name, value`` for each non-null value not in the code book."""
    unseen = {name: when(codes.is_unseen(name), col(name)) for name in codes.sizes}
    return unpivot_columns(codes.encode(df), unseen, id_columns).where(
        "value IS NOT NULL"
    )


def _to_lookup_entries(table: DataFrame) -> DataFrame:
    return table.selectExpr("column_name", "value", "code AS result")


def _rank_values(weights: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rank each column's values without sorting the entire column in a single task."""
    groups = OrderedGroups.by_keys(
        weights.withColumn("one", lit(1)), ["column_name"], order
    )
    return groups.with_running_totals("one").rows.selectExpr(
        "column_name", "value", "int(running_one - 1) AS code", "weight"
    )
