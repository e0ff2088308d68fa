"""Map string values in multiple columns through a lookup table of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, octet_length, struct, when

from propensity.functions.literals import nested_literal
from propensity.operators.joins import left_join

# A column's entries are inlined as a map literal if they fit within these limits. Spark
# scans map literals linearly, so a join is faster for larger lookups.
MAX_INLINE_ENTRIES = 256
MAX_INLINE_ENTRY_BYTES = 8192


@dataclass(frozen=True)
class Lookup:
    """A lookup table of ``column_name, value, result`` entries, unique per column and value.

    ``inline`` holds the full mapping for columns with few entries, which avoids a join.
    """

    entries: DataFrame
    inline: Mapping[str, Mapping[str, object]]

    @classmethod
    def of(cls, entries: DataFrame, columns: Sequence[str]) -> Lookup:
        """Build a lookup for the given columns, inlining small mappings."""
        collected = collect_inline_entries(
            entries, columns, [col("result"), col("value")]
        )
        inline = {
            name: {row.value: row.result for row in rows}
            for name, rows in collected.items()
        }
        return cls(entries, inline)

    def add_results(self, rows: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Add lookup results, null if unmatched. ``outputs`` maps input to output column names."""
        map_type = (
            f"map<string, {self.entries.schema['result'].dataType.simpleString()}>"
        )
        inline_exprs = {}
        for name, output in outputs.items():
            if name in self.inline:
                lookup_map = nested_literal(dict(self.inline[name]), map_type)
                inline_exprs[output] = lookup_map[col(name).cast("string")]
            else:
                lookup = self.entries.where(col("column_name") == name)
                rows = left_join(
                    rows, lookup.select("value", "result").toDF(name, output), [name]
                )
        return rows.withColumns(inline_exprs) if inline_exprs else rows


def collect_inline_entries(
    entries: DataFrame, columns: Sequence[str], order: Sequence[Column]
) -> dict[str, list[Row]]:
    """Collect the sorted entries for each ``column_name`` that fits within the inline limits.

    Each task emits at most one entry over the limit per column, and oversized entries are set to
    null before collection, so driver memory use is bounded regardless of the input.
    """
    row_number = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
    fits_inline = (
        octet_length(concat_ws("", *entries.columns)) <= MAX_INLINE_ENTRY_BYTES
    )
    top_entries = (
        entries.where(col("column_name").isin(*columns))
        .withColumn("_place", row_number)
        .where(f"_place <= {MAX_INLINE_ENTRIES + 1}")
        .select("column_name", "_place", when(fits_inline, struct(*entries.columns)))
    )
    entries_by_column: dict[str, list[Row]] = {name: [] for name in columns}
    for name, _, entry in sorted(top_entries.collect()):
        entries_by_column[name].append(entry)
    return {
        name: rows
        for name, rows in entries_by_column.items()
        if len(rows) <= MAX_INLINE_ENTRIES and None not in rows
    }


def recode(rows: DataFrame, names: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace codes with display names from a ``column_name, code, display_name`` table.

    Codes are compared as strings regardless of column type. Unmatched values pass through.
    """
    entries = names.selectExpr(
        "column_name", "string(code) AS value", "display_name AS result"
    )
    outputs = {name: f"_name_of_{name}" for name in columns}
    string_df = rows.withColumns({name: col(name).cast("string") for name in columns})
    mapped_df = Lookup.of(entries.dropna(), columns).add_results(string_df, outputs)
    recoded = {name: coalesce(output, name) for name, output in outputs.items()}
    return mapped_df.withColumns(recoded).select(*rows.columns)
