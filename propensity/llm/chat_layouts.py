"""Normalize chat data from different layouts to one schema: a row per turn with role and text.

A table may mix layouts, for example when several JSON datasets are read together. Each row gets a
fingerprint, the hash of its populated nested field paths, and the fingerprint selects one of the
declared mappings.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from propensity.functions.literals import nested_literal


@dataclass(frozen=True)
class TurnMapping:
    """Maps source fields to turns. In a path, ``a.b`` is a struct field and ``a[]`` is an array.

    Non-null values at the ``text`` paths are joined with blank lines. The role is either the
    constant ``role`` or read from ``role_path``. If ``each`` is set, every element of that array
    produces a turn, and the other paths are relative to the element.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    each: str | None = None

    def paths(self) -> set[str]:
        """Return the fully qualified paths of all fields that the mapping reads."""
        return {self.prefix + path for path in (*self.text, self.role_path) if path}

    @property
    def prefix(self) -> str:
        return f"{self.each}[]." if self.each else ""


Layouts = Mapping[str, Sequence[TurnMapping]]

_SYSTEM_MAPPING = TurnMapping(("system",), "system")


def _prompt_response_layout(
    *prompt_paths: str, answered: str
) -> tuple[TurnMapping, ...]:
    return (
        _SYSTEM_MAPPING,
        TurnMapping(prompt_paths, "user"),
        TurnMapping((answered,), "assistant"),
    )


LAYOUTS: Layouts = {
    "turn_rows": (TurnMapping(("text",), role_path="role"),),
    "messages": (
        _SYSTEM_MAPPING,
        TurnMapping(("content", "content[].text"), role_path="role", each="messages"),
    ),
    "speakers": (
        _SYSTEM_MAPPING,
        TurnMapping(("value",), role_path="from", each="conversations"),
    ),
    "prompt_completion": _prompt_response_layout("prompt", answered="completion"),
    "prompt_response": _prompt_response_layout("prompt", answered="response"),
    "question_answer": _prompt_response_layout("question", answered="answer"),
    "instruction_output": _prompt_response_layout(
        "instruction", "input", answered="output"
    ),
    "instruction_response": _prompt_response_layout(
        "instruction", "context", answered="response"
    ),
}

# Aliases for the user and assistant roles in message arrays.
ROLE_ALIASES = {
    "bot": "assistant",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}


def normalize_turns(
    df: DataFrame,
    key: str = "conv_id",
    order: str | None = None,
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Return a row per turn: the key, ``place``, ``role``, ``text``, ``layout``, ``fingerprint``.

    ``place`` is the sort key within a conversation: the ``order`` column (nulls last), then the
    position within the row. Each fingerprint maps to the layout that covers the most of its paths.
    Ties go to the best match for the table schema, then to the first layout declared. Columns that
    no layout uses are ignored.

    A null role or text becomes an empty string, but a null field with a fixed role produces no
    turn. A row with no turns, for example when no layout matches the table, is returned with null
    role and text so that it is not silently dropped. Duplicate rows produce duplicate turns, and
    empty input produces empty output.
    """
    schema_paths = set(_leaf_paths(df.schema))
    layout_paths = {
        name: schema_paths & set().union(*(mapping.paths() for mapping in layout))
        for name, layout in layouts.items()
    }
    row = struct("*")
    known_paths = sorted(set().union(*layout_paths.values()))
    path_exprs = [
        when(size(_extract_texts(row, path)) > 0, path) for path in known_paths
    ]
    populated_paths = array_compact(array(*path_exprs).cast("array<string>"))
    fingerprint = xxhash64(array_join(populated_paths, "\n"))

    # Safe to collect: the fingerprint count is bounded by the declared paths, not the row count.
    fingerprints_by_layout: dict[str, list[int]] = {}
    for value, paths in df.select(fingerprint, populated_paths).distinct().collect():
        scores = {
            name: (len(fields & set(paths)), len(fields))
            for name, fields in layout_paths.items()
            if fields
        }
        if scores:
            fingerprints_by_layout.setdefault(max(scores, key=scores.get), []).append(
                value
            )

    layout, turns = lit(None).cast("string"), _empty_turns()
    for name, values in fingerprints_by_layout.items():
        mapped = concat(
            *[_extract_turns(row, mapping, schema_paths) for mapping in layouts[name]]
        )
        layout = when(fingerprint.isin(values), name).otherwise(layout)
        turns = when(fingerprint.isin(values), mapped).otherwise(turns)
    exploded = df.select(
        col(key).alias("key"),
        (col(order) if order else lit(0)).alias("order"),
        layout.alias("layout"),
        fingerprint.alias("fingerprint"),
        turns.alias("turns"),
    ).select("*", posexplode_outer("turns").alias("position", "turn"))
    sort_key = struct(col("order").isNull().alias("is_last"), "order", "position")
    return exploded.select(
        col("key").alias(key),
        sort_key.alias("place"),
        "turn.*",
        "layout",
        "fingerprint",
    )


def _leaf_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _leaf_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def _get_nested_field(record: Column, path: str) -> Column:
    for name in filter(None, path.split(".")):
        record = record[name]
    return record


def _extract_texts(record: Column, path: str) -> Column:
    """Return the non-null values at ``path`` as an array of strings, preserving order."""
    outer, is_array, inner = path.partition("[]")
    value = _get_nested_field(record, outer)
    if not is_array:
        return array_compact(array(value.cast("string")))
    return coalesce(
        flatten(transform(value, lambda item: _extract_texts(item, inner))), array()
    )


def _extract_turns(row: Column, mapping: TurnMapping, schema_paths: set[str]) -> Column:
    """Extract an array of turns from a row using one mapping."""

    def extract_values(record: Column, *paths: str) -> Column:
        arrays = [
            _extract_texts(record, path)
            for path in paths
            if mapping.prefix + path in schema_paths
        ]
        return concat(array().cast("array<string>"), *arrays)

    def build_turn(record: Column) -> Column:
        role = lit(mapping.role)
        if mapping.role_path:
            role = array_join(extract_values(record, mapping.role_path), "")
        if mapping.each:
            aliases = nested_literal(ROLE_ALIASES, "map<string, string>")
            role = coalesce(try_element_at(aliases, role), role)
        text = array_join(extract_values(record, *mapping.text), "\n\n")
        return struct(role.alias("role"), text.alias("text"))

    if not mapping.paths() & schema_paths:
        return _empty_turns()
    if mapping.each:
        return coalesce(
            transform(_get_nested_field(row, mapping.each), build_turn), _empty_turns()
        )
    if mapping.role_path:
        return array(build_turn(row))
    return when(
        size(extract_values(row, *mapping.text)) > 0, array(build_turn(row))
    ).otherwise(_empty_turns())


def _empty_turns() -> Column:
    return array().cast("array<struct<role: string, text: string>>")
