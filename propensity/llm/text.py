"""Column expressions for text. Only the six ASCII whitespace characters count as whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    size,
    transform,
    when,
)

WHITE_SPACE = "\t\n\x0b\x0c\r "
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split the text into whitespace-delimited words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the :func:`words` in the text."""
    return size(words(text)).cast("long")


def remove_chars(text: Column, characters: str) -> Column:
    """Remove the given characters. Literal replacement avoids the UTF-8 decoding a regex needs."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count - 1``, or an empty array if the count is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression inlined in a higher-order function would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
