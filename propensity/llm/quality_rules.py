"""Quality rules that filter a text line by line, then flag documents by how much was removed.

All rules are native row-level expressions, so they need no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from propensity.functions.literals import unique_column_name
from propensity.llm.text import (
    WHITE_SPACE,
    WORD_PATTERN,
    let,
    index_range,
    text_or_empty,
    remove_chars,
    words,
)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Common web page boilerplate, in lowercase.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_MENU_SEPARATORS = "|»›·•"
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।:;]["'”’»)\]]*+(?:\s|\z)|[。！？]"""
_REPEATED_PUNCTUATION_PATTERN = "[!?]{2,}+"
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A line is removed under the first rule it matches:

    - ``navigation``: at least two menu separators, and more than ``max_marks_per_word`` per word;
    - ``boilerplate``: at most ``max_boilerplate_words`` words, including a ``boilerplate`` phrase;
    - ``punctuation``: no sentence terminator, or at least two symbols or runs such as ``!!`` and
      more than ``max_marks_per_word`` of them per word;
    - ``repeated``: a duplicate of an earlier line.

    A document is rejected if this removes more than ``max_lost_share`` of its non-whitespace
    characters, or if the original text has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of its words in repeated 5-grams.
    """

    max_marks_per_word: float = 0.25
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def apply(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add quality metrics, the cleaned text and pass/fail flags to every row.

        ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and the
        ``base_failed`` flag describe the original text. ``clean_text`` (without blank lines),
        ``lines_removed`` per rule and ``lost_share`` describe the cleaning. ``kept`` covers both.

        Null or empty text has zero counts and is rejected. Rows are evaluated independently and
        without truncation, so duplicates get the same result. Empty input produces empty output.
        """
        metrics_col = unique_column_name("report", docs.columns)
        # Wrap in a generator to stop Catalyst from inlining the expression at every reference.
        docs_with_metrics = docs.withColumn(
            metrics_col, explode(array(self._measure(text_or_empty(text))))
        )
        metrics = {
            name: col(metrics_col)[name]
            for name in docs_with_metrics.schema[metrics_col].dataType.names
        }
        n_words = metrics["n_words"]
        base_failed = (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        lost_chars = metrics["word_chars"] - metrics.pop("clean_chars")
        lost_share = zeroifnull(try_divide(lost_chars, metrics["word_chars"]))
        is_kept = ~base_failed & (lost_share <= self.max_lost_share)
        filter_results = {
            "lost_share": lost_share,
            "base_failed": base_failed,
            "kept": is_kept,
        }
        return docs_with_metrics.withColumns(metrics | filter_results).drop(metrics_col)

    def _measure(self, text: Column) -> Column:
        def build_metrics(
            all_words: Column, lines: Column, clean_lines: Column
        ) -> Column:
            def count_violations(rule: str) -> Column:
                return size(F.filter(lines, lambda line: line["fault"] == rule)).alias(
                    rule
                )

            violation_counts = [
                count_violations(name)
                for name in ("navigation", "boilerplate", "punctuation")
            ]
            n_repeated = size(F.filter(lines, _is_valid_line)) - size(clean_lines)
            n_dup_lines = size(lines) - size(array_distinct(lines["line"]))
            clean_text = array_join(clean_lines, "\n")
            return struct(
                size(all_words).cast("long").alias("n_words"),
                _count_non_whitespace_chars(text).alias("word_chars"),
                _count_occurrences(text, SYMBOLS).cast("long").alias("n_symbols"),
                n_dup_lines.cast("long").alias("n_dup_lines"),
                _count_repeated_ngram_words(all_words).alias("n_repeat_words"),
                clean_text.alias("clean_text"),
                _count_non_whitespace_chars(clean_text).alias("clean_chars"),
                struct(*violation_counts, n_repeated.alias("repeated")).alias(
                    "lines_removed"
                ),
            )

        def clean_and_measure(lines: Column) -> Column:
            clean_lines = array_distinct(F.filter(lines, _is_valid_line)["line"])
            return let(
                clean_lines,
                lambda bound_lines: let(
                    words(text),
                    lambda all_words: build_metrics(all_words, lines, bound_lines),
                ),
            )

        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(transform(non_blank_lines, self._judged), clean_and_measure)

    def _judged(self, line: Column) -> Column:
        boilerplate_pattern = "|".join(map(re.escape, self.boilerplate)) or "(?!)"

        def find_violation(n_words: Column) -> Column:
            max_marks = greatest(lit(1), self.max_marks_per_word * n_words)
            n_marks = _count_occurrences(line, SYMBOLS) + regexp_count(
                line, lit(_REPEATED_PUNCTUATION_PATTERN)
            )
            is_short = n_words <= self.max_boilerplate_words
            return (
                when(
                    _count_occurrences(line, _MENU_SEPARATORS) > max_marks, "navigation"
                )
                .when(
                    is_short & line.rlike(f"(?iu){boilerplate_pattern}"), "boilerplate"
                )
                .when(
                    ~line.rlike(_SENTENCE_END_PATTERN) | (n_marks > max_marks),
                    "punctuation",
                )
            )

        return struct(
            line.alias("line"), let(size(words(line)), find_violation).alias("fault")
        )


def _is_valid_line(line: Column) -> Column:
    return line["fault"].isNull()


def _count_non_whitespace_chars(text: Column) -> Column:
    return F.length(remove_chars(text, WHITE_SPACE)).cast("long")


def _count_occurrences(text: Column, characters: str) -> Column:
    return regexp_count(text, lit(f"[{re.escape(characters)}]"))


def _count_repeated_ngram_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Candidates are found cheaply by sorting longs that pack an n-gram's hash (high bits) and
    position (low bits). Only the candidates are then sorted by their words, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        # Inside a higher-order function, a slice would copy the whole array each time.
        return [all_words[start + i] for i in range(WINDOW_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def resolve_ngram(packed: Column) -> Column:
        start = pmod(packed, lit(2**_POSITION_BITS)).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(
            span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
        )

    packed_hashes = transform(
        index_range(size(all_words) - WINDOW_WORDS + 1), pack_hash_and_position
    )
    candidates = _find_duplicates_by_key(
        packed_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, resolve_ngram), lambda candidate: candidate["words"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by that key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)
