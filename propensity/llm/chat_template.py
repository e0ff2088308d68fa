"""Format conversations as training text with a loss mask, and parse them back into turns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from propensity.llm.text import let


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``<s>[ROLE]user[/ROLE]text</s>``.

    Within roles and texts, the first character of every ``control`` string is escaped as a
    character reference: ``</s>`` becomes ``&#60;/s>``, and ``&#`` itself becomes ``&#38;#``. This
    prevents text from injecting a turn and is fully reversible. By default, the control tokens of
    other common templates are escaped too, since a tokenizer may treat them as special tokens.
    """

    start: str = "<s>[ROLE]"
    divider: str = "[/ROLE]"
    end: str = "</s>"
    control: tuple[str, ...] = ("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for token in (self.divider, self.end):
            if token not in self.control or token[0] in token[1:]:
                raise ValueError(
                    f"{token!r} must be a control string with a unique first character"
                )
        if any(
            not token or set(token) & set("&#;") or token[0].isdigit()
            for token in self.control
        ):
            raise ValueError(
                "Control strings may not look like part of a character reference"
            )

    def format(self, turns: DataFrame, *keys: str) -> DataFrame:
        """Return one row per conversation with its keys, ``formatted`` and ``loss_spans``.

        ``turns`` must have ``place``, ``role`` and ``text``, as returned by ``normalize_turns``.
        Each span holds the zero-based ``start`` and the ``length``, in UTF-8 bytes, of the text of
        a turn whose role is in ``trained_roles``.

        Each conversation is one training example and becomes a single string. To limit its size,
        add a key that splits long conversations, such as the turn number divided by 1,000.

        Ties on ``place`` are broken by role and text, and duplicate turns are kept. Null keys are
        grouped as one conversation. A row with both role and text null adds no turn; otherwise
        null is treated as an empty string. Other columns are ignored, and empty input produces
        empty output.
        """
        role, text = (self.escape(coalesce(name, lit(""))) for name in ("role", "text"))
        header = concat(lit(self.start), role, lit(self.divider))
        is_turn = col("role").isNotNull() | col("text").isNotNull()
        turn_parts = turns.select(
            struct(*keys).alias("conversation"),
            "place",
            "role",
            when(is_turn, header).alias("head"),
            text.alias("body"),
        )
        rendered = concat("head", "body", lit(self.end))
        window = Window.partitionBy("conversation").orderBy("place", "role", "body")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        length = octet_length("body")
        start = (
            F.sum(octet_length(rendered)).over(running_window)
            - len(self.end.encode())
            - length
        )
        span = struct(start.cast("int").alias("start"), length.alias("length"))
        turns_with_offsets = turn_parts.select(
            "conversation",
            struct(start.alias("start"), rendered.alias("text")).alias("turn"),
            when(col("role").isin(*self.trained_roles), span).alias("span"),
        )
        conversations = turns_with_offsets.groupBy("conversation").agg(
            array_join(sort_array(collect_list("turn"))["text"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        return conversations.select("conversation.*", "formatted", "loss_spans")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            header = substring_index(rendered, self.divider, 1)
            role = substr(header, lit(len(self.start) + 1))
            text = substring_index(rendered, self.divider, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return an array of the unescaped texts covered by the loss spans."""

        def extract_span(data: Column, span: Column) -> Column:
            return self.unescape(
                data.substr(span["start"] + 1, span["length"]).cast("string")
            )

        as_bytes = formatted.cast("binary")
        return let(
            as_bytes,
            lambda data: transform(spans, lambda span: extract_span(data, span)),
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        for token in ("&#", *self.control):
            text = replace(
                text, lit(token), lit(_to_char_reference(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for character in (*sorted({token[0] for token in self.control}), "&"):
            text = replace(text, lit(_to_char_reference(character)), lit(character))
        return text


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"
