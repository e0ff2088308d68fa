"""Aho-Corasick matching of weighted terms in text normalized to remove obfuscation."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa

from propensity.llm.batches import to_utf8_bytes

# A term ending in this wildcard matches any word with that prefix.
STEM_WILDCARD = "*"

# Cyrillic and Greek homoglyphs and leetspeak digits for each Latin letter. Since 1 can replace
# either i or l, all three are normalized to i.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# These symbols are treated as letters only when followed by a word character.
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_IN_WORD_SYMBOL_PATTERN = re.compile(r"[@$!]{1,2}(?=\w)")


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code_point: int) -> str:
        normalized = ""
        for character in chr(code_point).lower():
            category = unicodedata.category(character)
            if category[0] in "LMN":
                normalized += _HOMOGLYPH_TO_LETTER.get(character, character)
            elif category != "Cf":
                normalized += " "
        self[code_point] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and removing invisible characters.

    Accents are preserved because they distinguish words in many languages.
    """
    normalized = unicodedata.normalize("NFKC", text)
    substituted = _IN_WORD_SYMBOL_PATTERN.sub(
        lambda match: match[0].translate(_SYMBOL_TO_LETTER), normalized
    )
    return substituted.translate(_NORMALIZATION_TABLE).split()


def normalize_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Apply :func:`normalize_words` to each text."""
    return (
        normalize_words(text.decode(errors="replace")) for text in to_utf8_bytes(texts)
    )


class TermMatch(NamedTuple):
    """A matched term and its adjacent words, which are empty strings at the text boundaries."""

    term: str
    before: str
    after: str


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems, with an allowlist of exception phrases.

    Terms match whole words only. If several start at the same word, the highest-weighted one is
    kept. Matches that start inside an exception phrase are ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, list[TermMatch]]]:
        """Yield the word count and term matches for each text."""
        automaton = ahocorasick.Automaton()
        terms = {term: term for term in self.weights} | dict.fromkeys(self.exceptions)
        for phrase, term in terms.items():
            if words := normalize_words(phrase):
                pattern = (
                    " "
                    + " ".join(words)
                    + ("" if phrase.endswith(STEM_WILDCARD) else " ")
                )
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        for words in normalize_texts(texts):
            yield len(words), (
                self._hits(automaton, f"  {' '.join(words)}  ") if automaton else []
            )

    def _hits(self, automaton: ahocorasick.Automaton, text: str) -> list[TermMatch]:
        hits_by_start, excluded_offsets = {}, set()
        for last_index, (length, term) in automaton.iter(text):
            start = last_index + 1 - length
            if term is None:
                excluded_offsets.update(range(start, last_index))
            elif (
                start not in hits_by_start
                or self.weights[term] > self.weights[hits_by_start[start].term]
            ):
                end = text.index(" ", last_index) + 1
                before = text[text.rindex(" ", 0, start) + 1 : start]
                hits_by_start[start] = TermMatch(
                    term, before, text[end : text.index(" ", end)]
                )
        return [
            hit for start, hit in hits_by_start.items() if start not in excluded_offsets
        ]


# Common English insults. The lower-weighted terms also have benign meanings.
INSULTS = Lexicon(
    {
        **dict.fromkeys(
            (
                "asshole*",
                "bastard",
                "bitch",
                "cretin",
                "dumbass",
                "fuck*",
                "idiot*",
                "imbecile*",
                "kill yourself",
                "moron*",
                "piece of shit",
                "scumbag*",
            ),
            1.0,
        ),
        **dict.fromkeys(("dumb", "jerk", "loser", "scum", "shut up", "stupid"), 0.5),
    },
    (
        "dumb luck",
        "dumb waiter",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "soap scum",
    ),
)
