"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensity.sources.tables import local_table

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Synthetic insults, so they cannot already be in a seed lexicon.
TOXIC_TERMS = ("zorgnab", "zorgwit", "zorgfum", "quaxxy")

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_rate _report _rest _row _salt _stays _text _text_hash _their_doc_id _their_source a.b best "
    "bucket digest doc fingerprint folder holder key label n name rank row token weight wording"
).split()

_SYLLABLES = "ba de fi go hu ja ke mo nu pa ré si to vü we".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_TERMS))
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    long_text = prose(1, 30_000)
    return [
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "one two",
            "ONE  two",
            "Été ÉTÉ été",
        ),
        *("no break here\x1c\x85", "\U0001f697 \x00 漢字かな ￿", "a b c d e " * 9),
        *(
            "Same line.\nSame line.\n\n \nSame line.\r\n",
            "ab c",
            "a bc",
            "abc",
            "x" * 3000,
        ),
        *(long_text, long_text + " more", long_text.replace("\n", "\n\n")),
    ]


def edge_case_documents() -> list[dict]:
    """Return clean, low-quality and toxic rows, with ties, duplicates and nulls in every column."""
    texts = [insulting(i) if i % 4 == 0 else prose(i) for i in range(160)]
    texts = [
        text.replace(" ", "### ") if i % 5 == 1 else text
        for i, text in enumerate(texts)
    ]
    rows = [
        {"doc_id": i, "text": text, "source": [None, "a", "B", "é", "a", "a"][i % 6]}
        for i, text in enumerate([*texts, *edge_case_texts(), *[texts[2]] * 40])
    ]
    rows += [rows[3], rows[3], rows[5] | {"text": prose(999)}, rows[2] | {"doc_id": -5}]
    rows += [{"text": texts[7]}, {"text": prose(998)}, {"text": prose(998)}, {}]
    return [dict.fromkeys(DOCUMENTS_SCHEMA.names) | row for row in rows]


def edge_case_labels() -> list[dict]:
    rows = [
        {"doc_id": i, "quality": int(i % 5 != 1), "toxic": int(i % 4 == 0)}
        for i in range(140)
    ]
    invalid_rows = [
        {"doc_id": 150},
        {"quality": 1, "toxic": 1},
        {"doc_id": 151, "quality": 9},
    ]
    return [*rows, *rows[:9], *invalid_rows]


def write_corpus(folder: Path, documents: list[dict], labels: list[dict]) -> str:
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], schema)
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return local_table(spark, enumerate(texts), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_cols], lit("mine"))
    )


def assert_conflicting_columns_unchanged(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(lowered(text))


def held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 0


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = lowercase_words(text)
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: Iterable[int], radius: int
) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, by comparing all pairs."""
    unvisited, component_ids = set(fingerprints), {}
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for member in component:
            neighbours = [
                x for x in unvisited if ((x ^ member) % 2**64).bit_count() <= radius
            ]
            unvisited.difference_update(neighbours)
            component += neighbours
        component_ids |= dict.fromkeys(component, component[0])
    return component_ids
