"""Tests for batched Viterbi tokenization against SentencePiece and brute-force segmentation."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from propensity.llm import batches, jobs
from propensity.llm.pieces import (
    DEFAULT_MODEL,
    MEMORY_BYTES,
    TokenizerCache,
    PieceTokenizer,
)
from propensity.llm.viterbi import NO_PIECE, Segmenter, code_points, no_verdicts
from propensity.sources.tables import local_table, read_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import column, collect_records, read_table_records

# Appending these bytes to a model file sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def tokenizer(model):
    return PieceTokenizer(model)


def test_document_token_ids_match_sentencepiece_and_round_trip(spark, corpus, library):
    texts = [row["text"] or "" for row in read_table_records(corpus, "documents")]
    docs = with_conflicting_columns(
        read_table(spark, corpus, "documents"), "token_ids", "n_tokens"
    )
    actual = collect_records(jobs.tokenize_documents(docs))
    assert sorted(column(actual, "token_ids")) == sorted(library.encode(texts))
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )


def test_concatenated_pieces_and_character_runs_match_sentencepiece(tokenizer, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(i).replace("▁", " ") for i in range(library.piece_size())
    ]
    runs = [char * n for char in " \n=-*a😀" for n in range(1, 40)]
    texts = [
        "".join(rng.choices(pieces + runs * 40, k=6)) for _ in range(2000)
    ] + pieces
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("budget", [0, 10_000, MEMORY_BYTES])
def test_word_cache_is_bounded_and_does_not_change_ids(
    tokenizer, library, monkeypatch, budget
):
    monkeypatch.setattr("propensity.llm.pieces.MEMORY_BYTES", budget)
    cache = TokenizerCache()
    for texts in [
        [prose(1)],
        [prose(1)],
        [""],
        *([prose(i), "漢 😀"] for i in range(8)),
    ]:
        assert tokenizer.encode_batch(
            pa.array(texts), cache
        ).to_pylist() == library.encode(texts)
        assert cache.words.nbytes + cache.ids.nbytes <= budget
    assert bool(len(cache.words)) == bool(budget)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "word", "-=-"])
def test_long_run_is_split_into_short_words_without_changing_ids(
    tokenizer, library, unit
):
    text = f"so{unit * 100_001}ing"
    characters = code_points(library.normalize(text))
    bounds = tokenizer._segmenter.word_bounds(
        characters, np.array([0, len(characters)])
    )
    assert np.diff(bounds).max() < 200
    assert tokenizer.encode_batch(pa.array([text])).to_pylist() == [
        library.encode(text)
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text()))
def test_arbitrary_text_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert tokenizer.decode_batch(ids) == [text.replace("▁", " ") for text in texts]


def test_unigram_segmentation_scores_at_least_as_high_as_sentencepiece(
    model, sample_dir
):
    reference = SentencePieceProcessor(model_proto=model + UNIGRAM_MODEL_TYPE_BYTES)
    texts = [
        row["text"] or "" for row in read_table_records(sample_dir, "documents")[:100]
    ]
    actual = (
        PieceTokenizer(model + UNIGRAM_MODEL_TYPE_BYTES)
        .encode_batch(pa.array(texts))
        .to_pylist()
    )
    assert reference.decode(actual) == texts
    for ids, reference_ids in zip(actual, reference.encode(texts), strict=True):
        assert sum(map(reference.get_score, ids)) >= sum(
            map(reference.get_score, reference_ids)
        )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-20, -1)),
    st.lists(st.text("ab", min_size=1, max_size=9), min_size=1),
)
def test_viterbi_score_matches_brute_force_optimum(multi_char_scores, words):
    scores = {"a": -5, "b": -7} | multi_char_scores

    def get_best_score(word):
        prefixes = [piece for piece in scores if word.startswith(piece)]
        return max(
            (scores[piece] + get_best_score(word[len(piece) :]) for piece in prefixes),
            default=0,
        )

    bounds = batches.offsets(list(map(len, words)))
    segmenter = Segmenter(list(scores), list(scores.values()), is_bpe=False)
    characters = code_points("".join(words))
    ids_per_word = np.split(
        segmenter.segment(characters, bounds, no_verdicts()), bounds[1:-1]
    )
    for word, ids in zip(words, ids_per_word, strict=True):
        pieces = [list(scores)[i] for i in ids if i != NO_PIECE]
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (
            word,
            get_best_score(word),
        )


def test_decodes_control_and_invalid_ids_safely(spark, tokenizer, library):
    ids_with_bos_eos = [1, *library.encode("a <s>"), 2]
    lead_byte_id = library.piece_to_id("<0xC3>")
    invalid_ids = [library.unk_id(), -1, None, 10**6, lead_byte_id]
    df = local_table(
        spark, zip([None, ids_with_bos_eos, invalid_ids]), "ids array<int>"
    )
    texts = [text for (text,) in df.select(tokenizer.decode(df.ids)).collect()]
    assert texts == ["", "a <s>", "�" * 5]


def test_chunks_are_bounded_without_splitting_texts():
    chunks = batches.iter_chunks(
        pa.array(["ab", None, "cd", "longer", "e", "f"]), size=4
    )
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["ab", None, "cd"],
        ["longer"],
        ["e", "f"],
    ]
