"""SentencePiece encoding and decoding for columns and DataFrames."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from propensity.functions.literals import unique_column_name
from propensity.llm.batches import (
    to_list_array,
    map_chunks,
    offsets,
    iter_chunks,
    to_utf8_bytes,
)
from propensity.llm.text import text_or_empty
from propensity.llm.viterbi import NO_PIECE, Segmenter, code_points, no_verdicts

DEFAULT_MODEL = "piece_bpe_32k.model"
# Per-task cache limit. The cache keeps the first words seen, which tend to include frequent ones.
MEMORY_BYTES = 16 * 1024 * 1024

_SPACE_MARK = "▁"
# Segmentation needs more memory per byte than other array operations, so it uses smaller chunks.
_CHUNK_SIZE = 768 * 1024
# Protobuf field numbers and enum values in the model file.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2


@dataclass
class TokenizerCache:
    """Segmentation results reused across batches: words, their token ids and piece-pair checks."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.large_binary()))
    ids: pa.ListArray = field(
        default_factory=lambda: pa.array([], pa.list_(pa.int32()))
    )
    verdicts: np.ndarray = field(default_factory=no_verdicts)


class PieceTokenizer:
    """Unigram or BPE tokenizer. SentencePiece loads and normalises; ``Segmenter`` segments."""

    def __init__(self, model: bytes):
        model_type = _read_model_type(model)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models cut words into pieces")
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.piece_size())
        pieces = [""] * len(ids)
        piece_bytes = [b""] * len(ids)
        self._byte_ids = np.full(256, processor.unk_id(), np.int32)
        for i, piece in enumerate(processor.id_to_piece(list(ids))):
            if processor.is_byte(i):
                piece_bytes[i] = bytes.fromhex(
                    piece.removeprefix("<0x").removesuffix(">")
                )
                self._byte_ids[piece_bytes[i][0]] = i
            elif processor.is_unknown(i):
                piece_bytes[i] = "�".encode()
            elif not processor.is_control(i):
                piece_bytes[i] = piece.replace(_SPACE_MARK, " ").encode()
                pieces[i] = "" if processor.is_unused(i) else piece
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._prefix = b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        self._segmenter = Segmenter(
            pieces, [processor.get_score(i) for i in ids], model_type == _BPE
        )

    @classmethod
    def load(cls, path: str | None = None) -> PieceTokenizer:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The model is serialised with the tasks, so executors do not need a copy of the file.
        """
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without BOS/EOS. Null or empty text yields no ids.

        Strings such as ``<s>`` are treated as plain text. Out-of-vocabulary characters fall back
        to UTF-8 bytes, which map to the unknown id if the model has no byte pieces. Rows are
        encoded independently.
        """
        return map_chunks(coalesce(text, lit("")), self.encode_batch, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Returns the normalised text, with the space marker U+2581 replaced by a space. Control ids
        are skipped. Unknown, null and out-of-range ids and invalid UTF-8 bytes decode to U+FFFD.
        """
        ids = coalesce(ids, array().cast("array<int>"))
        return map_chunks(ids, self.decode_batch, "string")

    def tokenize(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text with ``token_ids`` and ``round_trip`` (whether they decode back to it).

        Use this for a full corpus: tasks stream ids out in chunks, and one Python worker both
        encodes and decodes. Duplicate rows get the same ids. Empty input produces empty output.
        """
        temp_text_col = unique_column_name("text", docs.columns)
        prepared_docs = docs.withColumn(temp_text_col, text_or_empty(text)).drop(
            text, "token_ids", "round_trip"
        )
        added_fields = StructType.fromDDL("token_ids array<int>, round_trip boolean")

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = TokenizerCache()
            for batch in batches:
                passthrough = batch.drop_columns(temp_text_col)
                start = 0
                for texts in iter_chunks(batch[temp_text_col], _CHUNK_SIZE):
                    ids = self.encode_batch(texts, cache)
                    round_trip = pc.equal(
                        pa.array(self.decode_batch(ids), texts.type), texts
                    )
                    output_batch = passthrough.slice(start, len(texts)).append_column(
                        "token_ids", ids
                    )
                    yield output_batch.append_column("round_trip", round_trip)
                    start += len(texts)

        return prepared_docs.mapInArrow(
            tokenize_partition,
            StructType([*prepared_docs.drop(temp_text_col).schema, *added_fields]),
        )

    def encode_batch(
        self, texts: pa.Array, cache: TokenizerCache | None = None
    ) -> pa.ListArray:
        """Arrow version of :meth:`encode`. Each distinct uncached word is segmented once."""
        normalized = [
            self._model.normalize(text.decode(errors="replace"))
            for text in to_utf8_bytes(texts)
        ]
        characters = code_points("".join(normalized))
        text_offsets = offsets(list(map(len, normalized)))
        word_offsets = self._segmenter.word_bounds(characters, text_offsets)
        buffers = [
            None,
            pa.py_buffer(word_offsets * characters.itemsize),
            pa.py_buffer(characters),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        ids_by_word = self._recall_or_search(
            words.dictionary, cache or TokenizerCache()
        ).take(words.indices)
        first_word_indices = word_offsets.searchsorted(text_offsets)
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[first_word_indices]
        )

    def decode_batch(self, ids: pa.ListArray) -> list[str]:
        """Arrow version of :meth:`decode`."""
        flat_ids = ids.flatten().fill_null(NO_PIECE).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._model.unk_id(),
        )
        data, byte_offsets = _get_bytes_and_offsets(self._spellings.take(flat_ids))
        byte_offsets = byte_offsets[offsets(ids.value_lengths().to_numpy())]
        return [
            data[start:end]
            .tobytes()
            .removeprefix(self._prefix)
            .decode(errors="replace")
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]

    def _recall_or_search(self, words: pa.Array, cache: TokenizerCache) -> pa.ListArray:
        indices = pc.index_in(words, cache.words).fill_null(-1).to_numpy()
        is_cache_miss = indices < 0
        uncached_words = words.filter(is_cache_miss)
        ids = pa.concat_arrays(
            [cache.ids, self._search(uncached_words, cache.verdicts)]
        )
        indices = np.where(
            is_cache_miss, len(cache.words) + np.cumsum(is_cache_miss) - 1, indices
        )
        if cache.words.nbytes + uncached_words.nbytes + ids.nbytes <= MEMORY_BYTES:
            cache.words, cache.ids = (
                pa.concat_arrays([cache.words, uncached_words]),
                ids,
            )
        return ids.take(indices)

    def _search(self, words: pa.Array, pair_cache: np.ndarray) -> pa.ListArray:
        data, word_offsets = _get_bytes_and_offsets(words)
        characters = data.view("<u4")
        word_offsets = word_offsets // characters.itemsize
        pieces = self._segmenter.segment(characters, word_offsets, pair_cache)
        is_unknown = pieces == self._segmenter.unknown
        unknown_chars = characters[is_unknown]
        n_ids = (pieces != NO_PIECE).astype(np.int64)
        n_ids[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(pieces, n_ids)
        fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self._segmenter.unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_list_array(ids, offsets(n_ids)[word_offsets])


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not be sliced."""
    _, offsets_buffer, data = values.cast(pa.large_binary()).buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, byte_offsets[-1]), byte_offsets


def _read_model_type(model: bytes) -> int:
    """Parse the model type from the protobuf, since SentencePiece does not expose it."""
    model_type = _UNIGRAM
    for field_number, spec in _fields(model):
        if field_number == _TRAINER_SPEC:
            model_type = dict(_fields(spec)).get(_MODEL_TYPE, model_type)
    return model_type


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a Protocol Buffers message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, shift = 0, 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
