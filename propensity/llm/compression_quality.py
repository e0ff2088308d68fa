"""Text quality classifier that compares compressed sizes under two zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, octet_length, try_divide, when

from propensity.functions.draws import uniform_draw
from propensity.llm.batches import map_chunks, to_utf8_bytes
from propensity.llm.labels import Calibration
from propensity.llm.text import text_or_empty

COMPRESSION_LEVEL = 3
# A compressor soon relies more on the preceding text than on its dictionary. Compressing in
# independent blocks makes the end of a long text contribute as much signal as the start.
BLOCK_BYTES = 256

# Segment size (k) and dmer size (d) for dictionary training. Fixing them skips a parameter search.
_SEGMENT_BYTES, _PROBE_BYTES = 200, 8
_MIN_DICTIONARY_BYTES = 16 * BLOCK_BYTES
_MAX_EXAMPLE_BYTES = 16 * 1024
# Smoothing term added to each text's length, to damp small size differences in very short texts.
_PRIOR_BYTES = 64
# At this block size, prose does not compress below this ratio, but repetitive text does.
_PROSE_RATIO = 0.5


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries trained on low- and high-quality text, plus a calibration curve for scoring.

    The main feature is the compressed size with the low-quality dictionary minus the size with the
    high-quality one, per byte of text. Repetitive text compresses well with either and shows almost
    no difference, so a second feature measures how much better than prose the text compresses.
    """

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        sample: DataFrame,
        dictionary_bytes: int = 110 * 1024,
        max_examples: int = 2000,
    ) -> CompressionClassifier:
        """Fit the classifier on a ``labelled_sample`` in which label 1 means high-quality text.

        Half the texts are held out for calibration, so the curve is fitted on text the dictionaries
        have not seen. Each dictionary is trained on at most ``max_examples`` complete texts of up
        to 16 KB from the other half. Both share a target size, limited by the class with less
        data. A class with no examples gets an empty dictionary.
        """
        draw = uniform_draw("dictionary", 0, "text")
        train_df = sample.where(
            (draw < 0.5) & (octet_length("text") <= _MAX_EXAMPLE_BYTES)
        )
        class_counts = dict(train_df.groupBy("label").count().collect())
        class_blocks = []
        for label in (0, 1):
            # Pre-filter to the lowest draws so that each task sends few texts to the top-N sort.
            is_candidate = draw * class_counts.get(label, 0) < max_examples
            texts = train_df.where((col("label") == label) & is_candidate).select(
                "text"
            )
            examples = texts.orderBy(draw).limit(max_examples).toArrow()["text"]
            class_blocks.append(
                list(
                    dict.fromkeys(
                        chain.from_iterable(map(_split_blocks, to_utf8_bytes(examples)))
                    )
                )
            )
        size = min(
            dictionary_bytes, *[sum(map(len, blocks)) // 2 for blocks in class_blocks]
        )
        dictionaries = tuple(
            _train_dictionary(blocks, max(size, _MIN_DICTIONARY_BYTES))
            for blocks in class_blocks
        )
        features = _compression_features(col("text"), dictionaries)
        return cls(dictionaries, Calibration.fit(sample.where(draw >= 0.5), features))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that the text is high quality.

        The score depends only on the full text, so duplicates get the same score. Null and empty
        texts have no training value and score zero. Empty input produces empty output.
        """
        probability = self.calibration.probability(
            _compression_features(text_or_empty(text), self.dictionaries)
        )
        return docs.withColumn(
            "score", when(text_or_empty(text) != "", probability).otherwise(0.0)
        )


def _split_blocks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    )


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    """Train a dictionary, or return the concatenated blocks if they fit within ``size`` bytes."""
    if sum(map(len, blocks)) <= size:
        return b"".join(blocks)
    settings = {"k": _SEGMENT_BYTES, "d": _PROBE_BYTES, "level": COMPRESSION_LEVEL}
    return zstandard.train_dictionary(size, blocks, **settings).as_bytes()


def _compression_features(
    text: Column, dictionaries: tuple[bytes, bytes]
) -> list[Column]:
    sizes = map_chunks(
        text,
        partial(_sizes, dictionaries=dictionaries),
        "raw long, bad long, good long",
    )
    bad_size, good_size = sizes["bad"], sizes["good"]
    ratio = try_divide(least(bad_size, good_size), sizes["raw"])
    return [
        (bad_size - good_size) / (sizes["raw"] + _PRIOR_BYTES),
        least(ratio, lit(_PROSE_RATIO)),
    ]


def _sizes(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> list[tuple[int, int, int]]:
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        )
        for data in dictionaries
    ]
    return [
        (
            len(text),
            *(
                sum(map(len, map(compressor.compress, _split_blocks(text))))
                for compressor in compressors
            ),
        )
        for text in to_utf8_bytes(texts)
    ]
