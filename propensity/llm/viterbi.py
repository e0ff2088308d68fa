"""Vectorized Viterbi segmentation of words into subword pieces.

Words of equal length form the rows of a matrix and are processed one character at a time. At each
position, the hashes of the substrings ending there are looked up in the sorted piece hashes, and
the best-scoring piece for each word is stored as a backpointer.

Unigram scores are log probabilities, so the best path is the segmentation. BPE scores only rank
merges, so a piece may follow another only if running BPE on their concatenation would give exactly
those two pieces. This constraint leaves a single path, which is the BPE segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from propensity.llm.batches import offsets

NO_PIECE = -1

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_MERGE_RANK = np.iinfo(np.int32).max
_UNKNOWN_PENALTY = 10.0
_SLOT_BITS = 20
# Words longer than LONG_WORD are searched for split points, in at most _MAX_WINDOWS distinct
# windows of _WINDOW characters.
LONG_WORD, _MAX_WINDOWS, _WINDOW = 16_384, 8, 128


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def no_verdicts() -> np.ndarray:
    """Create an empty cache of which pieces may be adjacent, for use with a single vocabulary."""
    return np.full(2**_SLOT_BITS, -1)


class Segmenter:
    """A subword segmenter over pieces indexed by id. Ids that must never match have an empty piece.

    The extra id ``unknown`` represents any single out-of-vocabulary character.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], is_bpe: bool):
        self.unknown, self.is_bpe = len(pieces), is_bpe
        lengths = np.array([len(piece) for piece in pieces])
        min_score = min(
            score for score, piece in zip(scores, pieces, strict=True) if piece
        )
        self.lengths = np.append(lengths, 1)
        self.scores = np.append(scores, min_score - _UNKNOWN_PENALTY)
        self.longest = int(lengths.max())
        self.powers = _HASH_BASE ** np.arange(self.longest + 1, dtype=np.uint64)
        self.hashes = np.zeros(len(self.lengths), np.uint64)
        self.inner_pairs = np.zeros(2**_SLOT_BITS, bool)
        characters = code_points("".join(pieces))
        piece_groups = [
            (ids, characters[positions])
            for ids, positions in _group_by_length(offsets(lengths))
        ]
        for ids, piece_chars in piece_groups:
            self.hashes[ids] = (piece_chars + np.uint64(1)) @ self.powers[
                : piece_chars.shape[1]
            ][::-1]
            self.inner_pairs[_pair_slots(piece_chars[:, :-1], piece_chars[:, 1:])] = (
                True
            )
        nonempty_ids = np.flatnonzero(lengths)
        self.ids_by_key = nonempty_ids[np.argsort(self.hashes[nonempty_ids])]
        self.keys = self.hashes[self.ids_by_key]
        self.key_endings = np.zeros(2**_SLOT_BITS, bool)
        self.key_endings[_low_bits(self.keys)] = True
        if is_bpe:
            self._find_merges(piece_groups)

    def word_bounds(
        self, characters: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the text boundaries plus those between character pairs that occur in no piece.

        Words thus end at spaces, digits and line breaks, and stay short in scripts without spaces.
        """
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self.inner_pairs[
            _pair_slots(characters[:-1], characters[1:])
        ]
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(bounds) > LONG_WORD):
            is_boundary[
                list(
                    self._safe_cuts(characters, bounds[word_idx], bounds[word_idx + 1])
                )
            ] = True
        return np.flatnonzero(is_boundary)

    def segment(
        self, characters: np.ndarray, bounds: np.ndarray, pair_cache: np.ndarray
    ) -> np.ndarray:
        """Segment the words between ``bounds``; return the piece, if any, ending at each index."""
        pieces = np.empty(len(characters), np.int32)
        for _, positions in _group_by_length(bounds):
            pieces[positions] = self._best_paths(characters[positions], pair_cache)
        return pieces

    def _safe_cuts(self, characters: np.ndarray, start: int, end: int) -> Iterator[int]:
        """Yield split points guaranteed to lie on the best path of a long, repetitive word.

        Unsplit, such a word would be processed in a batch of one. Once the paths to all of a
        window's final positions converge, later input cannot change their common prefix. Results
        are cached, so a repeated window is searched only once.
        """
        step_by_window, pair_cache = {}, no_verdicts()
        while (
            end - start > _WINDOW > self.longest and len(step_by_window) < _MAX_WINDOWS
        ):
            window = characters[start : start + _WINDOW]
            if window.tobytes() not in step_by_window:
                lengths = self.lengths[
                    self._backpointers(window[None], pair_cache)[:, 0]
                ]
                ends = set(range(_WINDOW - self.longest, _WINDOW + 1))
                while len(ends) > 1:
                    ends = ends - {last := max(ends)} | {last - lengths[last]}
                step_by_window[window.tobytes()] = ends.pop()
            if not step_by_window[window.tobytes()]:
                return
            start += step_by_window[window.tobytes()]
            yield start

    def _best_paths(self, words: np.ndarray, pair_cache: np.ndarray) -> np.ndarray:
        backpointers = self._backpointers(words, pair_cache)
        paths = np.full(words.shape, NO_PIECE, np.int32)
        rows = np.arange(len(words))
        ends = np.full(len(words), words.shape[1])
        while len(rows):
            paths[rows, ends - 1] = pieces = backpointers[ends, rows]
            ends = ends - self.lengths[pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return paths

    def _backpointers(self, words: np.ndarray, pair_cache: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass and return the backpointer matrix.

        Entry ``[n, word]`` is the last piece on the best path through the first n characters.
        """
        n_words, word_length = words.shape
        word_indices = np.arange(n_words)
        best_scores = np.zeros((word_length + 1, n_words))
        backpointers = np.full((word_length + 1, n_words), self.unknown)
        # Row k holds the hashes of the last k characters.
        hashes = np.zeros((min(word_length, self.longest) + 1, n_words), np.uint64)
        for end in range(1, word_length + 1):
            max_length = min(end, self.longest)
            hashes[1 : max_length + 1] = hashes[:max_length] * _HASH_BASE + (
                words[:, end - 1] + np.uint64(1)
            )
            lengths = np.arange(1, max_length + 1).repeat(n_words)
            candidates = self._find(hashes[1 : max_length + 1].ravel(), lengths)
            candidates[np.flatnonzero(candidates[:n_words] == NO_PIECE)] = self.unknown
            match_indices = np.flatnonzero(candidates != NO_PIECE)
            pieces = candidates[match_indices]
            prev_indices = (
                end - lengths[match_indices]
            ) * n_words + match_indices % n_words
            path_scores = best_scores.take(prev_indices) + self.scores[pieces]
            if self.is_bpe:
                path_scores[
                    ~self._may_follow(
                        backpointers.take(prev_indices), pieces, pair_cache
                    )
                ] = -np.inf
            score_matrix = np.full((max_length, n_words), -np.inf)
            score_matrix.put(match_indices, path_scores)
            best_indices = score_matrix.argmax(axis=0) * n_words + word_indices
            best_scores[end], backpointers[end] = (
                score_matrix.take(best_indices),
                candidates[best_indices],
            )
        return backpointers

    def _find(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash and length. A prefilter on the low bits rejects most misses."""
        candidates = np.flatnonzero(self.key_endings[_low_bits(hashes)])
        positions = self.keys[:-1].searchsorted(hashes[candidates])
        ids = self.ids_by_key[positions]
        is_match = (self.keys[positions] == hashes[candidates]) & (
            self.lengths[ids] == lengths[candidates]
        )
        pieces = np.full(len(hashes), NO_PIECE)
        pieces[candidates] = np.where(is_match, ids, NO_PIECE)
        return pieces

    def _find_merges(self, piece_groups: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Store each piece's merge rank in ``ranks`` and the pair it merges in ``halves``.

        The pair is found by segmenting the piece's text with shorter pieces. If that takes more
        than two, no merge can produce the piece.
        """
        score_ranks = np.unique(-self.scores, return_inverse=True)[1]
        self.ranks = np.where(self.lengths == 1, -1, _NO_MERGE_RANK)
        self.halves = np.zeros((len(self.lengths), 2), np.int32)
        for ids, piece_chars in piece_groups:
            paths = self._best_paths(piece_chars, no_verdicts())
            is_merge = (paths != NO_PIECE).sum(axis=1) == 2
            merged_ids, paths = ids[is_merge], paths[is_merge]
            self.halves[merged_ids] = paths[paths != NO_PIECE].reshape(-1, 2)
            self.ranks[merged_ids] = score_ranks[merged_ids]

    def _may_follow(
        self, left: np.ndarray, right: np.ndarray, pair_cache: np.ndarray
    ) -> np.ndarray:
        """Memoize :meth:`_stay_apart`. Each cache entry is packed as ``pair_key << 1 | result``."""
        pair_keys = left * np.int64(len(self.lengths)) + right
        slots = _pair_slots(left, right)
        entries = pair_cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = 2 * pair_keys[misses] + self._stay_apart(
                left[misses], right[misses]
            )
            pair_cache[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE would keep each pair of adjacent pieces separate.

        Undoes their merges in reverse order, looking for an earlier merge across the boundary.
        """
        is_valid = self.ranks[right] != _NO_MERGE_RANK
        active = np.flatnonzero(is_valid)
        left = left[active]
        right = right[active]
        rank_limit = _NO_MERGE_RANK
        while len(active):
            pair_lengths = self.lengths[left] + self.lengths[right]
            pair_hashes = (
                self.hashes[left] * self.powers[self.lengths[right]]
                + self.hashes[right]
            )
            merged_ids = self._find(pair_hashes, pair_lengths)
            would_merge = (merged_ids != NO_PIECE) & (
                self.ranks[merged_ids] < rank_limit
            )
            is_valid[active[would_merge]] = False
            is_unresolved = ~would_merge & (pair_lengths > 2)
            active = active[is_unresolved]
            left = left[is_unresolved]
            right = right[is_unresolved]
            # Merges of equal rank are applied left to right.
            left_is_later = self.ranks[left] > self.ranks[right]
            rank_limit = np.where(
                left_is_later, self.ranks[left], self.ranks[right] + 1
            )
            left = np.where(left_is_later, self.halves[left, 1], left)
            right = np.where(left_is_later, right, self.halves[right, 0])
        return is_valid


def _group_by_length(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and character position matrix for each length, shortest first."""
    lengths = np.diff(bounds)
    for length in np.unique(lengths[lengths > 0]):
        word_indices = np.flatnonzero(lengths == length)
        yield word_indices, bounds[word_indices, None] + np.arange(length)


def _low_bits(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64) & (2**_SLOT_BITS - 1)


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _low_bits(first * np.int64(0x9E3779B1) + second)
