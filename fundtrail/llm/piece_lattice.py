"""Subword tokenization using suffix-array matching.

Words are concatenated and their suffixes sorted. Two binary searches per piece find the range of all its
occurrences, each of which is a lattice edge from its start to its end position. Edges are sorted by position
and relaxed in that order, recording at each position the last piece of the encoding that ends there.
"""

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fundtrail.llm.piece_vocabulary import PieceVocabulary

# No piece contains this character, so matches cannot cross word boundaries.
_SEPARATOR = "\0"
_MAX_CHARACTER = "\U0010ffff"
# Subtracted from the minimum piece score to score an unknown character in a unigram model.
_UNKNOWN_PENALTY = 10.0

# Lattice edges as (start, end, piece). The piece is empty for an out-of-vocabulary character.
Edges = Iterable[tuple[int, int, str]]


class PieceMatcher:
    """A vocabulary indexed for piece lookup. Each task creates one instance and reuses it for all words."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        pieces = sorted(vocabulary.ids)
        self._longest = max(map(len, pieces))
        self._least_suffixes = np.array(pieces)
        self._greatest_suffixes = np.array(
            [piece.ljust(self._longest, _MAX_CHARACTER) for piece in pieces]
        )
        self._pieces = np.array([*pieces, ""], object)
        self._lengths = np.array([*map(len, pieces), 1])
        self._stay_apart = lru_cache(1 << 17)(vocabulary.stay_apart)

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids for each word."""
        text = _SEPARATOR.join(words)
        relax = (
            self._relax_by_score
            if self._vocabulary.parts is None
            else self._relax_by_merges
        )
        last_pieces = relax(self._edges(text), len(text))

        piece_ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids
        reversed_ids, cumulative_counts, pos = [], [0], len(text)
        for word in reversed(words):
            start = pos - len(word)
            while pos > start:
                if piece := last_pieces[pos]:
                    reversed_ids.append(piece_ids[piece])
                    pos -= len(piece)
                else:
                    pos -= 1
                    reversed_ids.extend(
                        byte_ids[byte] for byte in reversed(text[pos].encode())
                    )
            cumulative_counts.append(len(reversed_ids))
            pos -= len(_SEPARATOR)
        offsets = len(reversed_ids) - np.array(cumulative_counts[::-1], np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(reversed_ids[::-1], pa.int32())
        )

    def _edges(self, text: str, window_size: int = 1 << 16) -> Edges:
        """Return all piece occurrences ordered by start position, longest first, indexing one window at a time."""

        def get_window_edges(offset: int) -> Edges:
            n_positions = min(window_size, len(text) - offset)
            starts, pieces = self._occurrences(
                text[offset : offset + n_positions + self._longest], n_positions
            )
            order = np.argsort(starts * self._longest - self._lengths[pieces])
            starts = starts[order] + offset
            pieces = pieces[order]
            return zip(
                memoryview(starts),
                memoryview(starts + self._lengths[pieces]),
                self._pieces[pieces].tolist(),
            )

        return chain.from_iterable(
            map(get_window_edges, range(0, len(text), window_size))
        )

    def _occurrences(
        self, text: str, n_positions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find pieces starting in the first `n_positions` characters. Suffixes are truncated to the max piece length."""
        code_points = np.frombuffer(
            text.ljust(n_positions + self._longest, _SEPARATOR).encode("utf-32-le"),
            "<u4",
        )
        suffixes = (
            sliding_window_view(code_points, self._longest)[:n_positions]
            .copy()
            .view(f"<U{self._longest}")
            .ravel()
        )
        suffix_array = np.argsort(suffixes)
        sorted_suffixes = suffixes[suffix_array]
        lower_bounds = np.searchsorted(sorted_suffixes, self._least_suffixes, "left")
        counts = (
            np.searchsorted(sorted_suffixes, self._greatest_suffixes, "right")
            - lower_bounds
        )

        pieces = np.repeat(np.arange(len(counts)), counts)
        starts = suffix_array[
            np.arange(len(pieces))
            + np.repeat(lower_bounds - (np.cumsum(counts) - counts), counts)
        ]
        unknown_starts = np.flatnonzero(
            np.bincount(starts[self._lengths[pieces] == 1], minlength=n_positions) == 0
        )
        return np.append(starts, unknown_starts), np.append(
            pieces, np.full(len(unknown_starts), len(counts))
        )

    def _relax_by_merges(self, edges: Edges, length: int) -> list[str]:
        """Find the BPE encoding: the unique path where no merge would cross a boundary between adjacent pieces."""
        last_pieces = [""] * (length + 1)
        is_valid_pair = self._stay_apart
        for start, end, piece in edges:
            if (
                not last_pieces[end]
                and piece
                and (
                    not (prev_piece := last_pieces[start])
                    or is_valid_pair(prev_piece, piece)
                )
            ):
                last_pieces[end] = piece
        return last_pieces

    def _relax_by_score(self, edges: Edges, length: int) -> list[str]:
        """Find the unigram encoding: the path with the highest total score (Viterbi)."""
        scores = self._vocabulary.scores
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        last_pieces = [""] * (length + 1)
        best_scores = [0.0] + [-math.inf] * length
        for start, end, piece in edges:
            if (
                path_score := best_scores[start] + scores.get(piece, unknown_score)
            ) > best_scores[end]:
                best_scores[end], last_pieces[end] = path_score, piece
        return last_pieces
