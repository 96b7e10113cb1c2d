"""Approximate matching of symbol sequences by edit distance, run within a single task.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each
step emits the current symbol, then advances or stays based on a random bit hashed from the step and
the symbol. Walks over similar strings resynchronize after an edit, so a small edit distance maps to
a small Hamming distance. Sampling a few positions of the embedding then gives a locality-sensitive
hashing (LSH) key (Zhang and Zhang, 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_POSITIONS_PER_KEY = 4
_KEYS_PER_WALK = 16
_CALIBRATION_PAIRS = 400
_MAX_WALKS = 1024


@dataclass(frozen=True)
class Sketcher:
    """Computes LSH keys for fixed-length windows by sampling positions of independent CGK walks.

    Symbols are non-zero 32-bit hashes. The embedding is zero-padded once a walk exits its window.
    """

    coins: np.ndarray
    places: np.ndarray

    @classmethod
    def random(cls, length: int, num_walks: int) -> "Sketcher":
        """Create random walks of ``2 * length`` steps, the expected number to traverse a window."""
        rng = np.random.default_rng([length, num_walks])
        multipliers = (
            rng.integers(1 << 32, size=(2 * length, num_walks, 1), dtype=np.uint32) | 1
        )
        sample_positions = rng.integers(
            2 * length, size=(_POSITIONS_PER_KEY, num_walks * _KEYS_PER_WALK)
        )
        return cls(multipliers, sample_positions)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as an array of symbols indexed by step, walk and window."""
        padded = np.pad(windows, ((0, 0), (0, 1)))
        position = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (self.coins.shape[1], 1)
        )
        embedding = np.empty((len(self.coins), *position.shape), np.uint32)
        for symbols, multipliers in zip(embedding, self.coins):
            padded.take(position, out=symbols, mode="clip")
            position += symbols * multipliers >> 31
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, with one row per window and one column per repetition."""
        embedding = self.embed(windows)
        repetitions = np.arange(self.places.shape[1])
        keys = repetitions.astype(np.uint64)[:, None]
        for steps in self.places:
            sampled = embedding[steps, repetitions // _KEYS_PER_WALK]
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + sampled
        return keys.T


@lru_cache(maxsize=1024)
def calibrated(length: int, edits: int, recall: float) -> Sketcher:
    """Return a sketcher with enough walks to reach ``recall`` at an edit distance of ``edits``."""
    rng = np.random.default_rng([length, edits])
    symbols = rng.integers(
        1, 1 << 32, (2, _CALIBRATION_PAIRS, length + edits), np.uint32
    )
    # Edit operations: 1 = substitute the symbol, 2 = insert before it, 3 = delete it.
    edit_ops = np.zeros(symbols.shape[1:], int)
    edit_positions = rng.random((_CALIBRATION_PAIRS, length)).argsort(axis=1)[:, :edits]
    np.put_along_axis(
        edit_ops, edit_positions, rng.integers(1, 4, edit_positions.shape), axis=1
    )
    keep_mask = np.stack(
        [(edit_ops == 1) | (edit_ops == 2), edit_ops % 2 == 0], axis=2
    ).reshape(len(edit_ops), -1)
    keep_indices = np.argsort(~keep_mask, axis=1, kind="stable")[:, :length]
    mutated = np.take_along_axis(
        np.stack(symbols, axis=2).reshape(keep_mask.shape), keep_indices, axis=1
    )

    num_walks = 2
    while num_walks <= _MAX_WALKS:
        sketcher = Sketcher.random(length, num_walks)
        has_collision = (
            sketcher.keys(symbols[1, :, :length]) == sketcher.keys(mutated)
        ).any(axis=1)
        if has_collision.mean() >= recall:
            return sketcher
        num_walks *= 2
    raise ValueError(
        f"recall {recall} is out of reach for {edits} edits in {length} symbols"
    )


def find_closest_passage(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edit_distance, start, end)`` for the passage of ``text`` closest to ``pattern``."""
    start, misaligned = divmod(text.tobytes().find(pattern.tobytes()), text.itemsize)
    if start >= 0 and not misaligned:
        return 0, start, start + len(pattern)
    distance, end = _find_best_match_end(pattern.tolist(), text.tolist())
    return (
        distance,
        end
        - _find_best_match_end(pattern[::-1].tolist(), text[:end][::-1].tolist())[1],
        end,
    )


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match, preferring the earliest on ties.

    Uses Myers's bit-parallel algorithm (1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
