"""Bucket keys such that any two 64-bit fingerprints within Hamming distance 3 share at least one.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4096
codewords. A word's *nearby* codewords are those within distance 4; there are either one or six.
Words that differ in at most two bits share a nearby codeword: the one that an intermediate word
decodes to (Berkovich and El-Qawasmeh, 2000).

A fingerprint is split into three segments. By the pigeonhole principle, three differing bits either

- leave one segment identical and the next differing in at most two bits, so a pair key combines a
  segment with the index of a nearby codeword of the next segment; or
- fall one per segment, so a triple key combines a nearby codeword index from each segment. Words
  one bit apart both have the smaller of their decoded codewords nearby, so larger ones need no key.

Keys are 33 to 36 bits wide, and each fingerprint produces about 48 keys.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# Golay generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each segment. Segments are zero-padded to 23 bits.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def find_nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's nearby codeword indices, nearest first, padded to six with -1."""
    errors = _error_patterns()[_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> _CHECK_BITS, -1)


def generate_bucket_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all bucket keys and their source fingerprints as parallel arrays."""
    segments = _split_segments(fingerprints)
    nearby_indices = [find_nearby_codeword_indices(segment) for segment in segments]
    keys, rows = [], []
    for segment_idx, segment in enumerate(segments):
        next_indices = nearby_indices[(segment_idx + 1) % 3]
        row, col = np.nonzero(next_indices >= 0)
        keys.append(_pair_key(segment_idx, segment[row], next_indices[row, col]))
        rows.append(row)
    mask_a, mask_b, mask_c = (
        (indices >= 0) & (indices <= indices[:, :1]) for indices in nearby_indices
    )
    row, *cols = np.nonzero(
        mask_a[:, :, None, None] & mask_b[:, None, :, None] & mask_c[:, None, None, :]
    )
    keys.append(
        _triple_key(*(indices[row, col] for indices, col in zip(nearby_indices, cols)))
    )
    return np.concatenate(keys), fingerprints[np.concatenate([*rows, row])]


def get_canonical_bucket_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return one shared key per pair within Hamming distance 3, so each pair is processed once."""
    min_segments = _split_segments(np.minimum(left, right))
    max_segments = _split_segments(np.maximum(left, right))
    keys = _triple_key(
        *(
            np.minimum(_decode_codeword_index(x), _decode_codeword_index(y))
            for x, y in zip(min_segments, max_segments)
        )
    )
    for segment_idx, next_idx in enumerate((1, 2, 0)):
        diff_bits = min_segments[next_idx] ^ max_segments[next_idx]
        midpoint = min_segments[next_idx] ^ diff_bits & -diff_bits
        use_pair_key = (min_segments[segment_idx] == max_segments[segment_idx]) & (
            np.bitwise_count(diff_bits) <= 2
        )
        keys = np.where(
            use_pair_key,
            _pair_key(
                segment_idx, min_segments[segment_idx], _decode_codeword_index(midpoint)
            ),
            keys,
        )
    return keys


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]


def _pair_key(
    segment_idx: int, segment: np.ndarray, codeword_idx: np.ndarray
) -> np.ndarray:
    return (segment << _INDEX_BITS | codeword_idx) << 2 | segment_idx


def _triple_key(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return ((first << _INDEX_BITS | second) << _INDEX_BITS | third) << 2 | 3


def _decode_codeword_index(words: np.ndarray) -> np.ndarray:
    return (words ^ _error_patterns()[_syndromes(words), 0]) >> _CHECK_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    return _check_bits()[words >> _CHECK_BITS] ^ words & (1 << _CHECK_BITS) - 1


@cache
def _check_bits() -> np.ndarray:
    """Compute the check bits (low bits) for each codeword index as a polynomial remainder."""
    remainder = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
    for bit in reversed(range(_INDEX_BITS)):
        remainder ^= (remainder >> bit + _CHECK_BITS & 1) * (
            _GENERATOR_POLYNOMIAL << bit
        )
    return remainder


@cache
def _error_patterns() -> np.ndarray:
    """Build the syndrome table of error patterns up to four bits, lowest Hamming weight first."""
    bits = [1 << position for position in range(_WORD_BITS)]
    patterns = np.array(
        [
            sum(error_bits)
            for weight in range(5)
            for error_bits in combinations(bits, weight)
        ]
    )
    patterns = patterns[np.argsort(_syndromes(patterns), kind="stable")]
    syndromes = _syndromes(patterns)
    table = np.full((1 << _CHECK_BITS, 6), -1)
    table[syndromes, np.arange(len(patterns)) - syndromes.searchsorted(syndromes)] = (
        patterns
    )
    return table
