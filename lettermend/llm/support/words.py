"""Vectorized word tokenization and character n-gram hashing, with no per-token Python objects."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lettermend.llm.support.arrays import (
    from_blobs,
    splitmix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_blobs,
)

_PUNCTUATION = r"[^\pL\pN\pM ]+"
# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"
_SPACE = ord(" ")
# Translation table that maps non-alphanumeric ASCII to a space and leaves other bytes unchanged.
_ASCII_SEPARATOR_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else _SPACE for code in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts. Per-word operations run on ``vocabulary``.

    ``codes`` holds the vocabulary index of each token, and ``offsets`` marks the text boundaries.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        data, offsets = from_blobs(self.vocabulary)
        byte_hashes = splitmix64(concat_ranges(0, np.diff(offsets)) << 8 | data)
        return splitmix64(segment_sums(byte_hashes, offsets, np.uint64))[self.codes]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty tokens and per-text offsets."""
    token_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(token_lists.flatten(), "")
    return (
        token_lists.flatten().filter(non_empty),
        sizes_to_offsets(np.asarray(non_empty))[token_lists.offsets.to_numpy()],
    )


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the tokens."""
    tokens, offsets = split_on_whitespace(texts)
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def tokenize_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens.

    Regexes are slow on full texts, so they are only applied to the distinct non-ASCII characters.
    """
    data, offsets = from_blobs(pc.utf8_lower(texts))
    char_starts = np.flatnonzero(data >= 0xC0)
    char_sizes = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    encoded_chars = to_blobs(
        data[data > 0x7F], sizes_to_offsets(char_sizes)
    ).dictionary_encode()
    distinct_chars = encoded_chars.dictionary.cast(pa.string())
    codes = encoded_chars.indices.to_numpy()
    is_separator = np.asarray(pc.match_substring_regex(distinct_chars, _PUNCTUATION))[
        codes
    ]
    is_unspaced = (
        np.asarray(pc.match_substring_regex(distinct_chars, _UNSPACED_SCRIPT_PATTERN))[
            codes
        ]
        & ~is_separator
    )

    normalized = np.frombuffer(
        bytearray(data.data).translate(_ASCII_SEPARATOR_TABLE), np.uint8
    )
    normalized[concat_ranges(char_starts[is_separator], char_sizes[is_separator])] = (
        _SPACE
    )
    boundaries = np.column_stack(
        (char_starts[is_unspaced], char_starts[is_unspaced] + char_sizes[is_unspaced])
    ).ravel()
    delimited = to_blobs(
        np.insert(normalized, boundaries, _SPACE),
        offsets + boundaries.searchsorted(offsets),
    )
    return tokenize_words(delimited.view(pa.string()).cast(texts.type))


def hash_char_ngrams(
    strings: pa.Array, sizes: Sequence[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the source string index and ``bits``-bit hash of every n-gram.

    Strings are padded with a space on each side so that n-grams capture prefixes and suffixes.
    """
    space = pa.scalar(" ", strings.type)
    empty = pa.scalar("", strings.type)
    padded = pc.binary_join_element_wise(space, strings, space, empty)
    utf32_bytes = from_blobs(padded)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, "<u4")
    string_ids = offsets_to_segment_ids(
        sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    hashes = np.zeros(len(code_points), np.uint32)
    for size in range(1, max(sizes) + 1):
        last_chars = code_points[size - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes ^ hashes >> 15) + last_chars) * np.uint32(0x9E3779B1)
        if size in sizes:
            within_string = string_ids[: len(last_chars)] == string_ids[size - 1 :]
            yield string_ids[: len(last_chars)][within_string], (
                hashes[within_string] >> 32 - bits
            ).astype(np.int32)
