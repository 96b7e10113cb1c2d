"""Subword tokenization using a byte-level BPE file from the ``tokenizers`` library.

Most words in a corpus repeat, so texts are split at pre-tokenizer boundaries and each distinct
segment is encoded once. ``tiktoken`` applies the same merges several times faster, so it handles
the segments on which both libraries are guaranteed to agree. The token ids are identical to those
from encoding each full text with ``tokenizers``.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lettermend.llm.support.arrays import (
    from_blobs,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    to_blobs,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern, applied before the BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Per-worker segment cache limit. There is no eviction, as frequent segments tend to appear early.
_MAX_CACHE_BYTES = 6 << 20
# Maximum segment length for `tiktoken`, which can take quadratic time on longer segments.
_MAX_MERGE_LENGTH = 256


@dataclass(frozen=True)
class Subwords:
    """A tokenizer definition that is serialized to executors, so they need no tokenizer file."""

    definition: str
    size: int

    @classmethod
    def load(cls, path: str | None = None) -> "Subwords":
        """Load a tokenizer from ``path``, or from the default file in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text(encoding="utf-8")
        if not _is_standard_bpe(json.loads(definition)):
            raise ValueError(
                f"{file} must be a plain byte-level BPE, numbered in order of merges"
            )
        return cls(definition, Tokenizer.from_str(definition).get_vocab_size())

    @property
    def dtype(self) -> np.dtype:
        """The token id dtype: uint16 if the vocabulary fits, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, without adding special tokens."""
        text_bytes, text_offsets = from_blobs(texts)
        split_points = _find_safe_split_points(text_bytes, text_offsets)
        segments = to_blobs(text_bytes, split_points).dictionary_encode()
        ids, offsets = from_blobs(
            _get_encoder(self).encode(segments.dictionary), self.dtype
        )
        codes = segments.indices.to_numpy()
        token_counts = np.diff(offsets)[codes]
        token_offsets = sizes_to_offsets(token_counts)[
            split_points.searchsorted(text_offsets)
        ]
        return ids[concat_ranges(offsets[codes], token_counts)], token_offsets


def _is_standard_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    modifies_text = pre_tokenizer["add_prefix_space"] or definition["normalizer"]
    return not modifies_text and merge_ids == sorted(set(merge_ids))


def _find_safe_split_points(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the byte offsets where splitting does not change the tokenization.

    These are text boundaries, spaces or line feeds after visible ASCII, and spaces before an ASCII
    letter.
    """
    prev_byte = text_bytes[:-2]
    curr_byte = text_bytes[1:-1]
    next_lower = text_bytes[2:] | 0x20
    ends_word = (prev_byte > 0x20) & (prev_byte < 0x7F)
    starts_word = (next_lower >= ord("a")) & (next_lower <= ord("z"))
    is_split_point = np.zeros(len(text_bytes) + 1, bool)
    is_split_point[1:-2] = (curr_byte == ord(" ")) & (ends_word | starts_word) | (
        curr_byte == ord("\n")
    ) & ends_word
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


class _CachingEncoder:
    """Per-worker encoder that wraps both tokenizers and caches token ids by segment."""

    def __init__(self, subwords: Subwords):
        self._dtype = subwords.dtype
        self._separator = subwords.size
        self._tokenizer = Tokenizer.from_str(subwords.definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        to_latin1 = dict(
            enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=0x100)
        )
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False).items()
        self._merger = tiktoken.Encoding(
            "stretches",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks={
                token.translate(to_latin1).encode("latin1"): rank
                for token, rank in vocabulary
            },
            special_tokens={"\0": self._separator},
        )
        # Fall back to `tokenizers` for bytes that may start an added token, the separator, or a
        # character at or above U+0800, whose category can differ between the two libraries'
        # Unicode versions.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._needs_care = np.arange(256) >= 0xE0
        self._needs_care[
            [0, *(token.content.encode()[0] for token in added_tokens)]
        ] = True
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids for each segment. Segments must be distinct."""
        match_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        result_indices = np.full(len(segments), -1)
        result_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        segment_bytes, offsets = from_blobs(segments)
        needs_fallback = segment_sums(self._needs_care[segment_bytes], offsets, bool)
        needs_fallback |= np.diff(offsets) > _MAX_MERGE_LENGTH
        new_segments, ids = [], [self._known_ids]
        for mask, tokenize in (
            (needs_fallback, self._tokenize),
            (~needs_fallback, self._merge),
        ):
            cache_misses = np.flatnonzero(mask & (result_indices < 0))
            result_indices[cache_misses] = sum(map(len, ids)) + np.arange(
                len(cache_misses)
            )
            new_segments.append(segments.take(cache_misses))
            ids.append(tokenize(new_segments[-1]))
        ids = pa.concat_arrays(ids)
        if (
            self._known.nbytes + sum(array.nbytes for array in new_segments)
            <= _MAX_CACHE_BYTES
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, *new_segments]),
                ids,
            )
        return ids.take(result_indices)

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.string()).to_pylist()
        ids = [
            x.ids
            for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return to_blobs(
            np.fromiter(chain(*ids), self._dtype), sizes_to_offsets(list(map(len, ids)))
        )

    def _merge(self, segments: pa.Array) -> pa.Array:
        segment_bytes, offsets = from_blobs(segments)
        delimited_text = np.insert(segment_bytes, offsets[1:], 0).tobytes().decode()
        ids = self._merger.encode_to_numpy(delimited_text, allowed_special="all")
        separator_indices = np.flatnonzero(ids == self._separator)
        token_counts = np.diff(separator_indices, prepend=-1) - 1
        return to_blobs(
            np.delete(ids, separator_indices).astype(self._dtype),
            sizes_to_offsets(token_counts),
        )


@lru_cache(maxsize=1)
def _get_encoder(subwords: Subwords) -> _CachingEncoder:
    return _CachingEncoder(subwords)
