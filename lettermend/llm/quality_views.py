"""Feature extraction for the two document views used to co-train the quality classifier.

The content view holds lexical features. The metadata view is independent of the wording and
encodes a document's source, size and layout.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.llm.support.arrays import (
    from_blobs,
    from_lists,
    compute_histograms,
    splitmix64,
    offsets_to_segment_ids,
    count_pairs,
    rows_to_blobs,
    segment_sums,
)
from lettermend.llm.support.words import tokenize_words
from lettermend.llm.support.workers import (
    iter_batch_slices,
    map_batches,
    named,
    sanitize_text,
)

# Word shape patterns for the content view. The first matching pattern takes precedence.
_WORD_SHAPES = (
    r"^[\p{Ll}\p{Lo}\pM]+$",
    r"^\p{Lu}[\p{Ll}\pM]*$",
    r"^[\pL\pM]+[.!?]$",
    r"^[\pL\pM]+[,;:]$",
    r"^[^\pL\pN]+$",
    r"\p{Lu}{2}",
    r"\pN",
)
_BYTE_BINS = 129
_SHAPE_BINS = len(_WORD_SHAPES) + 1
_LENGTH_BINS = 16
_REPEAT_BINS = 8

# The number of features in each view.
VIEW_DIMENSIONS = {
    "content": _BYTE_BINS + _SHAPE_BINS + _LENGTH_BINS + _REPEAT_BINS + 3,
    "metadata": 256,
}


def with_feature_views(
    docs: DataFrame, id_column: str, text_column: str, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return ``doc_id`` and one packed float16 feature vector per view."""
    metadata_hashes = F.array(
        *(F.xxhash64(named(name)) for name in metadata_columns)
    ).cast("array<long>")
    input_df = docs.select(
        named(id_column).alias("doc_id"),
        sanitize_text(named(text_column)).alias("text"),
        metadata_hashes.alias("facts"),
    )
    return map_batches(
        input_df,
        _views,
        f"doc_id {input_df.dtypes[0][1]}, content binary, metadata binary",
    )


def _views(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches, "text"):
        texts = batch["text"]
        metadata_hashes = from_lists(batch["facts"])[0].reshape(len(batch), -1)
        views = {
            "content": _extract_content_features(texts),
            "metadata": _one_hot_encode(
                np.c_[metadata_hashes, _extract_layout_features(texts)]
            ),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | views)


def _extract_layout_features(texts: pa.Array) -> np.ndarray:
    """Return binned layout features for each document.

    The features are size, line count, mean and maximum line length, distinct line ratio and bytes
    per space.
    """
    text_bytes, offsets = from_blobs(texts)
    n_bytes = np.diff(offsets) + 1
    n_spaces = segment_sums(text_bytes == ord(" "), offsets) + 1
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = line_lists.offsets.to_numpy()
    n_lines = np.diff(line_offsets)
    distinct_line_doc_idx, *_ = count_pairs(
        offsets_to_segment_ids(line_offsets),
        lines.dictionary_encode().indices.to_numpy(),
    )
    features = (
        2 * np.log2(n_bytes),
        np.log2(n_lines),
        2 * np.log2(n_bytes / n_lines),
        np.log2(
            np.maximum.reduceat(pc.binary_length(lines).to_numpy(), line_offsets[:-1])
            + 1
        ),
        5 * np.bincount(distinct_line_doc_idx) / n_lines,
        8 * np.log2(n_bytes / n_spaces),
    )
    return np.column_stack(features).astype(np.int64)


def _one_hot_encode(categories: np.ndarray) -> pa.Array:
    feature_indices = (
        splitmix64(
            splitmix64(categories) + np.arange(categories.shape[1], dtype=np.uint64)
        )
        % VIEW_DIMENSIONS["metadata"]
    )
    features = np.zeros((len(categories), VIEW_DIMENSIONS["metadata"]), np.float16)
    np.put_along_axis(features, feature_indices.astype(int), 1, axis=1)
    return rows_to_blobs(features)


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    shape_ids = np.full(len(vocabulary), len(_WORD_SHAPES))
    unmatched = np.arange(len(vocabulary))
    for shape_id, pattern in enumerate(_WORD_SHAPES):
        is_match = np.asarray(
            pc.match_substring_regex(vocabulary.take(unmatched), pattern)
        )
        shape_ids[unmatched[is_match]], unmatched = shape_id, unmatched[~is_match]
    return shape_ids


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Return square-root-scaled byte, word shape, word length and repetition frequencies."""
    text_bytes, byte_offsets = from_blobs(texts)
    words = tokenize_words(texts)
    word_doc_idx = offsets_to_segment_ids(words.offsets)
    n_words = np.diff(words.offsets).clip(min=1)

    def compute_frequencies(
        row_indices: np.ndarray, bin_indices: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = compute_histograms(
            row_indices,
            bin_indices.clip(max=n_bins - 1),
            np.zeros((len(texts), n_bins)),
        )
        return counts / counts.sum(axis=1, keepdims=True).clip(min=1)

    length_bins = pc.utf8_length(words.vocabulary).to_numpy() - 1
    term_doc_idx, _, term_counts = count_pairs(word_doc_idx, words.codes)
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        word_doc_idx[1:] == word_doc_idx[:-1]
    )
    features = (
        compute_frequencies(
            offsets_to_segment_ids(byte_offsets), text_bytes, _BYTE_BINS
        ),
        compute_frequencies(
            word_doc_idx, _shapes(words.vocabulary)[words.codes], _SHAPE_BINS
        ),
        compute_frequencies(word_doc_idx, length_bins[words.codes], _LENGTH_BINS),
        compute_frequencies(
            term_doc_idx, np.log2(term_counts).astype(int), _REPEAT_BINS
        ),
        np.bincount(term_doc_idx, minlength=len(texts)) / n_words,
        np.bincount(word_doc_idx[1:][is_adjacent_repeat], minlength=len(texts))
        / n_words,
        1 / (1 + n_words / 10) ** 2,
    )
    return rows_to_blobs(np.sqrt(np.column_stack(features)).astype(np.float16))
