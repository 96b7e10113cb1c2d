"""Detect benchmark contamination in documents using fuzzy matching.

Texts are compared as sequences of lowercase words without punctuation. A document leaks an item if
one of its passages is within a relative word-level edit distance of it. Item-sized sliding windows
are hashed to LSH keys with ``cgk``, key collisions with an item produce candidates, and candidates
are verified by exact edit distance. There are therefore no false positives, and the number of
repetitions controls recall. Exact matches are always found.

Each edit changes at most two word bigrams, so windows that share too few bigrams with the benchmark
cannot match and are filtered out before embedding.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lettermend.llm import cgk
from lettermend.llm.support.arrays import count_pairs, concat_ranges
from lettermend.llm.support.words import tokenize_normalized_words
from lettermend.llm.support.workers import (
    make_column_udf,
    named,
    build_row_key,
    sanitize_text,
)
from lettermend.sources.scratch import materialize

_LEAK_FIELDS = ("item_id", "edits", "start_word", "end_word")
# Symbol used for window positions outside the document bounds.
_PADDING_SYMBOL = 2
# Target number of symbols per embedding batch.
_EMBEDDING_SIZE = 4 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds and target recall for leak detection.

    ``recall`` is the fraction of passages at the maximum edit distance that must be found; closer
    passages have higher recall. Items shorter than ``min_item_words`` are skipped because they match
    by chance. Items longer than ``max_window_words`` are indexed in equal chunks, at least one of
    which must match as closely as the full item, and are then verified in full. The benchmark is
    broadcast in blocks of about ``block_bytes``, with one scan of the documents per block.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    min_item_words: int = 5
    max_window_words: int = 128
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_share <= 0.3:
            raise ValueError("max_edit_share must lie between 0 and 0.3")
        if not 2 <= self.min_item_words <= self.max_window_words // 2:
            raise ValueError(
                "min_item_words must lie between 2 and half of max_window_words"
            )

    def edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for a sequence of ``num_words`` words."""
        return math.floor(self.max_edit_share * num_words + 1e-9)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Search each document's full text for the items in ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, ``contaminated`` and ``leaks``. The ``leaks``
    array is sorted by ``item_id`` and holds the edit distance (``edits``) and span (``start_word``,
    ``end_word``; zero-based, end-exclusive) of each item's closest passage. Ties go to the earliest.

    Null and empty texts are uncontaminated. Items with a null ID or text are ignored, and duplicate
    items are reported once. Document IDs may be null or duplicated. An empty benchmark flags no
    documents, and an empty input returns no rows.
    """
    leaks_df = _find_leaks_by_row(docs, benchmark, config, id_column, text_column)
    keyed_df = docs.select(
        named(id_column).alias("doc_id"),
        build_row_key(docs, id_column, text_column).alias("row"),
    )
    return keyed_df.join(leaks_df, "row", "left").selectExpr(
        "doc_id",
        "isnotnull(leaks) AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all input columns."""
    leaks_df = _find_leaks_by_row(docs, benchmark, config, id_column, text_column)
    return docs.join(
        leaks_df,
        build_row_key(docs, id_column, text_column) == leaks_df["row"],
        "left_anti",
    )


def _find_leaks_by_row(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text(F.col("text")).alias("text")
    )
    items = items.dropna().distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    leak_type = f"array<struct<{', '.join(f'{name}: long' for name in _LEAK_FIELDS)}>>"

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.hash("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        search_udf = make_column_udf(
            docs.sparkSession, BenchmarkIndex(block_items, config).search, leak_type
        )
        leak_col = F.explode_outer(search_udf(sanitize_text(named(text_column)))).alias(
            "leak"
        )
        return materialize(
            docs.select(
                build_row_key(docs, id_column, text_column).alias("row"), leak_col
            ).dropna()
        )

    matches_df = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    return matches_df.groupBy("row").agg(
        F.array_sort(F.collect_set("leak")).alias("leaks")
    )


@dataclass(frozen=True)
class _KeyTable:
    """Sorted LSH keys for all item chunks of one length, with the chunk index of each key."""

    sketcher: cgk.Sketcher
    keys: np.ndarray
    parts: np.ndarray


class BenchmarkIndex:
    """An LSH index over one block of benchmark items, used to search batches of texts."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        words = tokenize_normalized_words(items["text"].combine_chunks())
        hashed_items = np.split(words.hashes(), words.offsets[1:])
        ids_by_item = defaultdict(list)
        for item_id, item in zip(items["item_id"].to_pylist(), hashed_items):
            if len(item) >= config.min_item_words:
                ids_by_item[item.tobytes()].append(item_id)
        self._items = [np.frombuffer(item, np.uint64) for item in ids_by_item]
        self._item_ids = list(ids_by_item.values())

        # Each chunk is stored as (item index, starting word offset within the item).
        self._parts: list[tuple[int, int]] = []
        chunks_by_length = defaultdict(dict)
        for item_idx, item in enumerate(self._items):
            boundaries = np.linspace(
                0, len(item), math.ceil(len(item) / config.max_window_words) + 1
            )
            for start, end in pairwise(boundaries.astype(int).tolist()):
                chunks_by_length[end - start][len(self._parts)] = _hashes_to_symbols(
                    item[start:end]
                )
                self._parts.append((item_idx, start))

        # Map each bigram hash to a bitmask of the lengths (modulo 64) of the chunks containing it.
        self._pair_bits = min(22, (16 * len(words.codes) + 1).bit_length())
        self._lengths_with = np.zeros(1 << self._pair_bits, np.uint64)
        self._tables = {}
        for length, chunks in chunks_by_length.items():
            windows = np.stack(list(chunks.values()))
            self._lengths_with[self._pairs(windows)] |= np.uint64(1 << length % 64)
            sketcher = cgk.calibrated(length, config.edits(length), config.recall)
            keys = sketcher.keys(windows)
            order = keys.argsort(axis=None)
            chunk_indices = np.fromiter(chunks, np.int32)[order // keys.shape[1]]
            self._tables[length] = _KeyTable(
                sketcher, keys.ravel()[order], chunk_indices
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark leaks found in each text."""
        words = tokenize_normalized_words(texts)
        hashes = words.hashes()
        leaks = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), starts in self._candidates(
            _hashes_to_symbols(hashes), words.offsets
        ).items():
            document = hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            distance, start, end = self._closest(
                self._items[item_idx], document, sorted(starts)
            )
            if distance <= self._matching.edits(len(self._items[item_idx])):
                leaks[doc_idx] += [
                    (item_id, distance, start, end)
                    for item_id in self._item_ids[item_idx]
                ]
        return pa.array(
            leaks, pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))
        )

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        bigram_hashes = symbols[..., :-1] * np.uint32(0x9E3779B1) + symbols[..., 1:]
        return bigram_hashes >> (32 - self._pair_bits)

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (document, item) pair sharing an LSH key to approximate match start offsets."""
        length_masks = self._lengths_with[self._pairs(symbols)]
        bigram_positions = np.flatnonzero(length_masks)
        length_masks = length_masks[bigram_positions]
        candidates = defaultdict(set)
        for length, table in self._tables.items():
            hits = bigram_positions[length_masks & np.uint64(1 << length % 64) != 0]
            doc_indices, starts = _find_candidate_windows(
                hits, offsets, length, self._matching.edits(length)
            )
            for doc_idx, start, chunk_idx in _find_key_collisions(
                table, length, symbols, offsets, doc_indices, starts
            ):
                item_idx, chunk_start = self._parts[chunk_idx]
                candidates[doc_idx, item_idx].add(start - chunk_start)
        return candidates

    def _closest(
        self, item: np.ndarray, document: np.ndarray, starts: list[int]
    ) -> tuple[int, int, int]:
        """Find the best match near any start offset, merging nearby offsets into one comparison."""
        radius = len(item) + 2 * self._matching.edits(len(item))
        passages = []
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * radius) + 1
        ):
            search_start = max(0, int(cluster[0]) - radius)
            search_end = int(cluster[-1]) + 2 * radius
            distance, start, end = cgk.find_closest_passage(
                item, document[search_start:search_end]
            )
            passages.append((distance, search_start + start, search_start + end))
        return min(passages)


def _hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) | 1


def _find_candidate_windows(
    hits: np.ndarray, offsets: np.ndarray, length: int, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and start offset of each window with enough bigram hits.

    Windows may extend beyond the document bounds.
    """
    min_hits = length - 1 - 2 * max_edits
    max_span = length + max_edits - 2
    last_hits = hits[min_hits - 1 :]
    within_span = last_hits - hits[: len(last_hits)] <= max_span
    first_hits = hits[: len(last_hits)][within_span]
    last_hits = last_hits[within_span]
    if not len(first_hits):
        return first_hits, first_hits
    doc_indices = offsets.searchsorted(first_hits, "right") - 1
    # Consecutive start ranges overlap, so trim each to begin after the previous one in its document.
    range_starts = last_hits - max_span
    np.maximum(
        range_starts[1:],
        first_hits[:-1] + 1,
        out=range_starts[1:],
        where=doc_indices[1:] == doc_indices[:-1],
    )
    counts = first_hits - range_starts + 1
    return np.repeat(doc_indices, counts), concat_ranges(
        range_starts - offsets[doc_indices], counts
    )


def _find_key_collisions(
    table: _KeyTable,
    length: int,
    symbols: np.ndarray,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(doc_idx, window_start, chunk_idx)`` for each window and chunk sharing an LSH key."""
    batch_size = max(1, _EMBEDDING_SIZE // table.sketcher.coins.size)
    for i in range(0, len(doc_indices), batch_size):
        batch_docs = doc_indices[i : i + batch_size]
        batch_starts = starts[i : i + batch_size]
        positions = (offsets[batch_docs] + batch_starts)[:, None] + np.arange(length)
        in_bounds = (positions >= offsets[batch_docs, None]) & (
            positions < offsets[batch_docs + 1, None]
        )
        keys = table.sketcher.keys(
            np.where(in_bounds, symbols.take(positions, mode="clip"), _PADDING_SYMBOL)
        )
        bucket_starts = table.keys.searchsorted(keys)
        is_match = table.keys.take(bucket_starts, mode="clip") == keys
        counts = (
            table.keys.searchsorted(keys[is_match], "right") - bucket_starts[is_match]
        )
        window_indices = np.repeat(is_match.nonzero()[0], counts)
        window_indices, chunk_indices, _ = count_pairs(
            window_indices, table.parts[concat_ranges(bucket_starts[is_match], counts)]
        )
        yield from zip(
            batch_docs[window_indices].tolist(),
            batch_starts[window_indices].tolist(),
            chunk_indices.tolist(),
        )
