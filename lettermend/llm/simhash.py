"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code bucket keys.

Fingerprints are deduplicated and then self-joined on their bucket keys. Candidate pairs are
verified by Hamming distance, and the resulting edges are grouped into connected components. No pair
within the distance threshold is missed. Skewed buckets are split into tiles of bounded size, and
each task emits only a spanning forest of its matches rather than all pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lettermend.llm import golay
from lettermend.llm.support.arrays import (
    compute_histograms,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from lettermend.llm.support.joins import connected_components, salted_left_join
from lettermend.llm.support.words import split_on_whitespace
from lettermend.llm.support.workers import (
    iter_batch_slices,
    map_batches,
    named,
    build_row_key,
    sanitize_text,
)
from lettermend.sources.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# Number of rows a task buffers before comparing the fingerprints in its buckets.
_ROWS_PER_CHUNK = 200_000


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (64 bits as a long),
    ``component_id`` (the group's smallest id) and ``component_size`` (the group's row count).

    Fingerprints cover all shingles of the ASCII-lowercased text. A text with fewer than
    ``shingle_words`` words is a single shingle, and tied bits resolve to 0. Null, empty and blank
    texts have fingerprint 0 and are matched like any other. Ids may be duplicated or null; null ids
    are ignored when choosing ``component_id``. Empty input returns no rows.
    """
    fingerprinted_df = _fingerprint_documents(
        docs, id_column, text_column, shingle_words
    )
    return _assign_duplicate_groups(fingerprinted_df, max_distance, tile_rows).select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, choosing the smallest id."""
    fingerprinted_df = _fingerprint_documents(
        docs, id_column, text_column, shingle_words
    )
    representative_keys = (
        _assign_duplicate_groups(fingerprinted_df, max_distance, tile_rows)
        .filter("row = keeper.row")
        .select("row")
    )
    keyed_df = docs.select(
        build_row_key(docs, id_column, text_column).alias("row"),
        F.struct("*").alias("doc"),
    )
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated_df.join(representative_keys, "row", "left_semi").select("doc.*")


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Build ``(node, other)`` edges between distinct fingerprints within ``max_distance`` bits.

    Redundant edges may be omitted, but the connected components match the full similarity graph.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {golay.MAX_DISTANCE}")
    keyed_df = map_batches(
        fingerprints.select("fingerprint"),
        _with_bucket_keys,
        "key long, fingerprint long",
    )
    n_chunks = F.ceil(F.count("*") / tile_rows).alias("chunks")
    skewed_keys = materialize(
        keyed_df.groupBy("key").agg(n_chunks).filter("chunks > 1")
    )
    # Hash-partition each skewed key into chunks and assign each pair of chunks its own tile.
    tiled_df = (
        keyed_df.join(skewed_keys, "key", "left")
        .fillna(1, ["chunks"])
        .selectExpr("*", "pmod(xxhash64(fingerprint), chunks) AS own")
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS other")
        .selectExpr(
            "key",
            "least(own, other) * chunks + greatest(own, other) AS tile",
            "fingerprint",
        )
    )
    buckets = tiled_df.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return map_batches(
        buckets, partial(_verify_candidates, max_distance), "node long, other long"
    )


def _fingerprint_documents(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    input_df = docs.select(
        named(id_column).alias("doc_id"),
        build_row_key(docs, id_column, text_column).alias("row"),
        sanitize_text(named(text_column)).alias("text"),
    )
    schema = f"doc_id {input_df.dtypes[0][1]}, row string, fingerprint long"
    return materialize(
        map_batches(input_df, partial(_with_fingerprints, shingle_words), schema)
    )


def _assign_duplicate_groups(
    fingerprinted_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add each row's ``component_size`` and group representative (``keeper``)."""
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")
    distinct_df = fingerprinted_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("rank"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df)
    roots = connected_components(
        build_similarity_edges(distinct_df, max_distance, tile_rows)
    )
    membership_df = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    membership_df = materialize(
        membership_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = membership_df.groupBy("root").agg(
        F.min("rank").alias("keeper"), F.sum("copies").alias("component_size")
    )
    fingerprint_groups = salted_left_join(
        membership_df.select("fingerprint", "root"), groups, "root", "fingerprint"
    )
    return salted_left_join(
        fingerprinted_df, fingerprint_groups, "fingerprint", spread_by="row"
    )


def _with_fingerprints(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches, "text"):
        fingerprints = _compute_simhash(*_hash_shingles(batch["text"], shingle_words))
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the per-text offsets."""
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    text_ends = np.repeat(offsets[1:], n_shingles)
    word_indices = (
        pa.array(starts + shift, mask=starts + shift >= text_ends)
        for shift in range(shingle_words)
    )
    parts = map(words.cast(pa.binary()).take, word_indices)
    shingles = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
    hashes = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return np.fromiter(hashes, "<u8", len(shingles)), sizes_to_offsets(n_shingles)


def _compute_simhash(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute each text's SimHash as the strict bitwise majority of its shingle hashes."""
    doc_idx = offsets_to_segment_ids(offsets)
    n_shingles = np.diff(offsets)[:, None]
    bit_counts = [
        compute_histograms(doc_idx, byte, np.zeros((len(n_shingles), 256)))
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _with_bucket_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.generate_bucket_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted buckets, buffering the last bucket as it may span batches."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] > _ROWS_PER_CHUNK:
            in_last_bucket = (buffer[:2] == buffer[:2, -1:]).all(axis=0)
            yield _find_spanning_edges(*buffer[:, ~in_last_bucket], max_distance)
            buffer = buffer[:, in_last_bucket]
    yield _find_spanning_edges(*buffer, max_distance)


def _find_spanning_edges(
    keys: np.ndarray, tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs in each bucket, vectorized across buckets."""
    bucket_ends = np.append(
        np.flatnonzero(np.diff(keys) | np.diff(tiles)) + 1, len(keys)
    )
    n_following = (
        np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0))
        - np.arange(len(keys))
        - 1
    )
    active_rows = np.arange(len(keys))
    pairs = [np.zeros((2, 0), np.int64)]
    for offset in range(1, n_following.max(initial=0) + 1):
        active_rows = active_rows[n_following[active_rows] >= offset]
        differing_bits = (
            fingerprints[active_rows] ^ fingerprints[active_rows + offset]
        ).view(np.uint64)
        matched_rows = active_rows[np.bitwise_count(differing_bits) <= max_distance]
        pairs.append(matched_rows + [[0], [offset]])
        if offset % 64 == 0:
            pairs = [
                _build_spanning_forest(
                    _filter_canonical_pairs(np.hstack(pairs), keys, fingerprints),
                    fingerprints,
                )
            ]
    forest = _build_spanning_forest(
        _filter_canonical_pairs(np.hstack(pairs), keys, fingerprints), fingerprints
    )
    src, dst = fingerprints[forest]
    return pa.record_batch({"node": src, "other": dst})


def _filter_canonical_pairs(
    pairs: np.ndarray, keys: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Keep only the row pairs that were found in their canonical bucket."""
    return pairs[
        :, golay.get_canonical_bucket_keys(*fingerprints[pairs]) == keys[pairs[0]]
    ]


def _build_spanning_forest(pairs: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Reduce row pairs to a spanning forest of their fingerprints using Boruvka's algorithm."""
    nodes, endpoints = np.unique(fingerprints[pairs], return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    forest_edges = [pairs[:, :0]]
    while pairs.size:
        larger_nodes, edge_indices = np.unique(endpoints.max(axis=0), return_index=True)
        parent = np.arange(len(nodes))
        parent[larger_nodes] = endpoints.min(axis=0)[edge_indices]
        while (parent[parent] != parent).any():
            parent = parent[parent]
        forest_edges.append(pairs[:, edge_indices])
        endpoints = parent[endpoints]
        pairs = pairs[:, endpoints[0] != endpoints[1]]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.hstack(forest_edges)
