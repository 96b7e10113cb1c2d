"""Tests that SimHash bucketing misses no similar pair and groups match an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from lettermend.llm import golay, queries, simhash
from lettermend.llm.support.joins import connected_components
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_as_dicts


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints):
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels, prev_labels = np.arange(len(values)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(labels)).min(axis=1),
            labels,
        )
    return labels.tolist()


def test_fingerprints_within_hamming_distance_three_share_bucket_key():
    bits = [1 << pos for pos in range(64)]
    flip_masks = [
        sum(subset) for weight in range(4) for subset in combinations(bits, weight)
    ]
    left = np.random.default_rng(0).integers(-(2**63), 2**63, len(flip_masks))
    right = left ^ np.array(flip_masks, np.uint64).view(np.int64)
    canonical_keys = golay.get_canonical_bucket_keys(left, right)
    assert (canonical_keys == golay.get_canonical_bucket_keys(right, left)).all()
    for side in (left, right):
        keys, fingerprints = golay.generate_bucket_keys(side)
        order = side.argsort()
        assert (
            keys == canonical_keys[order][side[order].searchsorted(fingerprints)]
        ).sum() == len(side)
        assert len(keys) < 50 * len(side)


def test_query_matches_brute_force(spark, sample):
    rows = sorted(
        collect_as_dicts(queries.table(spark, str(sample), "documents")),
        key=lambda row: row["doc_id"],
    )
    fingerprints = [fingerprint(row["text"]) for row in rows]
    labels = find_connected_components(fingerprints)
    group_sizes = Counter(labels)
    expected = [
        (row["doc_id"], f"{value:016x}", rows[label]["doc_id"], group_sizes[label])
        for row, value, label in zip(rows, fingerprints, labels)
    ]
    assert len(group_sizes) < len(rows)
    assert_same_rows(queries.near_duplicate_groups(spark, str(sample)), expected)


def test_dense_cluster_and_chain_stay_connected_across_tiles(spark):
    rng = random.Random(0)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    chain = [-(2**62)]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], 3))
    values = sorted(
        {*chain, *(flip_bits(12345, rng.randint(1, 4)) for _ in range(400))}
    )
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    components_df = connected_components(
        simhash.build_similarity_edges(df, max_distance=3, tile_rows=40)
    )
    expected = [
        (value, values[label])
        for value, label in zip(values, find_connected_components(values))
    ]
    assert_same_rows(
        components_df, [(node, root) for node, root in expected if node != root]
    )


def test_deduplication_keeps_one_row_per_group_with_edge_cases(spark):
    text = generate_text("base", 3000)
    rows = [
        *make_document_rows(
            [text, text.upper(), text + " more", "Two words", "two\twords"]
        ),
        *make_edge_case_rows(),
    ]
    rows.append({"doc_id": None, "text": text})
    root_indices = sorted(
        set(find_connected_components([fingerprint(row["text"]) for row in rows]))
    )
    assert root_indices[:4] == [0, 3, 5, 8]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert_same_rows(deduplicated_df, documents(spark, [rows[i] for i in root_indices]))


def test_empty_table(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
