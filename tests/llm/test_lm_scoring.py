"""Tests for the attention model's normalization, causality, training and baseline scores."""

import math
import tracemalloc
import zlib
from dataclasses import replace
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lettermend.llm import queries
from lettermend.llm.attention import (
    ModelConfig,
    Layers,
    Network,
    Vocabulary,
    TokenWindows,
)
from lettermend.llm.lm_scoring import (
    TrainingSchedule,
    _count_token_ids,
    score_documents,
)
from lettermend.llm.support.workers import sum_vectors
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_as_dicts

TINY_ARCHITECTURE = ModelConfig(window=6, stride=4, width=4, heads=2, hidden=7)


@pytest.fixture
def network():
    """Return a network with random weights and 12 token IDs, three of them unseen."""
    counts = np.array([9, 0, 7, 1, 0, 30, 2, 2, 5, 0, 1, 4])
    untrained = Network.untrained(TINY_ARCHITECTURE, Vocabulary.of(counts, texts=3))
    return replace(
        untrained,
        weights=np.random.default_rng(1).normal(0, 0.6, len(untrained.weights)),
    )


def test_windows_target_each_token_and_end_marker_once():
    texts = [np.arange(1, n + 1) for n in (0, 1, 3, 4, 5, 23)]
    offsets = np.cumsum([0, *map(len, texts)])
    windows = TokenWindows(
        np.concatenate(texts), offsets, boundary=0, sizes=TINY_ARCHITECTURE
    )
    [(inputs, targets, mask)] = windows.batches(np.arange(len(windows.text)))
    assert targets[mask].tolist() == [token for text in texts for token in (*text, 0)]
    assert inputs[-2].tolist() == [14, 15, 16, 17, 18, 19]
    assert targets[-2].tolist() == [17, 18, 19, 20]


def test_token_distributions_are_normalized_and_causal(network):
    vocab_size = len(network.vocabulary.counts)
    inputs = np.tile([3, 1, 4, 1, 5, 9], (vocab_size, 1))
    targets = np.tile(np.arange(vocab_size)[:, None], (1, TINY_ARCHITECTURE.stride))
    log_probs = Layers(network).run(inputs, targets, targets >= 0)
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(1)

    inputs[:, -2] = 2
    perturbed = Layers(network).run(inputs, targets, targets >= 0)
    assert np.isclose(log_probs, perturbed).all(axis=0).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    tokens = rng.integers(
        len(network.vocabulary.counts), size=(5, TINY_ARCHITECTURE.window + 1)
    )
    batch = (
        tokens[:, :-1],
        tokens[:, -TINY_ARCHITECTURE.stride :],
        rng.random((5, TINY_ARCHITECTURE.stride)) < 0.8,
    )
    gradient = np.zeros_like(network.weights)
    Layers(network).run(*batch, network.parts(gradient))

    def compute_loss(delta):
        return (
            -Layers(replace(network, weights=network.weights + delta))
            .run(*batch)[batch[2]]
            .sum()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_score_is_independent_of_other_texts_in_batch(network):
    ids = np.random.default_rng(3).integers(12, size=40)
    offsets = np.array([0, 0, 9, 40])
    unbatched_scores = [
        network.log10_probabilities(ids[start:end], np.array([0, end - start]))[0]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert network.log10_probabilities(ids, offsets) == pytest.approx(unbatched_scores)


@pytest.mark.parametrize(
    "sizes", [TINY_ARCHITECTURE, replace(TINY_ARCHITECTURE, width=3)]
)
def test_scores_and_gradients_are_independent_of_batch_size(network, sizes):
    rng = np.random.default_rng(4)
    network = Network.untrained(sizes, network.vocabulary)
    network = replace(network, weights=rng.normal(0, 0.6, len(network.weights)))
    reused_layers = Layers(network)
    for batch_size in (3, 300, 129):
        tokens = rng.integers(
            len(network.vocabulary.counts), size=(batch_size, sizes.window + 1)
        )
        targets = tokens[:, -sizes.stride :]
        batch = tokens[:, :-1], targets, rng.random(targets.shape) < 0.8
        batched_grad, unbatched_grad = np.zeros((2, len(network.weights)))
        unbatched_scores = np.concatenate(
            [
                Layers(network).run(
                    *(array[n : n + 1] for array in batch),
                    network.parts(unbatched_grad),
                )
                for n in range(batch_size)
            ]
        )
        assert reused_layers.run(*batch) == pytest.approx(unbatched_scores)
        assert reused_layers.run(*batch, network.parts(batched_grad)) == pytest.approx(
            unbatched_scores
        )
        assert batched_grad == pytest.approx(unbatched_grad)


@pytest.mark.parametrize("learning", [True, False])
def test_buffers_are_reused_across_batches(learning):
    config = ModelConfig()
    network = Network.untrained(config, Vocabulary.of(np.arange(1000), texts=3))
    tokens = np.random.default_rng(5).integers(1000, size=(512, config.window + 1))
    targets = tokens[:, -config.stride :]
    gradient = network.parts(np.zeros_like(network.weights)) if learning else None
    layers = Layers(network)
    batch = (tokens[:, :-1], targets, targets >= 0, gradient)
    layers.run(*batch)
    tracemalloc.start()
    try:
        layers.run(*batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 << 20


@pytest.mark.parametrize("cells_per_row", [1, 32])
def test_sum_vectors_is_exact_for_any_row_width(spark, cells_per_row):
    ids = [0, 1, 1, 31, 99]
    tokens_df = spark.range(9, numPartitions=3).select(F.lit(bytes(ids)))
    total = sum_vectors(
        tokens_df, partial(_count_token_ids, 100, np.uint8), 100, cells_per_row
    )
    assert total.tolist() == [9 * ids.count(n) for n in range(100)]


def test_baseline_scores_match_duckdb(spark, tmp_path):
    texts = [generate_text(n, 20 + n).title() for n in range(40)] + [
        row["text"] for row in make_edge_case_rows()
    ]
    table = pa.Table.from_pylist(
        make_document_rows([*texts, "x" * 5000, "x" * 5001]), DOCUMENTS_SCHEMA
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    ids = table["doc_id"].to_pylist()
    conn = duckdb.connect()
    conn.register("documents", table)
    held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in ids]
    conn.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    expected = sorted(
        conn.sql(queries.get_duckdb_sql("word_frequency_scores")).fetchall()
    )

    scored = sorted(queries.attention_scores(spark, str(tmp_path)).collect())
    assert [row[:5] for row in scored] == [row[:5] for row in expected]
    assert [row.base_score for row in scored] == pytest.approx(
        [row[5] for row in expected]
    )


def test_averaged_model_learns_and_join_matches_broadcast_on_edge_cases(spark):
    held_out = make_document_rows(
        [generate_text("new", 80), generate_text("other", 80, "bb")], first=-2
    )
    docs = documents(
        spark,
        [
            *make_document_rows(generate_text(n, 80) for n in range(150)),
            *make_edge_case_rows(),
            *held_out,
        ],
    )
    options = {
        "learn_from": F.col("doc_id") >= 0,
        "architecture": ModelConfig(windows_per_batch=16),
        "schedule": TrainingSchedule(
            tokens_per_copy=30_000, tokens_per_weight=0, min_tokens=1
        ),
    }
    join_rows, broadcast_rows = (
        collect_as_dicts(
            score_documents(docs, broadcast_words=threshold, **options).orderBy(
                "doc_id", "score"
            )
        )
        for threshold in (5, 100_000)
    )
    assert len(join_rows) == docs.count()
    assert all(
        left == pytest.approx(right) for left, right in zip(join_rows, broadcast_rows)
    )
    assert all(-math.inf < row["score"] < 0 for row in join_rows)

    by_id = {row["doc_id"]: row for row in join_rows}
    assert by_id[-2]["perplexity"] < 30 < 1000 < by_id[-1]["perplexity"]
    assert by_id[9000] | {"doc_id": 9001} == pytest.approx(by_id[9001])
    assert by_id[9000]["n_tokens"] == by_id[9000]["n_subwords"] == 1


@pytest.mark.parametrize("texts", [[], ["never learned"]])
def test_empty_training_set(spark, texts):
    scored = score_documents(
        documents(spark, make_document_rows(texts)), F.lit(False)
    ).collect()
    assert [row[2:6] for row in scored] == [(3, 0, 0, 0.0)] * len(texts)
