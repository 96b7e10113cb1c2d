"""Tests that vector approximation file (VA-file) search exactly matches brute-force search."""

import math

import duckdb
import numpy as np
import pytest

from lettermend.llm import queries, vector_search
from lettermend.llm.vector_search import VectorIndex, refine_top_k
from tests.support import assert_same_rows


def brute_force_top_k(rows, query_rows, k, skip_own_id):
    def filter_valid(records):
        return [
            (vec_id, vector)
            for vec_id, vector, *_ in records
            if vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    for query_id, query in dict(filter_valid(query_rows)).items():
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(rows)
            if not (skip_own_id and vec_id == query_id)
        ]
        for rank, (distance, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -distance


def test_query_matches_duckdb(spark, sample):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'")
    expected = conn.sql(queries.get_duckdb_sql("nearest_vectors")).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, str(sample)), expected)


@pytest.mark.parametrize("bits", [1, 5])
def test_search_handles_ties_and_skew_across_files_and_blocks(spark, bits):
    vectors = np.random.default_rng(0).integers(-3, 4, (400, 6)).tolist()
    vectors[::3] = [[3, 3, 3, 3, 3, 3]] * len(vectors[::3])
    edge_cases = [None, [], [0] * 6, [1, None, 2], [9], [1] * 9, [-(2**30)] * 6]
    rows = [
        (vec_id, vector, "clash") for vec_id, vector in enumerate(edge_cases + vectors)
    ]
    rows += [rows[10], (None, [5] * 6, None)]
    schema = "vec_id long, embedding array<long>, score string"
    index = VectorIndex.build(
        spark.createDataFrame(rows, schema), bits=bits, rows_per_file=70
    )
    query_rows = rows[:40] + rows[-2:]
    result_df = index.search(
        spark.createDataFrame(query_rows, schema),
        4,
        skip_own_id=True,
        queries_per_block=16,
    )
    assert_same_rows(
        result_df, brute_force_top_k(rows, query_rows, 4, skip_own_id=True)
    )


@pytest.mark.parametrize(
    "vectors", [[], [[0.5, -1.25], [math.nan, 1.0], [-math.inf, 0.0], [2.0, 0.25]]]
)
def test_fewer_than_k_candidates(spark, vectors):
    rows = list(enumerate(vectors))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert_same_rows(
        VectorIndex.build(df).search(df, 5), brute_force_top_k(rows, rows, 5, False)
    )


def test_refinement_stops_early_once_top_k_is_final():
    vectors = np.arange(1000, 0, -1)[:, None]
    upper_bounds = vectors[:, 0] + 2.0
    # These rows would rank first if they were not pruned by their upper bounds.
    vectors[20:] = 5000
    rows, _ = refine_top_k(
        3, np.arange(1000), vectors, np.array([1]), upper_bounds, upper_bounds > 0
    )
    assert rows.tolist() == [0, 1, 2]


def test_task_output_does_not_grow_with_file_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    output_dfs = []
    rows = list(
        enumerate(np.random.default_rng(1).integers(-99, 99, (160 * cores, 8)).tolist())
    )
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    index = VectorIndex.build(df, rows_per_file=16)
    map_batches = vector_search.map_batches

    def spy_map_batches(*args):
        output_dfs.append(map_batches(*args))
        return output_dfs[-1]

    monkeypatch.setattr(vector_search, "map_batches", spy_map_batches)
    result_df = index.search(df.filter("vec_id < 10"), 3)
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:10], 3, False))
    assert sum(output_df.count() for output_df in output_dfs) <= 10 * 3 * 2 * cores


@pytest.mark.parametrize(
    "kind, unit", [("long", 1), ("double", 2.0**-300), ("double", 2.0**300)]
)
def test_search_handles_scores_beyond_float32_precision_and_range(spark, kind, unit):
    vectors = (
        (2**24 + np.random.default_rng(2).integers(-2, 3, (300, 4)))
        * [1, -1, 1, 1]
        * unit
    )
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    result_df = VectorIndex.build(df, rows_per_file=60).search(
        df.filter("vec_id < 20"), 5
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:20], 5, False))
