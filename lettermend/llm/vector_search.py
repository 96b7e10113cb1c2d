"""Exact top-k search by inner product over vector-approximation files (Weber et al., 1998).

Vectors are hash-partitioned into files of bounded size. Each file stores, in separate columns, the
exact vectors and their approximations: the quantization cell of every component, and each vector's
distance from its cell centroids. A task searches one partition of files with one block of queries
and keeps the top k per query. Each file is searched in two phases:

1. Filter: scan the approximations to get an upper bound on every score. A row remains a candidate
   only if its bound is at least the query's current k-th best score.
2. Refine: score the candidates exactly, highest bound first, until no other can enter the top k.

Distance is the negated score, so the highest upper bound on score is the smallest lower bound on
distance. Scan time is O(queries * rows), but memory is not. The files are never shuffled, and each
task emits at most k rows per query, regardless of ties.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lettermend.llm.support.arrays import (
    from_lists,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from lettermend.llm.support.workers import map_batches, map_groups, named
from lettermend.sources.scratch import materialize

_QUERY_BATCH_SIZE = 256
_TASKS_PER_CORE = 2
# Queries with more candidates in a file are refined individually to bound the pairs held in memory.
_CANDIDATE_THRESHOLD = 64


@dataclass(frozen=True)
class VectorIndex:
    """A vector-approximation file index that is built once and reused across searches.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter
    vectors are treated as zero-padded. Duplicate rows are separate candidates. Integer vectors
    produce exact integer scores, which must fit in 64 bits; all others produce doubles.
    """

    files: DataFrame
    file_count: int
    integral: bool

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        bits: int = 6,
        rows_per_file: int = 4096,
    ) -> "VectorIndex":
        """Index all valid rows, quantizing each component to ``bits`` bits (1 to 8)."""
        if not 1 <= bits <= 8:
            raise ValueError("bits must lie between 1 and 8")
        valid_df, is_integral = _select_valid_vectors(vectors, id_column, vector_column)
        file_count = max(1, math.ceil(vectors.count() / rows_per_file))
        files_df = map_groups(
            valid_df.withColumn(
                "file", F.pmod(F.xxhash64("id", "vector"), F.lit(file_count))
            ),
            "file",
            partial(_build_index_file, bits),
            "ids binary, exact binary, exact_type string, "
            "scale double, centres binary, cells binary, radii binary",
        )
        return cls(materialize(files_df), file_count, is_integral)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = False,
        queries_per_block: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ties are broken by ascending id. A query with fewer than ``k`` candidates returns them all,
        so an empty index returns no rows. Queries are deduplicated by id, keeping the
        lexicographically smallest vector.
        """
        valid_df, is_integral = _select_valid_vectors(queries, id_column, vector_column)
        deduplicated_df = materialize(
            valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
        )
        block_count = max(1, math.ceil(deduplicated_df.count() / queries_per_block))
        blocks_df = map_groups(
            deduplicated_df.withColumn(
                "block", F.pmod(F.hash("id"), F.lit(block_count))
            ),
            "block",
            _build_query_block,
            "block int, query_ids binary, queries binary, queries_type string",
        ).repartitionById(block_count, "block")

        # Pruning improves with more files per task, so use just enough partitions to fill all cores.
        target_tasks = (
            _TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        files_df = self.files.coalesce(
            min(self.file_count, math.ceil(target_tasks / block_count))
        )
        score_type = "long" if is_integral and self.integral else "double"
        hits_df = map_batches(
            files_df.crossJoin(blocks_df.hint("shuffle_replicate_nl")),
            partial(_search_files, k, skip_own_id),
            f"query_id long, vec_id long, score {score_type}",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = hits_df.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked_df.filter(F.col("rank") <= k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, bool]:
    """Return the valid rows as ``id`` and ``vector``, and whether the element type is integral."""
    is_integral = isinstance(
        df.schema[vector_column].dataType.elementType, IntegralType
    )
    vectors_df = df.select(
        named(id_column).cast("long").alias("id"),
        named(vector_column)
        .cast("array<long>" if is_integral else "array<double>")
        .alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors_df.filter(F.col("id").isNotNull() & is_finite), is_integral


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix, truncated to ``width`` if given.

    Truncation preserves inner products as long as the other operand is zero beyond ``width``.
    """
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), values.dtype)
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, lengths)] = values
    return matrix[:, :width]


def _pack_matrix(name: str, matrix: np.ndarray) -> dict[str, list]:
    """Serialize a matrix to single-row data and dtype columns, downcasting integers losslessly."""
    if matrix.dtype.kind == "i":
        matrix = matrix.astype(np.min_scalar_type(min(matrix.min(), ~matrix.max())))
    return {name: [matrix.tobytes()], f"{name}_type": [matrix.dtype.str]}


def _array(row: pa.StructScalar, name: str, dtype: type | str) -> np.ndarray:
    return np.frombuffer(row[name].as_buffer(), dtype)


def _unpack_matrix(row: pa.StructScalar, name: str, row_count: int) -> np.ndarray:
    return _array(row, name, row[f"{name}_type"].as_py()).reshape(row_count, -1)


def _build_index_file(bits: int, rows: pa.Table) -> pa.Table:
    """Quantize each dimension into equal-frequency cells and store the centroid of each cell.

    Centroids and radii are stored as float32, normalized by ``scale``. The radii are padded to
    cover all rounding error, including that of the scan.
    """
    vectors = _to_matrix(rows["vector"].combine_chunks())
    scale = abs(vectors.astype(np.float64)).max() or 1.0
    scaled = vectors / scale
    order = vectors.argsort(axis=0)
    cell_offsets = np.unique(np.linspace(0, len(vectors), 2**bits + 1).astype(int))
    cells = np.empty(vectors.shape, np.uint8)
    np.put_along_axis(
        cells, order, offsets_to_segment_ids(cell_offsets)[:, None], axis=0
    )
    centroids = (
        segment_sums(np.take_along_axis(scaled, order, 0), cell_offsets)
        / np.diff(cell_offsets)[:, None]
    )
    quantized = np.take_along_axis(centroids, cells, 0)
    radii = np.linalg.norm(scaled - quantized, axis=1)
    float32_info = np.finfo(np.float32)
    rounding_error = (
        float32_info.eps * (np.linalg.norm(quantized, axis=1) + radii)
        + float32_info.tiny
    )
    arrays = {
        "ids": rows["id"].to_numpy(),
        "centres": centroids.T.astype(np.float32),
        "cells": cells.T,
        "radii": (radii + (vectors.shape[1] + 4) * rounding_error).astype(np.float32),
    }
    blobs = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(blobs | _pack_matrix("exact", vectors) | {"scale": [scale]})


def _build_query_block(rows: pa.Table) -> pa.Table:
    id_columns = {
        "block": rows["block"][:1],
        "query_ids": [rows["id"].to_numpy().tobytes()],
    }
    return pa.table(
        id_columns
        | _pack_matrix("queries", _to_matrix(rows["vector"].combine_chunks()))
    )


class _IndexFile:
    """A decoded index file. Each ``approximations`` column is a quantized vector, then its radius."""

    def __init__(self, row: pa.StructScalar):
        self.ids = _array(row, "ids", np.int64)
        self.scale = row["scale"].as_py()
        self.exact = _unpack_matrix(row, "exact", len(self.ids))
        cells = _array(row, "cells", np.uint8).reshape(-1, len(self.ids))
        centroids = _array(row, "centres", np.float32).reshape(len(cells), -1)
        radii = _array(row, "radii", np.float32)
        self.approximations = np.array([*map(np.take, centroids, cells), radii])


class _QueryBlock:
    """A block of queries with the running top ``k`` matches for each."""

    def __init__(self, row: pa.StructScalar, k: int, skip_own_id: bool):
        self._k, self._skip_own_id = k, skip_own_id
        self._ids = _array(row, "query_ids", np.int64).copy()
        vectors = _unpack_matrix(row, "queries", len(self._ids))
        self._vectors = vectors.astype(
            np.result_type(vectors, row["exact_type"].as_py(), np.int64)
        )
        self._scales = abs(vectors.astype(np.float64)).max(axis=1)
        self._scales[self._scales == 0] = 1
        scaled = vectors / self._scales[:, None]
        # The exact score exceeds the quantized score by at most the query norm times the radius.
        self._probes = np.column_stack([scaled, np.linalg.norm(scaled, axis=1)]).astype(
            np.float32
        )
        self._best_ids = np.zeros((len(vectors), k), np.int64)
        self._best_scores = np.zeros((len(vectors), k), self._vectors.dtype)
        self._taken = np.zeros((len(vectors), k), bool)

    def visit(self, file: _IndexFile) -> None:
        """Search one index file and update the top ``k`` of every query."""
        width = min(self._vectors.shape[1], file.exact.shape[1])
        query_vectors = self._vectors[:, :width]
        file_vectors = file.exact[:, :width]
        candidates, matches = [], []
        for query_indices, scaled_bounds, is_candidate in self._scan(file, width):
            score_scales = self._scales[query_indices] * file.scale
            has_many_candidates = (
                np.bitwise_count(np.packbits(is_candidate, axis=1)).sum(axis=1)
                > _CANDIDATE_THRESHOLD
            )
            for i in np.flatnonzero(has_many_candidates):
                query = query_vectors[query_indices[i]]
                upper_bounds = scaled_bounds[i] * score_scales[i]
                rows, scores = refine_top_k(
                    self._k,
                    file.ids,
                    file_vectors,
                    query,
                    upper_bounds,
                    is_candidate[i],
                )
                matches.append(
                    (np.full(len(rows), query_indices[i]), file.ids[rows], scores)
                )
            is_candidate[has_many_candidates] = False
            query_pos, rows = np.divmod(np.flatnonzero(is_candidate), len(file_vectors))
            candidates.append(
                (
                    query_indices[query_pos],
                    rows,
                    scaled_bounds[query_pos, rows] * score_scales[query_pos],
                )
            )
        if matches:
            self._offer(*map(np.concatenate, zip(*matches)))

        # Refine the remaining queries together: each one's k highest bounds first, doubling per round.
        query_indices, rows, upper_bounds = map(np.concatenate, zip(*candidates))
        pending = np.lexsort((-upper_bounds, query_indices))
        batch_size = self._k
        while len(pending):
            in_batch = _rank_within_groups(query_indices[pending]) < batch_size
            batch_queries = query_indices[pending[in_batch]]
            batch_rows = rows[pending[in_batch]]
            self._offer(
                batch_queries,
                file.ids[batch_rows],
                np.vecdot(file_vectors[batch_rows], query_vectors[batch_queries]),
            )
            pending = pending[~in_batch]
            batch_size = 2 * batch_size
            pending = pending[
                upper_bounds[pending] >= self._floors()[query_indices[pending]]
            ]

    def hits(self) -> pa.RecordBatch:
        """Return the current top ``k`` matches for each query."""
        return pa.record_batch(
            {
                "query_id": np.repeat(self._ids, self._taken.sum(axis=1)),
                "vec_id": self._best_ids[self._taken],
                "score": self._best_scores[self._taken],
            }
        )

    def _floors(self) -> np.ndarray:
        return np.where(self._taken[:, -1], self._best_scores[:, -1], -np.inf)

    def _scan(
        self, file: _IndexFile, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, scaled bounds, candidate mask) for unpruned queries."""
        shared_dims = [*range(width), -1]
        probes = self._probes.take(shared_dims, axis=1)
        approximations = file.approximations[shared_dims]
        with np.errstate(over="ignore"):
            thresholds = (self._floors() / self._scales / file.scale).astype(np.float32)
        is_in_file = np.asarray(pc.is_in(self._ids, pa.array(file.ids)))
        buffer = np.empty((_QUERY_BATCH_SIZE, len(file.ids)), np.float32)
        for start in range(0, len(probes), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            scaled_bounds = np.matmul(
                probes[batch], approximations, out=buffer[: len(probes[batch])]
            )
            active_indices = np.flatnonzero(
                scaled_bounds.max(axis=1) >= thresholds[batch]
            )
            query_indices = start + active_indices
            scaled_bounds = scaled_bounds[active_indices]
            is_candidate = scaled_bounds >= thresholds[query_indices, None]
            if self._skip_own_id:
                has_self_match = is_in_file[query_indices]
                is_candidate[has_self_match] &= (
                    file.ids != self._ids[query_indices[has_self_match], None]
                )
            yield query_indices, scaled_bounds, is_candidate

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        query_pos, ranks = np.nonzero(self._taken[affected_queries])
        ids = np.append(ids, self._best_ids[affected_queries[query_pos], ranks])
        scores = np.append(
            scores, self._best_scores[affected_queries[query_pos], ranks]
        )
        query_indices = np.append(query_indices, affected_queries[query_pos])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[_rank_within_groups(query_indices[order]) < self._k]
        slots = query_indices[top_k], _rank_within_groups(query_indices[top_k])
        self._best_ids[slots], self._best_scores[slots] = ids[top_k], scores[top_k]
        self._taken[slots] = True


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group of equal keys."""
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)


def _search_files(
    k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches over a partition of (index file, query block) rows."""
    blocks = {}
    for batch in batches:
        for row in batch.to_struct_array():
            if (block_id := row["block"].as_py()) not in blocks:
                blocks[block_id] = _QueryBlock(row, k, skip_own_id)
            blocks[block_id].visit(_IndexFile(row))
    for block in blocks.values():
        yield block.hits()


def refine_top_k(
    k: int,
    ids: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    upper_bounds: np.ndarray,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates by descending upper bound and return the top ``k`` row indices and scores."""
    pending = np.flatnonzero(is_candidate)
    pending = pending[np.argsort(-upper_bounds[pending])]
    rows = pending[:0]
    scores = vectors[:0] @ query
    batch_size = k
    while len(pending) and (len(rows) < k or upper_bounds[pending[0]] >= scores[-1]):
        rows = np.append(rows, pending[:batch_size])
        scores = np.append(scores, np.vecdot(vectors[pending[:batch_size]], query))
        top_k = np.lexsort((ids[rows], -scores))[:k]
        rows = rows[top_k]
        scores = scores[top_k]
        pending = pending[batch_size:]
        batch_size = 2 * batch_size
    return rows, scores
