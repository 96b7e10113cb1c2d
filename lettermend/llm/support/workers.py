"""Helpers for running NumPy code on executors over size-bounded Arrow slices."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import lettermend
from lettermend.functions.sql import column
from lettermend.llm.support.arrays import from_blobs
from lettermend.sources.files import HadoopFileSystem
from lettermend.sources.scratch import session_folder

# Intermediate arrays are many times larger than the input text, so Arrow batches are split further.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def named(name: str, frame: DataFrame | None = None) -> Column:
    """Return the column with this literal name. Pass ``frame`` to disambiguate it in a join."""
    return F.col(column(name)) if frame is None else frame[column(name)]


def sanitize_text(text: Column) -> Column:
    """Make text safe to pass to Python: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def build_row_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a join key from the text hash and the id, since either alone may have duplicates."""
    return F.concat_ws(
        "|", F.xxhash64(named(text_column, docs)), named(id_column, docs)
    )


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive bounded slices of strings or blobs. Oversized values get their own slice."""
    offsets = from_blobs(values)[1]
    start = 0
    while start < len(values):
        byte_limit_stop = (
            offsets.searchsorted(offsets[start] + SLICE_BYTES, "right") - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield values[start:stop]
        start = stop


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch at the boundaries that ``iter_slices`` picks for column ``name``."""
    for batch in batches:
        start = 0
        for chunk in iter_slices(batch[name]):
            yield batch.slice(start, len(chunk))
            start += len(chunk)


def make_column_udf(
    spark: SparkSession, apply: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function over non-null string or binary arrays as an Arrow UDF.

    ``apply`` is broadcast, so it can be a model's method as long as the model's size is bounded.
    """
    distribute_package(spark)
    broadcast_func = spark.sparkContext.broadcast(apply)

    @F.arrow_udf(return_type)
    def apply_to_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(chunk) for chunk in iter_slices(values)]
        )

    return apply_to_slices


def map_batches(
    frame: DataFrame,
    apply: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a broadcast function."""
    distribute_package(frame.sparkSession)
    broadcast_func = frame.sparkSession.sparkContext.broadcast(apply)
    return frame.mapInArrow(lambda batches: broadcast_func.value(batches), schema)


def map_groups(
    frame: DataFrame, key: str, apply: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a broadcast function. The caller must bound the group size."""
    distribute_package(frame.sparkSession)
    broadcast_func = frame.sparkSession.sparkContext.broadcast(apply)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return broadcast_func.value(group)

    return frame.groupBy(key).applyInArrow(apply_to_group, schema)


def sum_vectors(
    frame: DataFrame,
    vector_of: Callable[[Iterable[pa.Array]], np.ndarray],
    size: int,
    chunk_size: int = 1,
) -> np.ndarray:
    """Sum the integer vectors that each task computes from its slices of a one-column DataFrame.

    Vectors are shuffled as rows of ``chunk_size`` elements, and all-zero rows are skipped.
    Use 1 for sparse vectors and a few dozen for dense ones.
    """
    names = ["place", *(f"value_{i}" for i in range(chunk_size))]
    schema = ", ".join(["place int", *(f"{name} long" for name in names[1:])])
    chunks_df = map_batches(
        frame, partial(_emit_vector_chunks, vector_of, names), schema
    )
    chunk_indices, *sums = chunks_df.groupBy("place").sum(*names[1:]).toArrow().columns
    total = np.zeros((math.ceil(size / chunk_size), chunk_size), np.int64)
    total[chunk_indices.to_numpy()] = np.column_stack(sums)
    return total.ravel()[:size]


def _emit_vector_chunks(
    vector_of: Callable[[Iterable[pa.Array]], np.ndarray],
    names: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vector = vector_of(
        values for batch in batches for values in iter_slices(batch.column(0))
    )
    chunk_size = len(names) - 1
    chunks = np.pad(vector, (0, -len(vector) % chunk_size)).reshape(-1, chunk_size)
    chunk_indices = np.flatnonzero(chunks.any(axis=1)).astype(np.int32)
    yield pa.record_batch([chunk_indices, *chunks[chunk_indices].T], names)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(lettermend.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    session_dir = session_folder(spark)
    fs = HadoopFileSystem(spark, session_dir)
    path = f"{session_dir}/{session_dir.rpartition('/')[2]}.zip"
    fs.publish(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
    _initialized_contexts.add(spark.sparkContext)
