"""Helpers for reading file streams and processing them with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lettermend.sources.files import HadoopFileSystem
from lettermend.sources.tables import escape_path_segment
from lettermend.sources.warehouse import Warehouse


def arrivals(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read a Parquet directory or single file at ``path`` as a stream with the given schema."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    if HadoopFileSystem(spark, path).is_folder(path):
        return reader.parquet(path)
    # Spark can stream from a single file only if its path is a glob pattern.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its write ID.

    The write ID is stable across retries. Without an ``interval``, the query stops after processing
    all available data. The checkpoint is stored alongside the output tables because they must stay
    consistent with each other.
    """
    if warehouse.state_folder is None:
        raise PermissionError("a stream needs a warehouse with a state folder")
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, f"{name}-{batch_id}")
        )
        .option(
            "checkpointLocation",
            f"{warehouse.state_folder}/{escape_path_segment(name)}.checkpoint",
        )
        .trigger(**trigger)
        .start()
    )
