"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Materialized data survives executor loss, so a job never has to recompute upstream stages, which
could produce different results.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lettermend.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Use small row groups and check their size after every row to bound reader memory for large rows.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def session_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    return HadoopFileSystem(spark, _get_checkpoint_dir(spark)).session_folder()


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, retaining the files for later lazy reads."""
    return _write_and_read_back(
        frame, session_folder(frame.sparkSession), *partition_by
    )


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse within the context, and delete its files on exit."""
    spark = frame.sparkSession
    with HadoopFileSystem(
        spark, _get_checkpoint_dir(spark)
    ).temporary_folder() as temp_dir:
        yield _write_and_read_back(frame, temp_dir)


def _write_and_read_back(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    frame.write.partitionBy(*partition_by).options(**_PARQUET_WRITE_OPTIONS).parquet(
        f"{path}/rows"
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{path}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lettermend-"))
    return sc.getCheckpointDir()
