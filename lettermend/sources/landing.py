"""Read-only access to the Parquet files that upstream jobs write to a table's landing zone."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lettermend.functions.sql import Sql, lit, is_in
from lettermend.functions.text import replaced
from lettermend.sources.files import HadoopFileSystem

FILE_URL = "_metadata.file_path"


def relative_file_path(depth: int, url: Sql = FILE_URL) -> Sql:
    """Build SQL for a file path without its first ``depth`` segments, stable across table moves."""
    return replaced(url, rf"\A[^:]*:(?://[^/]*)?+(?:/[^/]+){{{depth}}}")


def relative_folder_path(depth: int, url: Sql = FILE_URL) -> Sql:
    """Build SQL for the relative path of a file's parent directory."""
    return replaced(relative_file_path(depth, url), r"/[^/]*\z")


@dataclass(frozen=True)
class LandingSource:
    """A Parquet file, or a directory of Parquet files that ingestion jobs may keep appending to.

    Subdirectories named ``column=value`` are partitions, and their values are read as columns.
    """

    spark: SparkSession
    path: str

    @cached_property
    def depth(self) -> int:
        """The depth of the source path, used to derive relative file and directory paths."""
        return self._files.depth(self.path)

    @cached_property
    def partition_columns(self) -> list[str]:
        """The partition columns discovered from directory names."""
        names, path = [], self.path
        while self._is_folder and (
            path := next(self._files.matches(f"{path}/*=*"), None)
        ):
            if self._files.is_folder(path):
                names.append(path.rpartition("/")[2].partition("=")[0])
        return names

    def schema(self, declared_schema: StructType) -> StructType:
        """Infer the stored schema, falling back to the declared schema.

        Directory names carry no types, so partition columns use their declared types if available.
        """
        try:
            inferred = self.spark.read.parquet(self.path, **self._options).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return declared_schema
        overrides = set(self.partition_columns) & set(declared_schema.names)
        return StructType(
            [declared_schema[f.name] if f.name in overrides else f for f in inferred]
        )

    def rows(
        self,
        schema: StructType,
        rewritten_dirs: Sequence[str],
        manifests: Sequence[str],
    ) -> DataFrame:
        """Read the source, excluding files in ``rewritten_dirs`` that are listed in ``manifests``.

        Excluded files are not opened. Files added to those directories later are still read.
        """
        df = self.spark.read.schema(schema).parquet(self.path, **self._options)
        if not rewritten_dirs:
            return df
        if not self._is_folder:
            return df.filter(lit(False))
        in_rewritten_dir = is_in(relative_folder_path(self.depth), rewritten_dirs)
        file_path = relative_file_path(self.depth)
        listing_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        manifest_df = self.spark.read.schema("file string").parquet(*manifests)
        files_df = listing_df.filter(in_rewritten_dir).selectExpr(
            f"{file_path} AS file"
        )
        new_files = [
            row.file
            for row in files_df.join(manifest_df, "file", "left_anti").collect()
        ]
        return df.filter(f"NOT {in_rewritten_dir} OR {is_in(file_path, new_files)}")

    def write_manifest(self, df: DataFrame, path: str) -> list[str]:
        """Write a manifest of the input files of ``df`` and return its path in a list.

        A single-file source cannot receive new files, so it needs no manifest and returns ``[]``.
        """
        if not self._is_folder:
            return []
        urls_df = df.selectExpr(f"{FILE_URL} AS url").distinct()
        urls_df.selectExpr(
            f"{relative_file_path(self.depth, 'url')} AS file"
        ).write.parquet(path)
        return [path]

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    @cached_property
    def _is_folder(self) -> bool:
        return self._files.is_folder(self.path)

    @property
    def _options(self) -> dict[str, bool]:
        return {"recursiveFileLookup": not self.partition_columns}
