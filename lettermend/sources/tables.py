"""Partitioned Parquet tables with atomic, idempotent writes.

Plain Parquet supports neither MERGE nor transactions, so changes are copy-on-write: Spark writes
new partition directories, then a small commit file lists the directories that make up the table.
Readers use the latest commit and always see a consistent snapshot. Each commit records a write ID,
and writes whose ID is already committed are skipped, so an interrupted job can safely be rerun.

Only one job may commit to a table at a time, though others may keep adding files to its source.
Files are never overwritten or deleted.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lettermend.functions.sql import Sql, column, lit, is_in
from lettermend.sources.files import HadoopFileSystem
from lettermend.sources.landing import FILE_URL, LandingSource, relative_folder_path

_COMMIT_FILE = "commit.json"


class WriteError(RuntimeError):
    """A write failed and left the table unchanged."""


class ConcurrentWriteError(WriteError):
    """Another job committed to the table while this one was writing."""


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot.

    ``added`` lists the partition directories created by this write, and ``kept`` those still active
    from earlier writes. ``absorbed`` lists the source directories whose rows were rewritten into
    them, and ``manifests`` points to the tables that record which source files were rewritten.
    """

    version: int = 0
    write_id: str = ""
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    absorbed: list[str] = field(default_factory=list)
    manifests: list[str] = field(default_factory=list)
    partition_by: dict[str, Sql] | None = None
    schema: dict[str, Any] | None = None
    note: dict[str, Any] | None = None

    @property
    def folders(self) -> list[str]:
        """All active data directories in this snapshot."""
        return self.kept + self.added

    @property
    def added_root(self) -> list[str]:
        """The common root of the added directories, if any. Spark lists it faster than each one."""
        return ["/" + path.split("/")[1] for path in self.added[:1]]

    def successor(self, write_id: str, note: dict[str, Any] | None) -> "Commit":
        """Return the commit for the next version, with no data changes yet."""
        version, paths = self.version + 1, self.folders
        return replace(
            self, version=version, write_id=write_id, kept=paths, added=[], note=note
        )


@dataclass(frozen=True)
class Table:
    """A table combining optional Parquet files at ``source`` with changes committed to ``folder``.

    ``layout`` declares the required columns. Columns missing from stored files are read as null,
    which supports both table creation and additive schema evolution.

    Output files are partitioned like the source, or by the ``partition_by`` expressions if the
    source is unpartitioned, and are sorted by ``cluster_by``. Derived partition columns are
    recomputed on every write and are not part of the table schema.
    """

    spark: SparkSession
    folder: str | None
    source: str | None = None
    layout: StructType = field(default_factory=StructType)
    partition_by: Mapping[str, Sql] = field(default_factory=dict)
    cluster_by: Sequence[str] = ()
    # If set, prune committed directories to those with one of these ``name=value`` path segments.
    scope: frozenset[str] | None = None

    def within(self, partition_column: str, values: Collection[object]) -> "Table":
        """Return a copy that prunes committed partitions to ``values`` for reads and updates."""
        return replace(
            self, scope=frozenset(f"{partition_column}={value}" for value in values)
        )

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit if there is none."""
        path = self.folder and next(
            self._files.matches(f"{self.folder}/commits/*[0-9]"), None
        )
        return self._commit_at(path) if path else Commit()

    def commit_of(self, write_id: str) -> Commit | None:
        """Return the commit for ``write_id``, or None if that write has not been committed."""
        if self.folder is None:
            return None
        for attempt_dir in self._files.matches(
            f"{self.folder}/data/write=*@{escape_path_segment(write_id)}@*"
        ):
            path = f"{self.folder}/commits/{attempt_dir.rpartition('=')[2].partition('@')[0]}"
            if (
                self._files.exists(path)
                and (commit := self._commit_at(path)).write_id == write_id
            ):
                return commit
        return None

    def exists(self) -> bool:
        """Return whether the source exists or any data has been committed."""
        return bool(self._landing() or self.latest().folders)

    def stored_schema(self) -> StructType:
        """Return the stored schema, excluding columns declared only in ``layout``."""
        return self._stored_schema(self.latest(), self._landing())

    def scan(self) -> DataFrame:
        """Read the current snapshot with the declared schema, skipping schema inference."""
        return self._union(
            self._scans(self.latest(), self._landing(), self.layout), self.layout
        )

    def read(self) -> DataFrame:
        """Read the current snapshot with all stored columns, then any missing declared columns."""
        commit, landing = self.latest(), self._landing()
        schema = self._schema(commit, landing)
        return self._union(self._scans(commit, landing, schema), schema)

    def added_by(self, commit: Commit) -> DataFrame:
        """Read the rows written by the given commit."""
        schema = self._schema(commit, None)
        return self._union(self._written(commit.added_root, schema), schema)

    def partition_sizes(self) -> DataFrame:
        """Return each non-empty partition's values as strings, with its row count in ``rows``."""
        commit, landing = self.latest(), self._landing()
        schema = self._schema(commit, landing)
        partition_by = self._partitioning(commit, landing)
        partition_dfs = (
            scan.selectExpr(
                *(
                    f"string({column(name) if name in scan.columns else sql}) AS {column(name)}"
                    for name, sql in partition_by.items()
                )
            )
            for scan in self._scans(commit, landing, schema)
            or [self._union([], schema)]
        )
        return (
            reduce(DataFrame.union, partition_dfs)
            .groupBy(*partition_by)
            .agg(F.expr("count(*) rows"))
        )

    def append(
        self, df: DataFrame, write_id: str, note: dict[str, Any] | None = None
    ) -> Commit:
        """Append rows to the table, storing ``note`` as commit metadata."""
        if existing_commit := self.commit_of(write_id):
            return existing_commit
        base, landing = self.latest(), self._landing()
        schema = _merge_schemas(self._schema(base, landing), df.schema)
        missing = [
            name for name in self._partitioning(base, landing) if name not in df.columns
        ]
        null_columns = {
            f.name: F.lit(None).cast(f.dataType) for f in schema if f.name in missing
        }
        return self._write(
            df.withColumns(null_columns), base.successor(write_id, note), schema
        )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        write_id: str,
        keys: DataFrame | None = None,
        stored_keys: Sequence[Sql] = (),
        among: Sql = "true",
        note: dict[str, Any] | None = None,
    ) -> Commit:
        """Replace the stored rows with the result of applying ``transform`` to them.

        Only partitions with a row matching both the ``among`` predicate and ``keys``, if given, are
        passed to ``transform`` and rewritten, which limits write amplification on large tables.
        ``stored_keys`` provides expressions that derive the join keys from a stored row when they
        are not stored under the same column names.
        """
        if existing_commit := self.commit_of(write_id):
            return existing_commit
        base, landing = self.latest(), self._landing()
        schema = self._schema(base, landing)
        landing_scans = (
            [landing.rows(schema, base.absorbed, base.manifests)] if landing else []
        )
        landing_dirs, committed_dirs = [], self._in_scope(base.folders)
        if landing_scans or keys is not None or among != "true":
            depth = self._files.depth(f"{self.folder}/data")
            scans = [(scan, landing.depth, True) for scan in landing_scans]
            scans += [
                (scan, depth, False) for scan in self._written(committed_dirs, schema)
            ]
            landing_dirs, committed_dirs = _find_folders_with_keys(
                scans, keys, stored_keys, among
            )

        unchanged_dirs = sorted(set(base.folders).difference(committed_dirs))
        commit = replace(base.successor(write_id, note), kept=unchanged_dirs)
        affected_scans = []
        if landing_dirs:
            affected_scans = [
                landing_scans[0].filter(
                    is_in(relative_folder_path(landing.depth), landing_dirs)
                )
            ]
            new_manifests = landing.write_manifest(
                affected_scans[0], f"{self.folder}/absorbed/{uuid4().hex}"
            )
            rewritten_dirs = sorted({*base.absorbed, *landing_dirs})
            commit = replace(
                commit,
                absorbed=rewritten_dirs,
                manifests=base.manifests + new_manifests,
            )
        updated_df = transform(
            self._union(affected_scans + self._written(committed_dirs, schema), schema)
        )
        return self._write(updated_df, commit, updated_df.schema)

    def mark(self, note: dict[str, Any] | None) -> Commit:
        """Create a metadata-only commit containing ``note``."""
        return self._commit(self.latest().successor(f"mark-{uuid4().hex}", note))

    @cached_property
    def _files(self) -> HadoopFileSystem:
        if self.folder is None:
            raise PermissionError("the table is open for reading only")
        return HadoopFileSystem(self.spark, self.folder)

    def _commit_at(self, path: str) -> Commit:
        return Commit(**json.loads(self._files.read_text(f"{path}/{_COMMIT_FILE}")))

    def _landing(self) -> LandingSource | None:
        source_exists = self.source and HadoopFileSystem(
            self.spark, self.source
        ).exists(self.source)
        return LandingSource(self.spark, self.source) if source_exists else None

    def _partitioning(
        self, commit: Commit, landing: LandingSource | None
    ) -> dict[str, Sql]:
        if commit.partition_by is not None:
            return commit.partition_by
        names = landing and landing.partition_columns or self.partition_by
        return {name: self.partition_by.get(name, column(name)) for name in names}

    def _stored_schema(
        self, commit: Commit, landing: LandingSource | None
    ) -> StructType:
        if commit.schema:
            return StructType.fromJson(commit.schema)
        derived_columns = [
            name for name, sql in self.partition_by.items() if sql != column(name)
        ]
        schema = landing.schema(self.layout) if landing else self.layout
        return StructType([f for f in schema if f.name not in derived_columns])

    def _schema(self, commit: Commit, landing: LandingSource | None) -> StructType:
        return _merge_schemas(self._stored_schema(commit, landing), self.layout)

    def _in_scope(self, paths: list[str]) -> list[str]:
        return [
            path
            for path in paths
            if self.scope is None or self.scope & set(path.split("/"))
        ]

    def _scans(
        self, commit: Commit, landing: LandingSource | None, schema: StructType
    ) -> list[DataFrame]:
        landing_scans = (
            [landing.rows(schema, commit.absorbed, commit.manifests)] if landing else []
        )
        all_paths = commit.kept + commit.added_root
        paths = all_paths if self.scope is None else self._in_scope(commit.folders)
        return landing_scans + self._written(paths, schema)

    def _written(self, paths: list[str], schema: StructType) -> list[DataFrame]:
        if not paths:
            return []
        root = f"{self.folder}/data"
        reader = self.spark.read.schema(schema).option("basePath", root)
        return [reader.parquet(*(root + path for path in paths))]

    def _union(self, scans: list[DataFrame], schema: StructType) -> DataFrame:
        if not scans:
            return (
                self.spark.range(1)
                .limit(0)
                .select(F.inline(F.array(F.lit(None).cast(schema))))
            )
        return reduce(
            DataFrame.union, (df.selectExpr(*map(column, schema.names)) for df in scans)
        )

    def _write(self, df: DataFrame, commit: Commit, schema: StructType) -> Commit:
        """Write ``df`` to new directories and commit them along with the retained directories."""
        fs = self._files
        partition_by = self._partitioning(commit, self._landing())
        write_dir = f"/write={commit.version:010d}@{escape_path_segment(commit.write_id)}@{uuid4().hex}"
        partition_columns = list(map(column, partition_by))
        if partition_by:
            df = df.withColumns(
                {name: F.expr(sql) for name, sql in partition_by.items()}
            )
            df = df.hint("rebalance", *map(F.col, partition_columns))
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_columns, *self.cluster_by)
        df.write.parquet(
            f"{self.folder}/data{write_dir}", partitionBy=list(partition_by) or None
        )

        output_paths = fs.matches(
            f"{self.folder}/data{write_dir}" + "/*=*" * len(partition_by)
        )
        added = sorted(
            write_dir + path.partition(write_dir)[2] for path in output_paths
        )
        return self._commit(
            replace(
                commit,
                added=added,
                partition_by=partition_by,
                schema=schema.jsonValue(),
            )
        )

    def _commit(self, commit: Commit) -> Commit:
        commit_dir = f"{self.folder}/commits/{commit.version:010d}"
        if not self._files.claim(commit_dir, _COMMIT_FILE, json.dumps(asdict(commit))):
            raise ConcurrentWriteError(
                f"{self.folder} changed during write {commit.write_id}"
            )
        return commit


def get_scan_size_bytes(scan: DataFrame) -> int:
    """Return the input size of a plain file scan, using statistics from Spark's file listing."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def escape_path_segment(name: str) -> str:
    """Escape a name as a single path segment, encoding special characters as hex code points."""
    return re.sub(r"^[._]|[^A-Za-z0-9_.-]", lambda match: f"~{ord(match[0]):x}~", name)


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    return StructType([*schema, *(f for f in other if f.name not in schema.names)])


def _find_folders_with_keys(
    scans: list[tuple[DataFrame, int, bool]],
    keys: DataFrame | None,
    stored_keys: Sequence[Sql],
    among: Sql,
) -> tuple[list[str], list[str]]:
    """Return the landing and committed directories with matching keys, reading only key columns.

    Each entry in ``scans`` is a tuple of (DataFrame, root depth, whether it reads landing files).
    """
    join_keys = [] if keys is None else keys.columns
    key_columns = list(zip(join_keys, stored_keys or map(column, join_keys)))
    key_scans = [
        scan.filter(among).selectExpr(
            *(f"{sql} AS {column(name)}" for name, sql in key_columns),
            f"{FILE_URL} AS __url",
            f"{lit(is_landing)} AS __landed",
        )
        for scan, _, is_landing in scans
    ]
    if not key_scans:
        return [], []
    df = reduce(DataFrame.union, key_scans)
    files_df = (df.join(keys, join_keys, "left_semi") if join_keys else df).select(
        "__url", "__landed"
    )
    when_clauses = (
        f"WHEN {lit(is_landing)} THEN {relative_folder_path(depth, '__url')}"
        for _, depth, is_landing in scans
    )
    dirs_df = files_df.distinct().selectExpr(
        "__landed", f"CASE __landed {' '.join(when_clauses)} END"
    )
    matched_dirs = dirs_df.distinct().collect()
    committed_dirs = [
        unquote(path) for is_landing, path in matched_dirs if not is_landing
    ]
    return [path for is_landing, path in matched_dirs if is_landing], committed_dirs
