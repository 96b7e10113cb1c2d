"""Access to the dead-letter queue, target tables and auxiliary tables in a warehouse directory."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lettermend.functions.sql import Sql, column, lit
from lettermend.functions.temporal import to_utc_date
from lettermend.session import allow_duplicate_json_keys
from lettermend.settings import Settings
from lettermend.sources import layouts
from lettermend.sources.catalog import Catalog
from lettermend.sources.tables import Table, escape_path_segment
from lettermend.sources.terms import ErrorTerms

# The catalog and error terms are loaded in full and sent to every task, so their size is capped.
MAX_CONFIGURATION_ROWS = 100_000

KEY_BUCKET = "key_bucket"


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables of a single deployment.

    Each table has a read-only source at ``<folder>/<name>.parquet``, either a file or a directory.
    A table with no source starts empty. Jobs write to ``state_folder``; if it is not set, the
    warehouse is read-only.
    """

    spark: SparkSession
    settings: Settings
    folder: str
    state_folder: str | None = None

    def __post_init__(self) -> None:
        allow_duplicate_json_keys(self.spark)

    def using(self, settings: Settings) -> "Warehouse":
        """Return a warehouse over the same tables with the given settings."""
        return self if settings == self.settings else replace(self, settings=settings)

    def at_fixed_time(self) -> "Warehouse":
        """Return a warehouse with ``as_of`` pinned, so all steps of a job use the same time."""
        return self.using(replace(self.settings, as_of=self.settings.now))

    def table(
        self, name: str, schema: StructType | None = None, **options: Any
    ) -> Table:
        """Return a table by name. A configured day partition overrides the default partitioning."""
        physical_name = escape_path_segment(self.settings.stored_as.get(name, name))
        if partition_spec := self.settings.day_partitions.get(name):
            partition_name, _, time_column = partition_spec.partition("=")
            options["partition_by"] = {partition_name: to_utc_date(column(time_column))}
        return Table(
            self.spark,
            folder=self.state_folder and f"{self.state_folder}/{physical_name}",
            source=f"{self.folder}/{physical_name}.parquet",
            layout=schema or StructType(),
            **options,
        )

    def target(self, table_id: str) -> Table:
        """Return a target table with its catalog schema, bucketed by merge key by default."""
        target = self.catalog.targets[table_id]
        buckets = (
            {KEY_BUCKET: self.bucket_of(column(target.merge_key))}
            if target.key_field
            else {}
        )
        return self.table(table_id, target.layout, partition_by=buckets)

    def bucket_of(self, key: Sql) -> Sql:
        """Return a SQL expression that hashes a key into one of the configured buckets."""
        return f"pmod(xxhash64({key}), {self.settings.key_buckets})"

    def stored_keys(self, table_ids: Iterable[str]) -> DataFrame:
        """Return the ``target_table`` and ``key`` of every row in the given target tables."""
        keys_df = self.spark.sql("SELECT '' AS target_table, '' AS key LIMIT 0")
        for table_id in table_ids:
            if key_field := self.catalog.targets[table_id].key_field:
                target_df = self.target(table_id).scan()
                keys_df = keys_df.union(
                    target_df.selectExpr(
                        lit(table_id), f"string({column(key_field.name)})"
                    )
                )
        return keys_df

    def letters(self) -> DataFrame:
        """Read all dead letters from the queue using the full schema."""
        table = replace(self.queue, layout=layouts.LETTERS_SCHEMA)
        id_column = self.settings.id_column
        if id_column in ("dlq_id", ""):
            return table.scan()
        return table.read().withColumn("dlq_id", F.expr(f"string({column(id_column)})"))

    @property
    def queue(self) -> Table:
        """The dead-letter queue table, without adding any missing optional columns."""
        partitions = {
            "reprocessed": column("reprocessed"),
            "failed_day": to_utc_date("failed_timestamp"),
        }
        return self.table(
            self.settings.queue_table,
            layouts.PLAIN_LETTERS_SCHEMA,
            partition_by=partitions,
        )

    @property
    def archive(self) -> Table:
        """Discarded dead letters, retained for manual review."""
        return self.table(self.settings.archive_table, layouts.MANUAL_REVIEWS_SCHEMA)

    @property
    def fix_log(self) -> Table:
        """Payloads before and after repair."""
        return self.table(self.settings.fix_log_table, layouts.FIX_RESULTS_SCHEMA)

    @property
    def pending(self) -> Table:
        """Change events buffered until they can be applied in order."""
        return self.table(
            self.settings.pending_table,
            layouts.PENDING_CHANGES_SCHEMA,
            partition_by={"created_day": to_utc_date("created_at")},
            cluster_by=("status", "error_type", "target_table", "merge_key_value"),
        )

    @property
    def outbox(self) -> Table:
        """Messages waiting to be published to the retry topic."""
        return self.table(self.settings.outbox_table, layouts.RETRY_OUTBOX_SCHEMA)

    @property
    def attempts(self) -> Table:
        """Results of previous attempts to write to the warehouse or the retry topic."""
        return self.table("write_attempts", layouts.WRITE_ATTEMPTS_SCHEMA)

    @property
    def metrics(self) -> Table:
        """Metric points for running and completed jobs."""
        return self.table("job_metrics", layouts.JOB_METRICS_SCHEMA)

    @property
    def target_fields(self) -> Table:
        """The catalog as a table, one row per field."""
        return self.table("target_fields", layouts.TARGET_FIELDS_SCHEMA)

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog of target table schemas."""
        return Catalog.from_rows(
            _load_configuration_rows(self.target_fields), self.settings
        )

    @cached_property
    def terms(self) -> ErrorTerms:
        """The error types and phrases used for routing."""
        return ErrorTerms.from_rows(
            _load_configuration_rows(
                self.table("error_terms", layouts.ERROR_TERMS_SCHEMA)
            )
        )


def _load_configuration_rows(table: Table) -> list[tuple]:
    """Collect a configuration table. Reject an empty one, as it would misroute dead letters."""
    rows = table.scan().limit(MAX_CONFIGURATION_ROWS + 1).toArrow()
    if not 0 < len(rows) <= MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"{table.source} must hold between 1 and {MAX_CONFIGURATION_ROWS} rows"
        )
    return list(zip(*(values.to_numpy().tolist() for values in rows.columns)))
