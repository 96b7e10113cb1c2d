"""Read from a dead-letter queue (DLQ) table and record outcomes, with or without an ID column."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lettermend.functions.sql import Sql, column, lit, is_in, struct
from lettermend.operators import decisions, fetch, hints
from lettermend.operators.decisions import VERDICT_COLUMNS
from lettermend.settings import Settings
from lettermend.sources import layouts
from lettermend.sources.tables import Table

# Content hash that identifies a failure. A redelivered record has the same hash.
COMPOSITE_IDENTITY = "sha2(to_json({}), 256)".format(
    struct(
        message="original_message",
        error="error_type",
        time="unix_micros(failed_timestamp)",
        table="coalesce(table_name, '')",
        job="coalesce(pipeline_job_id, '')",
        retries="coalesce(try_cast(retry_count AS BIGINT), -1)",
    )
)


class DeadLetterQueue:
    """A dead-letter table. The ID and verdict columns are optional and used when present."""

    def __init__(self, table: Table, settings: Settings):
        self._table = table
        self._settings = settings

    @cached_property
    def _schema(self) -> StructType:
        table_name = self._settings.queue_table
        if not self._table.exists():
            raise FileNotFoundError(f"the queue {table_name} does not exist")
        schema = self._table.stored_schema()
        if missing_columns := [
            name
            for name in layouts.PLAIN_LETTERS_SCHEMA.names
            if name not in schema.names
        ]:
            raise ValueError(
                f"the queue {table_name} lacks the columns {', '.join(missing_columns)}"
            )
        return schema

    @property
    def has_ids(self) -> bool:
        """Whether the table has an ID column. If not, ``COMPOSITE_IDENTITY`` is used instead."""
        return self._settings.id_column in self._schema.names

    @property
    def _row_id(self) -> Sql:
        return (
            f"string({column(self._settings.id_column)})"
            if self.has_ids
            else COMPOSITE_IDENTITY
        )

    def due(self) -> DataFrame:
        """Return all records due for reprocessing, each with a unique ``dlq_id``."""
        queue_df = replace(self._table, layout=self._schema).scan()
        due_df = fetch.due(queue_df, self._settings).selectExpr(
            f"{self._row_id} AS dlq_id", *layouts.PLAIN_LETTERS_SCHEMA.names
        )
        return due_df if self.has_ids else _deduplicate_by_identity(due_df)

    def limited(self, due_df: DataFrame) -> DataFrame:
        """Return the oldest ``run_size`` records, or all records if no limit is set."""
        batch_size = self._settings.run_size
        return fetch.fetch_oldest(due_df, batch_size) if batch_size else due_df

    def fetch(self) -> DataFrame:
        """Fetch the batch of records for one run."""
        return self.limited(self.due())

    def stamp(self, verdicts_df: DataFrame, write_id: str) -> None:
        """Write verdicts to rows not yet reprocessed. Expects at most one per ``dlq_id``."""
        self._table.update(
            lambda existing_df: self._stamped(existing_df, verdicts_df),
            write_id,
            keys=verdicts_df.select("dlq_id"),
            stored_keys=[self._row_id],
            among="NOT reprocessed",
        )

    def _stamped(self, existing_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
        verdict_structs_df = verdicts_df.select(
            F.struct("dlq_id", *VERDICT_COLUMNS).alias("stamp")
        )
        is_final = f"stamp.decision <> {lit(decisions.RETRY_PENDING)}"
        is_retry = is_in(
            "stamp.decision", (decisions.RETRY_PENDING, decisions.REQUEUED)
        )
        count_type = existing_df.schema["retry_count"].dataType.simpleString()
        updates = {
            "reprocessed": (is_final, "true"),
            "reprocessed_timestamp": (is_final, lit(self._settings.now)),
            "retry_count": (
                is_retry,
                f"CAST({hints.NEXT_RETRY_COUNT} AS {count_type})",
            ),
            **{name: ("isnotnull(stamp)", f"stamp.{name}") for name in VERDICT_COLUMNS},
        }
        new_values = {
            name: F.expr(f"IF({condition}, {value}, {name})")
            for name, (condition, value) in updates.items()
            if name in existing_df.columns
        }
        # Rows that were already reprocessed skip the join.
        join_condition = F.expr(f"{self._row_id} = stamp.dlq_id")
        joined_df = existing_df.filter("NOT reprocessed").join(
            verdict_structs_df, join_condition, "left"
        )
        unchanged_df = existing_df.filter("reprocessed OR isnull(reprocessed)")
        return joined_df.withColumns(new_values).drop("stamp").union(unchanged_df)


def _deduplicate_by_identity(df: DataFrame) -> DataFrame:
    """Deduplicate by ``dlq_id``, keeping the row that sorts first by error message and details.

    Rows with a null ``original_message`` cannot be identified reliably, so they are excluded.
    """
    sort_columns = ["error_message", "error_details"]
    other_columns = [
        name for name in layouts.PLAIN_LETTERS_SCHEMA.names if name not in sort_columns
    ]
    return (
        df.filter("isnotnull(original_message)")
        .groupBy("dlq_id")
        .agg(F.min(F.struct(*sort_columns, *other_columns)).alias("letter"))
        .select("dlq_id", "letter.*")
    )
