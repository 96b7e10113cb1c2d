"""Tests for auditing stored table schemas against the catalog."""

from lettermend.operators import stored_schemas
from lettermend.queries import merges
from lettermend.sources.catalog import Field, TargetTable
from tests.support import assert_same_rows


def test_audit_reports_schema_mismatches_and_missing_values_at_every_depth(spark):
    label_field = Field("label", "STRING", "REQUIRED")
    fields = (
        Field("id", "INTEGER", "REQUIRED"),
        Field("Note", "STRING"),
        Field(
            "box",
            "RECORD",
            "NULLABLE",
            (label_field, Field("grams", "INT64", "REQUIRED")),
        ),
        Field("parcels", "RECORD", "NULLABLE", (label_field,)),
    )
    stored_df = spark.createDataFrame(
        [
            (None, "n", ("", 1), [("",), (None,), ("a",)]),
            (1, None, None, [None, ("a",)]),
            (2, None, ("a", None), None),
        ],
        "id long, note string, box struct<label: string, grams: int>,"
        " parcels array<struct<label: string>>",
    )
    audit_df = stored_schemas.audit_schemas(
        {"t": (stored_df, TargetTable("t", fields, "id"))}
    )
    assert_same_rows(
        audit_df.filter("NOT mergeable").select(
            "field_path", "finding", "missing_rows"
        ),
        [
            ("id", "ok", 1),
            ("Note", "not_stored", None),
            ("note", "not_listed", None),
            ("box", "ok", None),
            ("box.label", "ok", 1),
            ("box.grams", "type_mismatch", None),
            ("parcels", "mode_mismatch", None),
            ("parcels.label", "ok", 1),
        ],
    )


def test_sample_target_schemas_match_catalog(spark, sample):
    catalog_df = spark.read.parquet(f"{sample}/target_fields.parquet")
    assert_same_rows(
        merges.audit_all_targets(spark, str(sample)).drop("missing_rows"),
        catalog_df.selectExpr("table_id", "field_path", "'ok'", "true"),
    )
