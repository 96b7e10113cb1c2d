"""Tests for the query plan properties needed to scale to large and skewed inputs."""

import re
from collections import Counter
from contextlib import contextmanager
from uuid import uuid4

import pytest

from lettermend.insights import parked, previews
from lettermend.operators import fanout, fetch, frames, merge, targets
from lettermend.operators.frames import spread
from lettermend.operators.ordering import partition_by_range, with_row_index
from lettermend.operators.repair import chain, rule
from lettermend.plans.decide import decide
from lettermend.queries import merges, repairs, reports, triage
from lettermend.queries.deployment import get_due_letters, open_for_reading
from tests.awkward import letter
from tests.model.letters import NOW
from tests.support import assert_same_rows

NO_COALESCE_CONFIG = {"adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def configured(spark, options):
    for name, value in options.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(f"spark.sql.{name}")


def get_executed_plan(df):
    with configured(df.sparkSession, {"maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_decide_avoids_aggregation_and_runs_python_udf_only_on_transport_failures(
    spark, sample
):
    warehouse = open_for_reading(spark, str(sample))
    # Spark's analyzer fails after 100 iterations; a lower limit ensures headroom for more rules.
    with configured(spark, {"analyzer.maxIterations": "80"}):
        plan = get_executed_plan(
            decide(get_due_letters(warehouse), warehouse.catalog, warehouse.terms)
        )
    assert plan.count("FileScan") == 2 and plan.count("ArrowEvalPython") == 1
    assert re.search(
        "(?s)Union.*ArrowEvalPython.*Filter .* <=> transport.*FileScan.*FileScan", plan
    )
    assert plan.count(" Exchange") == plan.count("REPARTITION_BY_NUM") == 1
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    assert "EqualTo(reprocessed" in plan and "LessThan(failed_timestamp" in plan
    assert not re.search("ENSURE_REQUIREMENTS|SinglePartition|BatchEvalPython", plan)


def test_spread_does_not_repartition_large_input(spark):
    large_df = spark.range(10**12).selectExpr(
        "string(id) AS dlq_id", "now() AS failed_timestamp"
    )
    assert spread(large_df) is large_df


def test_decide_partitions_large_single_file_queue_evenly(spark, sample, monkeypatch):
    monkeypatch.setattr(frames, "_ROW_GROUP_BYTES", 1)
    monkeypatch.setattr(frames, "_BYTES_PER_BUSY_CORE", 1)
    warehouse = open_for_reading(spark, str(sample))
    outcomes_df = decide(get_due_letters(warehouse), warehouse.catalog, warehouse.terms)
    partition_sizes = Counter(outcomes_df.selectExpr("spark_partition_id()").collect())
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert max(partition_sizes.values()) < 2 * partition_sizes.total() / len(
        partition_sizes
    )


def test_partition_count_scales_with_queue_size(spark):
    def get_partition_count(num_rows):
        range_df = spark.range(num_rows)
        letters_df = range_df.selectExpr(
            "string(id) AS dlq_id", "now() AS failed_timestamp"
        )
        plan = get_executed_plan(frames.repartition_evenly(letters_df, like=range_df))
        return int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])

    cores = spark.sparkContext.defaultParallelism
    assert get_partition_count(6 * cores << 24) == 6 * get_partition_count(cores << 24)
    assert get_partition_count(10**9) % cores == 0


def test_decide_uses_all_cores_for_single_file_micro_batch(spark, sample, tmp_path):
    warehouse = open_for_reading(spark, str(sample))
    partition_ids = set()
    reader = spark.readStream.schema(warehouse.letters().schema)
    letters_df = reader.parquet(str(sample), pathGlobFilter="dead_letters.parquet")
    partition_ids_df = decide(
        letters_df, warehouse.catalog, warehouse.terms
    ).selectExpr("spark_partition_id()")
    writer = partition_ids_df.writeStream.foreachBatch(
        lambda df, _: partition_ids.update(df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(partition_ids) == spark.sparkContext.defaultParallelism


def test_rule_does_not_evaluate_cell_attributes_of_other_rules(
    spark, make_tables, monkeypatch
):
    monkeypatch.setitem(
        rule._CELL_ATTRIBUTES, "items", "array(string(raise_error(field.name)))"
    )
    rows = [letter({"event_id": "k"}, dlq_id="a")]
    warehouse = open_for_reading(spark, make_tables(dead_letters=rows).folder)
    resolved_df = targets.addressed(warehouse.letters(), warehouse.catalog)
    rules = [
        rule.Rule(visits="fields", edit=rule.edit("kept", "cell.text")),
        rule.Rule(
            "dlq_id = 'b'", visits="fields", edit=rule.edit("kept"), reads=("items",)
        ),
    ]
    repaired_df = rule.apply_rules(
        chain.with_suspects(resolved_df, warehouse.catalog), rules
    )
    assert repaired_df.first().notes == ["k"]


@pytest.mark.parametrize(
    "query",
    [merges.validate_payloads, repairs.coerce_integers, repairs.reshape_scalar_fields],
)
def test_message_is_parsed_once(spark, sample, query):
    assert (
        get_executed_plan(query(spark, str(sample))).count(
            "aggregate([], original_message"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [reports.backlog_aging, triage.plan_backlog_runs, triage.resolve_targets]
)
def test_unused_message_column_is_pruned(spark, sample, query):
    assert "original_message" not in get_executed_plan(query(spark, str(sample)))


@pytest.mark.parametrize(
    "query", [triage.retry_until_settled, reports.error_signatures]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, query):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(query(spark, str(sample)))
    )


def test_upsert_uses_skew_join_for_hot_key_in_target(spark):
    target_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "sha1(string(id)) AS label"
    )
    updates_df = spark.range(-2, 3).selectExpr("id AS key", "'new' AS label")
    skew_join_config = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_join_config):
        merged_df = merge.upsert(
            target_df, updates_df, "key", {"key": "new.key", "label": "new.label"}
        )
        labels = [row.label for row in merged_df.collect()]
    assert (len(labels), labels.count("new")) == (90_002, 30_004)
    assert "skew=true" in get_executed_plan(merged_df)


def test_archived_discards_from_one_run_are_partitioned_evenly(
    spark, make_tables, monkeypatch
):
    rows = [
        {"raw_original_message": uuid4().hex * 3, "created_at": NOW}
        for _ in range(20_000)
    ]
    warehouse = open_for_reading(spark, make_tables(manual_reviews=rows).folder)
    select_exprs = ("family", "spark_partition_id() AS decision")
    monkeypatch.setattr(
        previews,
        "decide",
        lambda letters_df, *_: spread(letters_df).selectExpr(*select_exprs),
    )
    partition_sizes_df = previews.preview_archive_replay(
        warehouse.archive.scan(), warehouse.catalog, warehouse.terms
    )
    assert max(row.reviews for row in partition_sizes_df.collect()) < 0.6 * len(rows)


def test_fanout_of_single_letter_runs_in_multiple_tasks(spark, make_tables):
    payload = {"event_id": "k", "sku": list(range(400)), "quantity": list(range(400))}
    warehouse = open_for_reading(
        spark, make_tables(dead_letters=[letter(payload, dlq_id="a")]).folder
    )
    resolved_df = targets.addressed(warehouse.letters(), warehouse.catalog)
    children_df = fanout.children(resolved_df, ["sku", "quantity"]).selectExpr(
        "child_no",
        "spark_partition_id() AS task",
        """payload.event_id = format_string('"k__fanout_sku_%s__fanout_quantity_%s"', payload.sku,
            payload.quantity)
            AND child_no = 400 * int(payload.sku) + int(payload.quantity) AS sound""",
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT child_no)",
        "every(sound)",
        "count(DISTINCT task) > 5",
    )
    assert children_df.selectExpr(*agg_exprs).first() == (160_000, 160_000, True, True)


def test_row_indexing_avoids_skew_on_tied_timestamps(spark):
    df = spark.range(9000).selectExpr("IF(id < 6000, 0, id) AS time", "id")
    with configured(spark, NO_COALESCE_CONFIG):
        partition_sizes = (
            partition_by_range(df, ["time", "id"]).groupBy("slice").count().collect()
        )
        assert with_row_index(df, ["time", "id"]).filter("place = id").count() == 9000
    assert max(row["count"] for row in partition_sizes) < 2000


def test_version_gaps_do_not_depend_on_partition_boundaries(spark, tables):
    warehouse = open_for_reading(spark, tables.folder)
    single_partition_df = parked.find_version_gaps(
        warehouse.pending.scan(), warehouse.settings
    )
    with configured(spark, NO_COALESCE_CONFIG):
        assert_same_rows(
            parked.find_version_gaps(warehouse.pending.scan(), warehouse.settings),
            single_partition_df,
        )


def test_fetch_oldest_is_exact_above_top_k_threshold(spark, tables, monkeypatch):
    monkeypatch.setattr(fetch, "TOP_K_ROWS", 10)
    with configured(spark, NO_COALESCE_CONFIG):
        batch_df = fetch.with_position(
            fetch.fetch_oldest(
                get_due_letters(open_for_reading(spark, tables.folder)), 700
            ),
            700,
        )
    expected = [
        (due_letter.dlq_id, position)
        for position, due_letter in enumerate(tables.due[:700], start=1)
    ]
    assert_same_rows(batch_df.select("dlq_id", "position"), expected)


def test_error_signatures_and_totals_use_single_scan(spark, sample):
    plan = get_executed_plan(reports.error_signatures(spark, str(sample)))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert re.search("WindowGroupLimit .*Partial", plan)
