"""Tests for atomic, idempotent table writes and the scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lettermend.sources import scratch
from lettermend.sources.files import HadoopFileSystem
from lettermend.sources.tables import ConcurrentWriteError, Table
from tests.support import assert_same_rows


def make_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr("id", "'old' AS label")


def make_label_updater(key):
    return lambda df: df.selectExpr("id", f"IF(id = {key}, 'new', label) AS label")


@pytest.fixture
def table(spark, tmp_path):
    source_path = str(tmp_path / "land ing%20zone")
    for start in (0, 2):
        make_range_df(spark, start, start + 2).write.parquet(
            f"{source_path}/pair={start // 2} +%25"
        )
    return Table(
        spark,
        str(tmp_path / "state"),
        source_path,
        partition_by={"pair": "id DIV 2 || ' +%'"},
    )


def test_append_is_idempotent(spark, table):
    for _ in range(2):
        table.append(make_range_df(spark, 4, 5), "odd/id: *")
    assert table.read().count() == 5


def test_append_evolves_schema_with_nulls_for_existing_rows(spark, table):
    table.append(spark.sql("SELECT true AS fresh, 9L AS id"), "wider")
    assert_same_rows(table.read().filter("id > 2"), [(3, "old", None), (9, None, True)])


def test_failed_write_is_not_committed(spark, table):
    with pytest.raises(PySparkException):
        table.update(lambda df: df.filter("isnull(assert_true(id < 3))"), "broken")
    assert table.commit_of("broken") is None
    assert table.read().count() == 4


def test_update_rewrites_only_partitions_with_matching_keys(spark, table):
    for key in (3, 0, 2):
        commit = table.update(
            make_label_updater(key), f"set-{key}", keys=spark.range(key, key + 1)
        )
        assert table.added_by(commit).count() == 2
    assert_same_rows(table.read(), [(0, "new"), (1, "old"), (2, "new"), (3, "new")])


def test_update_with_new_keys_does_not_rewrite_existing_rows(spark, table):
    new_df = make_range_df(spark, 7, 8)
    commit = table.update(
        lambda df: df.union(new_df), "insert", keys=new_df.select("id")
    )
    assert (table.added_by(commit).count(), table.read().count()) == (1, 5)


def test_table_includes_source_files_added_after_update(spark, table):
    table.update(make_label_updater(0), "first")
    for key in (1, 4):
        make_range_df(spark, key, key + 1).write.parquet(
            f"{table.source}/pair={key // 2} +%25", "append"
        )
    assert_same_rows(
        table.read(), [(0, "new"), *((key, "old") for key in (1, 1, 2, 3, 4))]
    )
    table.update(make_label_updater(1), "second", keys=spark.range(1, 2))
    assert_same_rows(
        table.read().filter("id < 2"), [(0, "new"), (1, "new"), (1, "new")]
    )


def test_updated_row_moves_to_new_partition(spark, table):
    commit = table.update(
        lambda df: df.selectExpr("IF(id = 0, 9, id) AS id", "label"),
        "move",
        spark.range(1),
    )
    assert_same_rows(table.partition_sizes(), [("0 +%", 1), ("1 +%", 2), ("4 +%", 1)])
    assert ".parquet" not in repr(commit)


def test_exactly_one_concurrent_writer_claims_a_version(spark, tmp_path):
    claim_version = partial(
        HadoopFileSystem(spark, str(tmp_path)).claim, f"{tmp_path}/1", "commit"
    )
    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(claim_version, "abcdefgh")) == 1


def test_write_fails_on_concurrent_commit(spark, table):
    def simulate_concurrent_commit(df):
        table.append(make_range_df(spark, 4, 5), "faster")
        return df

    with pytest.raises(ConcurrentWriteError):
        table.update(simulate_concurrent_commit, "slower")
    assert table.read().count() == 5


def test_table_without_state_directory_is_read_only(spark, table):
    with pytest.raises(PermissionError):
        Table(spark, None, table.source).append(make_range_df(spark, 0, 1), "denied")


def test_staged_data_is_written_to_scratch_directory_and_deleted_on_exit(spark):
    scratch_root = Path(scratch.session_folder(spark).removeprefix("file:")).parent
    with scratch.staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.is_relative_to(scratch_root) and staged_df.count() == 3
    assert scratch_root.exists() and not staged_file.exists()


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.session_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
