"""Tests for warehouse commits, resumable runs, table maintenance and the scratch directory."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallbook.operators.keys import append_with_surrogate_keys
from stallbook.plans import compaction
from stallbook.plans.compaction import compact
from stallbook.session import run_concurrently
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import pinned, new_scratch_path, scratch_scope
from tests.support import get_final_plan, collect_sorted_rows, settings

NUMBERS_TABLE = Table("numbers", (Field("id", "bigint"),))
PARTITIONED_TABLE = Table(
    "by_rest", (Field("id", "bigint"), Field("rest", "int")), partition_by="rest"
)


def collect_ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def with_remainder(df):
    return df.withColumn("rest", F.col("id") % 3)


def test_writes_are_invisible_to_readers_until_commit(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(3))
        assert collect_ids(txn.read(NUMBERS_TABLE)) == [0, 1, 2]
        with pytest.raises(LookupError):
            warehouse.read(NUMBERS_TABLE)
    assert collect_ids(warehouse.read(NUMBERS_TABLE)) == [0, 1, 2]


def test_failed_write_aborts_entire_transaction(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(3))
    failing_df = with_remainder(spark.range(99).filter("assert_true(id < 90) IS NULL"))
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(9))
        txn.replace(PARTITIONED_TABLE, failing_df)
    assert collect_ids(warehouse.read(NUMBERS_TABLE)) == [0, 1, 2]
    assert PARTITIONED_TABLE not in warehouse


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(3))
    original_df = warehouse.read(NUMBERS_TABLE)
    with warehouse.change() as txn:
        txn.replace(NUMBERS_TABLE, original_df.selectExpr("id + 10 AS id"))
    assert collect_ids(warehouse.read(NUMBERS_TABLE)) == [10, 11, 12]
    assert collect_ids(original_df) == [0, 1, 2]


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.replace(NUMBERS_TABLE, spark.range(1))
        with warehouse.change() as fast_txn:
            fast_txn.replace(NUMBERS_TABLE, spark.range(2))
    assert collect_ids(warehouse.read(NUMBERS_TABLE)) == [0, 1]


def test_create_applies_schema_and_preserves_existing_table(spark, warehouse):
    with warehouse.change() as txn:
        txn.create(PARTITIONED_TABLE)
        assert txn.read(PARTITIONED_TABLE).dtypes == [("id", "bigint"), ("rest", "int")]
        txn.append(PARTITIONED_TABLE, with_remainder(spark.range(2)))
        txn.create(PARTITIONED_TABLE)
    assert collect_ids(warehouse.read(PARTITIONED_TABLE)) == [0, 1]


def test_added_column_is_null_for_existing_rows(spark, warehouse):
    note_field = Field("note", "string")
    new_rows_df = spark.range(1, 2).withColumn("note", F.lit("new"))
    with warehouse.change() as txn:
        txn.replace(NUMBERS_TABLE, spark.range(1))
        with pytest.raises(ValueError, match="is stored as"):
            txn.append(NUMBERS_TABLE.with_fields(note_field), new_rows_df)
        with pytest.raises(ValueError, match="cannot be required"):
            txn.add_column(NUMBERS_TABLE, Field("note", "string", required=True))
        txn.add_column(NUMBERS_TABLE, note_field)
        txn.append(NUMBERS_TABLE.with_fields(note_field), new_rows_df)
    assert collect_sorted_rows(warehouse.read(NUMBERS_TABLE)) == [(0, None), (1, "new")]


def test_table_supports_partition_overwrite_and_pruning(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(PARTITIONED_TABLE, with_remainder(spark.range(6)))
        txn.replace_partitions(
            PARTITIONED_TABLE, with_remainder(spark.range(10, 11)), [1, 2]
        )
    assert collect_ids(warehouse.read(PARTITIONED_TABLE)) == [0, 3, 10]
    assert "PartitionFilters: [isnotnull(rest" in get_final_plan(
        warehouse.read(PARTITIONED_TABLE).filter("rest = 1")
    )


def test_run_resumes_only_with_same_run_id_and_base_version(spark, warehouse):
    loads = []

    def run_load(run_id, interrupt):
        with warehouse.change(run_id) as txn:
            txn.once(
                NUMBERS_TABLE.name,
                lambda: loads.append(txn.replace(NUMBERS_TABLE, spark.range(2))),
            )
            if interrupt:
                raise InterruptedError

    for run_id in ("monday", "monday", "tuesday"):
        with pytest.raises(InterruptedError):
            run_load(run_id, interrupt=True)
    run_load("monday", interrupt=False)
    assert len(loads) == 2
    assert collect_ids(warehouse.read(NUMBERS_TABLE)) == [0, 1]
    run_load("monday", interrupt=False)
    assert len(loads) == 3


def test_surrogate_keys_continue_from_max_existing_key(spark, warehouse):
    unkeyed_df = spark.range(2).selectExpr("id AS rest")
    with warehouse.change() as txn:
        txn.replace(PARTITIONED_TABLE, with_remainder(spark.range(40, 41)))
    for _ in range(2):
        with warehouse.change() as txn:
            append_with_surrogate_keys(txn, PARTITIONED_TABLE, unkeyed_df, ["rest"])
    assert collect_ids(warehouse.read(PARTITIONED_TABLE)) == [40, 41, 42, 43, 44]


def test_compaction_merges_fragmented_partitions_and_preserves_rows_and_metadata(
    spark, warehouse
):
    with warehouse.change() as txn:
        for row_id in (0, 3, 6, 7):
            txn.append(NUMBERS_TABLE, spark.range(row_id, row_id + 1))
            txn.append(
                PARTITIONED_TABLE, with_remainder(spark.range(row_id, row_id + 1))
            )
        txn.set_note(NUMBERS_TABLE, "seen", 4)

    assert compact(warehouse, max_loads=2) == ["numbers", "by_rest"]
    snapshot = warehouse.snapshot()
    assert (
        collect_ids(snapshot.read(NUMBERS_TABLE))
        == collect_ids(snapshot.read(PARTITIONED_TABLE))
        == [0, 3, 6, 7]
    )
    assert [len(table.folders) for table in snapshot.tables.values()] == [1, 2]
    assert snapshot.note(NUMBERS_TABLE, "seen") == 4
    assert compact(warehouse, max_loads=2) == []
    assert warehouse.snapshot().version == snapshot.version


@pytest.mark.parametrize(("sort_bytes", "files"), [(128_000, 3), (1, 8)])
def test_compaction_sorts_in_bounded_tasks_and_at_least_halves_file_count(
    spark, warehouse, monkeypatch, sort_bytes, files
):
    monkeypatch.setattr(compaction, "SORT_BYTES", sort_bytes)
    with warehouse.change() as txn:
        for start in range(2):
            txn.append(NUMBERS_TABLE, spark.range(start, 8000, 2, numPartitions=8))

    assert compact(warehouse) == ["numbers"]
    ids_per_file = [
        collect_ids(spark.read.parquet(path))
        for path in warehouse.read(NUMBERS_TABLE).inputFiles()
    ]
    assert len(ids_per_file) == files
    assert [row_id for ids in sorted(ids_per_file) for row_id in ids] == list(
        range(8000)
    )
    assert compact(warehouse) == []


def test_stale_folders_exclude_retained_versions_and_unfinished_runs(spark, warehouse):
    def get_folder_name(df):
        return Path(df.inputFiles()[0]).parent.name

    written_folders = []
    for _ in range(3):
        with warehouse.change() as txn:
            written_folders.append(
                get_folder_name(txn.replace(NUMBERS_TABLE, spark.range(1)))
            )
    with pytest.raises(InterruptedError), warehouse.change("unfinished") as txn:
        txn.replace(NUMBERS_TABLE, spark.range(1))
        raise InterruptedError
    assert [
        Path(folder).name for folder in warehouse.stale_folders(2)
    ] == written_folders[:1]


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up_on_scope_exit(spark, tmp_path):
    (tmp_path / "not ours").mkdir()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    with settings(session, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope(
        session
    ):
        assert new_scratch_path(session, "any").startswith(str(tmp_path))
        (df,) = run_concurrently(session, lambda: pinned(session.range(3)))
        assert str(tmp_path) in df.inputFiles()[0]
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_scratch_does_not_fall_back_to_local_dir_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with scratch_scope(session):
        assert pinned(session.range(3)).count() == 3

    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        pinned(session.range(3))
