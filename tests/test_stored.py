from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from newstide import session
from newstide.operators.merging import make_sum_merge
from newstide.sources.filesystem import FileSystemDirectory
from newstide.sources.stored import MergedTable, VersionedOutput, StoredTable
from newstide.sources.tables import read_table
from tests.comparison import assert_rows_equal
from tests.frames import create_df, to_local_path
from tests.stops import fail_before_commit

SCHEMA = "key string, n bigint"


def test_rerun_replaces_output_only_on_successful_commit(spark, tmp_path):
    output = VersionedOutput(spark, f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        output.current()
    first_path = output.publish(spark.range(3).write.parquet)
    with fail_before_commit("out", 2):
        output.publish(spark.range(4).write.parquet)
    assert output.current() == first_path
    output.publish(spark.range(5).write.parquet)
    assert spark.read.parquet(output.current()).count() == 5
    assert len(output.superseded()) == 2 and first_path in output.superseded()


def test_reading_output_root_fails_instead_of_mixing_versions(spark, tmp_path):
    for _ in range(2):
        VersionedOutput(spark, str(tmp_path)).publish(spark.range(3).write.csv)
    with pytest.raises(AnalysisException):
        spark.read.csv(str(tmp_path))


def test_output_is_rewritten_only_when_signature_changes(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    written_paths = []
    paths = [
        output.publish(written_paths.append, signature) for signature in ("a", "a", "b")
    ]
    assert paths == [written_paths[0], written_paths[0], written_paths[1]]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for n in (1, 2):
        table.replace(create_df(spark, SCHEMA, [("a", n)]))
    assert_rows_equal(table.read(), [("a", 2)])
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 0, 1, 0):
        table.append(create_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])
    assert_rows_equal(table.read(version=1), [("a", 0)])


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/a folder", SCHEMA, partition_by=["key"])
    table.replace(
        create_df(spark, SCHEMA, [("007", 1), ("a/b c%", 2), ("gone", 3), (None, 4)])
    )
    original_files = set(table.read().inputFiles())
    table.replace_partitions(
        create_df(spark, SCHEMA, [("a/b c%", 20), ("new", 5)]), emptied=["key=gone"]
    )
    assert_rows_equal(table.read(), [("007", 1), ("a/b c%", 20), (None, 4), ("new", 5)])
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_merged_table_compacts_updates(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, make_sum_merge(["key"]), fan_in=2)
    for update in range(1, 8):
        table.append(create_df(spark, SCHEMA, [("a", update), (None, 1), (None, 1)]))
        assert len(table.state().parts) == update.bit_count()
    assert_rows_equal(table.read(), [("a", 28), (None, 14)])
    assert_rows_equal(
        table.read(version=4, only=lambda df: df.filter("key = 'a'")), [("a", 10)]
    )


def test_merged_table_compacts_partitioned_updates(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        make_sum_merge(["key"]),
        fan_in=2,
        partition_by=["key"],
    )
    for update in range(1, 4):
        table.append(create_df(spark, SCHEMA, [("a", update), ("b", 1)]))
    assert len(table.state().parts) == 4
    assert_rows_equal(table.read(), [("a", 6), ("b", 3)])


def test_read_table_does_not_modify_session_config(spark, sample_dir):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    read_table(new_session, sample_dir, "news", spread=True)
    assert new_session.conf.getAll == original_conf


def test_second_write_of_same_version_fails(spark, tmp_path):
    directory = FileSystemDirectory(spark, str(tmp_path))
    directory.create_text("1.json", "é")
    with pytest.raises(FileExistsError):
        directory.create_text("1.json", "other")
    assert directory.read_text("1.json") == "é"


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        to_local_path(session.create_scratch_dir(spark, "job")) for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.parent == to_local_path(
        session.get_shared_dir(spark)
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
