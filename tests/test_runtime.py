"""Tests for scratch storage, table size estimation and parallel execution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from riskloom.functions.quoting import literal
from riskloom.runtime import limits, storage, workspace
from riskloom.runtime.measured import SizedTable
from riskloom.runtime.parallel import run_in_parallel
from tests.support import settings


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(make_fake_cluster_session({}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    existing_files = get_input_files(workspace.materialize(spark.range(3), "before"))
    with workspace.scratch_scope(spark):
        (scoped_files,) = run_in_parallel(
            spark,
            lambda: get_input_files(workspace.materialize(spark.range(3), "inside")),
        )
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    root = urlparse(workspace.shared_root(spark)).path
    assert all(path.exists() and path.is_relative_to(root) for path in existing_files)


def test_broadcast_depends_on_data_size_not_row_count_or_file_size(spark):
    long_texts = SizedTable.materialize(
        spark.range(3).selectExpr("repeat('x', 50000) AS text"), "long"
    )
    numbers = SizedTable.materialize(spark.range(3000), "numbers")
    with settings(spark, {limits.BROADCAST_BYTES.setting: 100_000}):
        assert (long_texts.row_count, long_texts.fits_broadcast) == (3, False)
        assert (numbers.row_count, numbers.fits_broadcast) == (3000, True)


def test_truncated_manifest_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"features": ["a", ')
    with pytest.raises(FileNotFoundError):
        storage.read_manifest(spark, str(tmp_path / "cut.json"))


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "",
        "plain",
        "it's",
        "\\N",
        "${spark.app.name}",
        "a\nb",
        "-- /*",
        "🎉",
        "\0",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_materialize_and_release_cleans_up_shuffle_files_and_config(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for folder in block_manager.localDirs()
            for path in Path(folder.getPath()).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    materialized_df = workspace.materialize_and_release(
        spark.range(1_000).repartition(3), "numbers"
    )
    assert list_shuffle_files() <= existing_files and materialized_df.count() == 1_000
    assert not [key for key in spark.conf.getAll if "fileCleanup" in key]
