"""End-to-end tests that run each CLI job and read its output table."""

import pytest

from riskloom import cli
from tests import awkward

N_TEST_USERS = len(awkward.UNLABELLED_USERS) + 1


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["validate"], "offending_rows"),
        (["prepare"], "population"),
        (["history"], "feature_history"),
        (["ingest"], "quarantine"),
        (["merge", "--initialize"], "users/*1-changes"),
        (["stream", "--table", "cleaning"], "table"),
    ],
)
def test_job_writes_output_table(spark, awkward_dir, tmp_path, arguments, table):
    assert cli.main([*arguments, awkward_dir, str(tmp_path)]) == 0
    assert not spark.read.parquet(str(tmp_path / table)).isEmpty()


def test_train_then_score(spark, awkward_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    assert (
        cli.main(
            [
                "train",
                awkward_dir,
                model_dir,
                "--round-budget",
                "1",
                "--folds",
                "2",
                "--seeds",
                "1",
                "2",
            ]
        )
        == 0
    )
    for job, table in (("score", "scores"), ("stream-scores", "table/*")):
        assert (
            cli.main([job, awkward_dir, str(tmp_path / job), "--model", model_dir]) == 0
        )
        assert spark.read.parquet(str(tmp_path / job / table)).count() == N_TEST_USERS
    for job, table in (("explain", "explanations"), ("unseen", "unseen_values")):
        assert (
            cli.main([job, awkward_dir, str(tmp_path / job), "--model", model_dir]) == 0
        )
        assert not spark.read.parquet(str(tmp_path / job / table)).isEmpty()


def test_invalid_input_is_reported_without_traceback(
    spark, awkward_dir, tmp_path, capsys
):
    assert (
        cli.main(["run", str(tmp_path), str(tmp_path / "out"), "--round-budget", "10"])
        == 2
    )
    assert "train_label is missing" in capsys.readouterr().err
    assert (
        cli.main(
            ["score", awkward_dir, str(tmp_path / "out"), "--model", str(tmp_path)]
        )
        == 2
    )
    assert "current.json does not exist" in capsys.readouterr().err
