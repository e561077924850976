"""Tests for batch and streaming scoring with a saved model."""

import shutil
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from riskloom.model.settings import QUICK_SETTINGS
from riskloom.plans import deployment
from riskloom.queries import trials
from riskloom.schema import NUMERIC_COLUMNS, InputError
from riskloom.streaming.scoring import start_risk_scoring
from tests.support import (
    assert_same_rows,
    collect_by_user,
    delete_last_commit,
    make_input_table,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def model_dir(spark, sample_dir, tmp_path_factory):
    """Train a model from an input directory with no test tables and return its path."""
    tables = {
        f"train_{kind}": run_sql(f"FROM train_{kind}", sample_dir)
        for kind in ("label", "base", "op", "trans")
    }
    output_dir = tmp_path_factory.mktemp("model")
    deployment.train(
        spark,
        write_inputs(tmp_path_factory.mktemp("train"), tables),
        output_dir,
        QUICK_SETTINGS,
    )
    return output_dir


@pytest.fixture(scope="module")
def new_users(sample_dir):
    """Return the sample test tables plus a user whose values were all unseen in training."""
    unseen_user = {"user_id": "stranger", "tm_diff": "2 days 10:00:00", "amount": 5}
    unseen_user |= dict.fromkeys(
        ("city", "sex", "device_model", "op_type", "op_mode", "type1"), "never_seen"
    )
    return {
        name: pa.concat_tables(
            [run_sql(f"FROM {name}", sample_dir), make_input_table(name, [unseen_user])]
        )
        for name in ("test_base", "test_op", "test_trans")
    }


@pytest.fixture(scope="module")
def batch_scores(spark, model_dir, new_users, tmp_path_factory):
    """Score the new users from an input directory with no training tables."""
    data_dir = write_inputs(tmp_path_factory.mktemp("new"), new_users)
    return deployment.score(
        spark, model_dir, data_dir, tmp_path_factory.mktemp("scores")
    )


@pytest.fixture
def reuse_stored_model(model_dir, monkeypatch):
    """Patch ``deployment.train`` to copy the saved model, avoiding retraining for each query."""

    def copy_model(spark, input_dir, folder, settings):
        shutil.copytree(model_dir, urlparse(folder).path, dirs_exist_ok=True)

    monkeypatch.setattr(deployment, "train", copy_model)


@pytest.mark.usefixtures("reuse_stored_model")
def test_batch_and_streaming_queries_match_saved_model_scores(
    spark, sample_dir, batch_scores
):
    expected_df = batch_scores.where("user_id != 'stranger'")
    assert_same_rows(trials.saved_model_scoring(spark, sample_dir), expected_df)
    streamed_df = trials.stream_risk_scoring(spark, sample_dir).select(
        "user_id", "prob", "batch_prob"
    )
    assert_same_rows(
        streamed_df, expected_df.selectExpr("user_id", "prob", "prob AS batch_prob")
    )


def test_every_new_user_gets_valid_score(batch_scores, new_users):
    scores = batch_scores.toPandas().merge(
        new_users["test_base"].to_pandas(), how="outer", validate="1:1"
    )
    assert (
        len(scores) == len(new_users["test_base"]) and scores.prob.between(0, 1).all()
    )
    assert scores.prob.rank().corr(scores.product7_fail_cnt.rank()) > 0.1
    assert scores.has_operations.equals(
        scores.user_id.isin(new_users["test_op"]["user_id"].to_pylist())
    )
    assert scores.has_transactions.equals(
        scores.user_id.isin(new_users["test_trans"]["user_id"].to_pylist())
    )


@pytest.mark.usefixtures("as_if_large")
def test_score_is_independent_of_other_users_column_order_and_code_path(
    spark, model_dir, new_users, batch_scores, tmp_path
):
    selected_ids = new_users["test_base"]["user_id"].to_pylist()[::4]
    is_selected = pc.field("user_id").isin(selected_ids)
    tables = {
        name: table.filter(is_selected).select(table.column_names[::-1])
        for name, table in new_users.items()
    }
    scores_df = deployment.score(
        spark, model_dir, write_inputs(tmp_path / "in", tables), tmp_path / "out"
    )
    assert collect_by_user(scores_df) == {
        user: row
        for user, row in collect_by_user(batch_scores).items()
        if user in selected_ids
    }


def test_score_raises_on_missing_training_column(spark, model_dir, new_users, tmp_path):
    tables = new_users | {
        "test_base": new_users["test_base"].drop_columns("device_model")
    }
    with pytest.raises(InputError, match="device_model"):
        deployment.score(
            spark, model_dir, write_inputs(tmp_path / "in", tables), tmp_path / "out"
        )


def test_streamed_scores_match_batch_scores_across_restarts(
    spark, model_dir, new_users, batch_scores, tmp_path
):
    model = deployment.RiskModel.load(spark, model_dir)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    operations = new_users["test_op"]
    transactions = new_users["test_trans"]
    write_inputs(input_dir, {"test_base": new_users["test_base"]})
    for log in ("test_op", "test_trans"):
        (input_dir / f"{log}.parquet").mkdir()

    def process_available_data():
        return start_risk_scoring(spark, model, input_dir, output_dir).result()

    assert process_available_data().where(
        "op_rows + trans_rows = 0 AND prob > 0"
    ).count() == len(new_users["test_base"])
    write_inputs(
        input_dir, {"test_op": operations[40:], "test_trans": transactions[20:]}
    )
    process_available_data()
    delete_last_commit(output_dir)
    process_available_data()
    for ingested_file in [
        *input_dir.glob("test_op.parquet/*"),
        *input_dir.glob("test_trans.parquet/*"),
    ]:
        pq.write_table(pq.read_table(ingested_file)[:0], ingested_file)
    write_inputs(
        input_dir, {"test_op": operations[:40], "test_trans": transactions[:20]}
    )
    streamed_df = process_available_data()

    assert_same_rows(
        streamed_df.select("user_id", "prob"), batch_scores.select("user_id", "prob")
    )
    for column, log in (("op_rows", operations), ("trans_rows", transactions)):
        row_counts = log["user_id"].to_pandas().value_counts()
        assert all(
            row[column] == row_counts.get(user, 0)
            for user, row in collect_by_user(streamed_df).items()
        )
    (score_changes_dir,) = (output_dir / "table").glob("*2-changes")
    assert 0 < spark.read.parquet(str(score_changes_dir)).count() <= 60
    (aggregate_changes_dir,) = (output_dir / "tallies").glob("*2-changes")
    assert 0 < spark.read.parquet(str(aggregate_changes_dir)).count() <= 60 * 9
