"""Tests for streaming queries with incremental input, restarts and a simulated crash."""

import os

import pytest

from riskloom.operators.target_encoding import TargetMeans, profile_categories
from riskloom.plans import cohort
from riskloom.queries import profiles_sql, streams_sql
from riskloom.schema import InputError
from riskloom.sources.tables import Inputs
from riskloom.streaming import activity, scoring, transactions
from riskloom.streaming.base import Pace, deduplicate_stream, deduplicate_within_batches
from tests import awkward
from tests.support import (
    assert_same_rows,
    delete_last_commit,
    make_input_table,
    run_sql,
    settings,
    write_inputs,
)

ONE_FILE_PER_BATCH = Pace(max_bytes=1)

EXPECTED_SQL = {
    transactions.start_cleaning: streams_sql.CLEANED_TRANSACTIONS,
    transactions.start_amount_statistics: streams_sql.RUNNING_AMOUNT_STATISTICS,
    transactions.start_category_features: streams_sql.USED_CATEGORY_CELLS,
    activity.start_daily_activity: streams_sql.DAILY_COUNTS,
    activity.start_address_overlap: streams_sql.IP_OVERLAP,
}


def assert_survives_restarts(spark, start, expected_sql, base_dir):
    """Check results across restarts, splitting the input into three batches so duplicates arrive in different runs."""
    input_dir = base_dir / "in"
    output_dir = base_dir / "out"

    def write_batch(batch_index):
        write_inputs(
            input_dir,
            {name: rows[batch_index::3] for name, rows in awkward.tables().items()},
        )

    def run_and_verify():
        with settings(spark, {"spark.sql.shuffle.partitions": 2}):
            actual_df = start(spark, input_dir, output_dir, ONE_FILE_PER_BATCH).result()
        assert_same_rows(actual_df, run_sql(expected_sql, input_dir))

    write_batch(0)
    run_and_verify()
    write_batch(1)
    run_and_verify()
    delete_last_commit(output_dir)
    write_batch(2)
    run_and_verify()
    run_and_verify()


@pytest.mark.parametrize("start", EXPECTED_SQL, ids=lambda start: start.__name__)
def test_feature_streams_recover_after_restart(spark, tmp_path, start):
    assert_survives_restarts(spark, start, EXPECTED_SQL[start], tmp_path)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_target_encoding_reuses_saved_means_after_restart(spark, awkward_dir, tmp_path):
    TargetMeans.fit(
        cohort.labelled_users(Inputs(spark, awkward_dir)), profile_categories()
    ).save(tmp_path / "fit")
    profiles = awkward.tables()["test_base"]

    def process_batch(batch):
        write_inputs(tmp_path / "in", {"test_base": batch})
        return scoring.start_target_encoding(
            spark, tmp_path / "fit", tmp_path / "in", tmp_path / "out"
        ).result()

    assert process_batch(profiles[:6]).count() == 6
    delete_last_commit(tmp_path / "out")
    assert_same_rows(
        process_batch(profiles[6:]),
        run_sql(profiles_sql.NEW_USER_RISK_RATES, awkward_dir),
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    row = {"user_id": "u", "op_type": "login", "tm_diff": "4 days 10:00:00"}
    input_dir = write_inputs(tmp_path / "in", {"train_op": [row], "test_op": []})
    job = activity.start_daily_activity(
        spark, input_dir, tmp_path / "out", Pace(interval="200 milliseconds")
    )
    try:
        job.query.processAllAvailable()
        write_inputs(tmp_path / "in", {"test_op": [row, row]})
        job.query.processAllAvailable()
        assert job.read().collect() == [("u", 4, 3, 3, 1)]
    finally:
        job.query.stop()


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    row = {"user_id": "u", "op_type": "login", "tm_diff": "4 days 10:00:00"}
    input_dir = write_inputs(tmp_path / "in", {"train_op": [row], "test_op": []})
    activity.start_daily_activity(spark, input_dir, tmp_path / "out").result()
    write_inputs(tmp_path / "in", {"train_op": [row]})
    os.utime(tmp_path / "in" / "train_op.parquet" / "part-1.parquet", (0, 0))
    assert (
        activity.start_daily_activity(spark, input_dir, tmp_path / "out")
        .result()
        .first()
        .day_ops
        == 2
    )


def test_error_reports_missing_column(spark, tmp_path):
    logs = {
        "train_op": make_input_table("train_op", []).drop_columns("op_type"),
        "test_op": [],
    }
    with pytest.raises(
        InputError, match="train_op lacks the required columns: op_type"
    ):
        activity.start_daily_activity(
            spark, write_inputs(tmp_path, logs), tmp_path / "out"
        )


def test_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(InputError, match="test_op"):
        activity.start_daily_activity(
            spark, write_inputs(tmp_path, {"train_op": []}), tmp_path / "out"
        )


def test_batch_deduplication_leaves_cross_batch_duplicates_to_stream_deduplication(
    spark,
):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "'u1' AS user_id", "nullif(id % 2, 0) AS amount"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        assert dict(
            deduplicate_within_batches(df).groupBy("amount").count().collect()
        ) == {None: 10, 1: 10}
        assert_same_rows(deduplicate_stream(df), df.distinct())
