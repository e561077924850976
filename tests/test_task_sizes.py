"""Test on synthetic data that task sizes stay bounded as logs grow and user-partitioned rows are not reshuffled."""

import re
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.model import boosting
from riskloom.model.settings import BoostingSettings
from riskloom.operators import factor_tree, svd
from riskloom.operators.embeddings import Embeddings
from riskloom.operators.tokens import TokenCounts
from riskloom.plans import deployment
from riskloom.plans.cohort import Cohort
from riskloom.plans.features import build_features
from riskloom.queries import operations
from riskloom.runtime import limits
from riskloom.sources.tables import Inputs
from tests.dense_svd import fit_dense_svd, load_token_counts
from tests.support import assert_same_rows, settings, write_inputs

N_USERS = 400


def make_log(user_ids, **columns):
    """Build one log row per entry in ``user_ids``, cycling through each column's values."""
    return [
        {"user_id": f"u{user}", "tm_diff": f"{i % 29} days 01:00:00.{i}"}
        | {name: values[i % len(values)] for name, values in columns.items()}
        for i, user in enumerate(user_ids)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write input tables with 10 rows per user in each training log, plus 100 extra rows for the first user."""
    user_ids = [*range(N_USERS)] * 10 + [0] * 100
    op_types = [f"kind{i * i % 37}" for i in range(53)]
    op_modes = [f"mode{i * i % 31}" for i in range(47)]
    tables = {
        "train_label": [
            {"user_id": f"u{user}", "label": user % 2} for user in range(N_USERS)
        ],
        "train_base": [
            {"user_id": f"u{user}", "city": f"c{user % 7}"} for user in range(N_USERS)
        ],
        "train_op": make_log(user_ids, op_type=op_types, op_mode=op_modes),
        "train_trans": make_log(
            user_ids, amount=range(1, 98), platform=["app", "web", None]
        ),
    }
    empty_tables = dict.fromkeys(["test_base", "test_op", "test_trans"], ())
    return write_inputs(tmp_path_factory.mktemp("logs"), tables | empty_tables)


@pytest.fixture(scope="module")
def everyone(spark, data_dir):
    return Cohort.everyone(Inputs(spark, data_dir))


@pytest.fixture(scope="module")
def built(everyone):
    return build_features(everyone)


def max_users_per_partition(df):
    partitions_pdf = df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert partitions_pdf.user_id.nunique() == N_USERS
    return partitions_pdf.groupby("task").user_id.nunique().max()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def find_log_block_shuffles(plan_text):
    return re.findall(
        r"Exchange hashpartitioning.*\n.*(?: AS _block_[012]|SortMergeJoin|Union\n.* AS _block_)",
        plan_text,
    )


@pytest.mark.parametrize(
    "limit",
    [{"spark.riskloom.featureTaskRows": 200}, {"spark.riskloom.featureTaskUsers": 20}],
)
def test_build_features_limits_users_per_task(spark, everyone, limit, capsys):
    with settings(spark, limit):
        packed, _ = build_features(everyone, target_encodings=False)
        assert max_users_per_partition(packed.rows) <= 35
    assert not find_log_block_shuffles(get_query_plan(packed.rows, capsys))


def test_hot_user_does_not_trigger_full_feature_shuffle(spark, everyone, built, capsys):
    with settings(spark, {limits.GROUP_ROWS.setting: 50}):
        packed, _ = build_features(everyone)
    assert not find_log_block_shuffles(get_query_plan(packed.rows, capsys))
    assert_same_rows(packed.to_cells(), built[0].to_cells())


def test_labelled_profiles_are_computed_once(spark, everyone):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    build_features(
        replace(
            everyone,
            profiles=everyone.profiles.mapInArrow(count_rows, everyone.profiles.schema),
        )
    )
    assert row_counter.value == N_USERS


@pytest.mark.parametrize("table", ["block", "token_counts"])
def test_large_scratch_tables_use_zstd_compression(built, table):
    files = [file for file in built[0].rows.inputFiles() if f"/{table}/" in file]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_target_encodings_are_joined_without_materialization(built, capsys):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*feature_values",
                get_query_plan(built[0].rows, capsys),
            )
        )
        == 1
    )


def test_token_counts_are_factorized_without_shuffle(
    spark, everyone, data_dir, capsys, monkeypatch
):
    merge_inputs, merge = [], factor_tree.merge
    monkeypatch.setattr(
        factor_tree, "merge", lambda *args: merge_inputs.append(args[0]) or merge(*args)
    )
    monkeypatch.setattr(factor_tree, "FACTORS_PER_MERGE", 3)
    monkeypatch.setattr(svd, "_FEWEST_CELLS_PER_TASK", 300)
    with settings(
        spark,
        {
            limits.TOKEN_TASK_ROWS.setting: 200,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 15,
        },
    ):
        embeddings = Embeddings.fit(TokenCounts.of(everyone.operations))
    assert not re.search(r"\bExchange", get_query_plan(merge_inputs[0], capsys))
    for weighting, columns in embeddings.singular_values.items():
        for column, values in columns.items():
            expected = fit_dense_svd(
                load_token_counts(data_dir, column), weighting
            ).singular_values
            np.testing.assert_allclose(values, expected, rtol=0, atol=1e-9)


def test_deployment_model_is_trained_without_input_shuffle(
    spark, data_dir, tmp_path, capsys, monkeypatch
):
    fit_model = boosting.fit_model
    monkeypatch.setattr(
        boosting,
        "fit_model",
        lambda users_df, *args: users_df.explain() or fit_model(users_df, *args),
    )
    deployment.train(
        spark,
        data_dir,
        str(tmp_path),
        BoostingSettings(round_budget=1, max_depth=1, folds=2),
    )
    plan_text = capsys.readouterr().out
    assert "FileScan" in plan_text
    assert "Exchange" not in plan_text


def test_build_features_with_fitted_state_limits_users_per_task(
    spark, everyone, built, capsys
):
    with settings(spark, {limits.TOKEN_TASK_ROWS.setting: 200}):
        packed, _ = build_features(everyone, built[1])
        assert max_users_per_partition(packed.rows) <= 35
    assert not find_log_block_shuffles(get_query_plan(packed.rows, capsys))


def test_svd_task_count_is_not_capped_by_shuffle_partitions(
    spark, data_dir, monkeypatch
):
    merge_inputs, merge = [], factor_tree.merge
    monkeypatch.setattr(
        factor_tree, "merge", lambda *args: merge_inputs.append(args[0]) or merge(*args)
    )
    monkeypatch.setattr(svd, "_FEWEST_CELLS_PER_TASK", 100)
    with settings(
        spark, {limits.TOKEN_TASK_ROWS.setting: 200, "spark.sql.shuffle.partitions": 2}
    ):
        operations.svd_loadings(spark, data_dir)
        assert (
            merge_inputs[0].selectExpr("spark_partition_id()").distinct().count() == 21
        )


def test_tfidf_svd_limits_users_per_task(spark, data_dir):
    with settings(spark, {limits.TOKEN_TASK_ROWS.setting: 200}):
        assert max_users_per_partition(operations.tfidf_svd(spark, data_dir)) <= 35


def test_tfidf_weights_limits_users_per_task(spark, data_dir):
    with settings(spark, {limits.TOKEN_TASK_ROWS.setting: 200}):
        assert max_users_per_partition(operations.tfidf_weights(spark, data_dir)) <= 35


@pytest.mark.parametrize("select", [Cohort.everyone, Cohort.training])
def test_large_cohort_profiles_are_shuffled_once_for_labels_and_features(
    spark, awkward_dir, select, capsys
):
    expected, _ = build_features(select(Inputs(spark, awkward_dir)))
    with settings(
        spark,
        {
            limits.FEATURE_TASK_USERS.setting: 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        cohort = select(Inputs(spark, awkward_dir))
        packed, _ = build_features(cohort)
        assert not re.search(
            r"Exchange hashpartitioning.*\n.*FileScan.*feature_values",
            get_query_plan(packed.rows, capsys),
        )
        assert "ENSURE_REQUIREMENTS" not in get_query_plan(cohort.profiles, capsys)
        cells = packed.to_cells().toArrow()
    assert_same_rows(cells, expected.to_cells())
