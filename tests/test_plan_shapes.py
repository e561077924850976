"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from riskloom.operators import logs, pivots
from riskloom.operators.dictionaries import Dictionaries
from riskloom.operators.measures import compute_packed_features
from riskloom.plans import cohort
from riskloom.plans.features import (
    build_features,
    build_transaction_block,
    transaction_measures,
)
from riskloom.queries import features, operations, preparation, profiles, transactions
from riskloom.runtime import limits
from riskloom.schema import CATEGORY_COLUMNS
from riskloom.sources.tables import Inputs
from tests.support import assert_same_rows, settings

NO_CATEGORIES = dict.fromkeys(CATEGORY_COLUMNS, ())
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Exchange SinglePartition",
)


@pytest.fixture
def plan(capsys):
    def get_query_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_query_plan


def test_non_pivot_transaction_features_use_one_scan_and_shuffle_per_log(
    spark, sample_dir, plan
):
    measures = [
        measure
        for measure in transaction_measures(NO_CATEGORIES)
        if not isinstance(measure, pivots.Pivot)
    ]
    block = compute_packed_features(
        cohort.load_transaction_log(Inputs(spark, sample_dir)),
        measures,
        logs.clean_as_doubles,
    )
    plan_text = plan(block.rows)
    assert plan_text.count("FileScan") == plan_text.count("Exchange") == 2


def test_pivots_reuse_user_partitioning_and_train_log_scan(spark, sample_dir, plan):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        block, _ = build_transaction_block(
            cohort.load_transaction_log(Inputs(spark, sample_dir))
        )
        plan_text = plan(block.rows)
    assert len(block.features) > 300
    assert "ENSURE_REQUIREMENTS" not in plan_text
    assert plan_text.count("train_trans") == 1


def test_scans_prune_unused_columns(spark, sample_dir, plan):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", plan(transactions.last_event_time(spark, sample_dir))
    )
    assert read_schemas == ["struct<user_id:string,tm_diff:string>"] * 2


def test_time_regex_is_evaluated_once_per_row(spark, sample_dir, plan):
    assert plan(preparation.prepare_operations(spark, sample_dir)).count("RLIKE") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [profiles.frequency_encode, profiles.target_encode_apply, operations.tfidf_weights],
)
def test_tables_above_size_limit_are_not_broadcast(spark, awkward_dir, plan, query):
    assert "Broadcast" not in plan(query(spark, awkward_dir))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        preparation.prepare_population,
        preparation.prepare_transactions,
        profiles.stratified_folds,
        transactions.amount_stats,
        operations.log_set_overlap,
        operations.count_svd,
        features.fold_auc,
    ],
)
def test_no_cross_join_python_udf_or_single_partition(spark, awkward_dir, plan, query):
    plan_text = plan(query(spark, awkward_dir))
    assert not [node for node in UNSCALABLE_OPERATORS if node in plan_text]


def test_small_dictionaries_are_broadcast_when_another_exceeds_limit(spark, plan):
    users_df = spark.range(2_000).selectExpr(
        "string(id) AS user_id",
        "string(id % 2) AS sex",
        "string(id % 30) AS city",
        "md5(string(id div 2)) AS device",
    )
    dictionaries = Dictionaries.fit(
        users_df, dict.fromkeys(["sex", "device", "city"], "-1")
    )
    broadcast_result = dictionaries.encode(users_df).toArrow()
    with settings(
        spark,
        {
            limits.BROADCAST_BYTES.setting: 10_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        encoded_df = dictionaries.encode(users_df)
        plan_text = plan(encoded_df)
        assert_same_rows(encoded_df, broadcast_result)
    assert sorted(re.findall(r"BroadcastHashJoin .*?(sex|device|city)", plan_text)) == [
        "city",
        "sex",
    ]
    assert "_salt" in plan_text


def test_log_features_are_joined_without_materialization_or_extra_shuffle(
    spark, sample_dir, plan
):
    packed, _ = build_features(
        cohort.Cohort.everyone(Inputs(spark, sample_dir)), target_encodings=False
    )
    plan_text = plan(packed.rows)
    assert len(re.findall(r"FileScan parquet \[[^]]*feature_values", plan_text)) == 1
    assert not re.search(r"Exchange hashpartitioning.*\n.* AS _block_", plan_text)


def test_new_user_transactions_are_scanned_and_shuffled_once(spark, awkward_dir, plan):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        block, _ = build_transaction_block(
            cohort.Cohort.new_users(Inputs(spark, awkward_dir)).transactions, tasks=3
        )
        plan_text = plan(block.rows)
    assert plan_text.count("FileScan") == len(re.findall(r"- Exchange", plan_text)) == 1
