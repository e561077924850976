"""Tests for operators against hand-computed results and under data skew."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom import schema
from riskloom.operators import logs, pivots, ranking, spending
from riskloom.operators.auc import cutoff_table, roc_auc
from riskloom.operators.breakdown import break_down
from riskloom.operators.folds import assign_folds
from riskloom.operators.measures import compute_packed_features, compute_user_features
from riskloom.operators.skew import split_hot_users
from riskloom.operators.target_encoding import TargetMeans
from riskloom.runtime import limits, workspace
from tests.support import (
    assert_same_rows,
    collect_by_user,
    make_input_table,
    pairwise_auc,
    settings,
)


def test_transaction_features_match_hand_computed_values(spark):
    columns = ("user_id", "tm_diff", "amount", "platform", "ip")
    rows = [
        ("u1", "0 days 00:00:05.000", 10, "pa", "i1"),
        ("u1", "8 days 07:30:00.900", 20, "pa", None),
        ("u1", "16 days 23:59:59.000", 60, None, "i2"),
        ("u2", "7 days 06:59:59.000", 5, "pb", None),
        *[("u3", "15 days 12:00:00.000", 7, "pb", "i3")] * 3,
    ]
    table = make_input_table(
        "test_trans", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    log_df = logs.union_logs({"test": spark.createDataFrame(table)})
    categories = pivots.fit_categories(log_df, ["platform"])
    measures = [
        *spending.amount_statistics(),
        *spending.distinct_counts(),
        *spending.null_statistics(),
        *spending.slice_statistics(
            spending.day_slices() | spending.hour_slices() | spending.weekday_slices()
        ),
        pivots.amount_pivot(categories),
        pivots.last_time_pivot(categories, ["platform"]),
        spending.first_day_of("platform", "pb"),
        spending.last_time(),
    ]
    actual = collect_by_user(
        compute_user_features(log_df, measures, logs.clean_transactions)
    )
    expected = {
        "user_amount_median": (20, 5, 7),
        "user_amount_var": (700, None, 0),
        "user_amount_skew": (1.457863, None, 0),
        "user_trans_platform_nuniq": (2, 1, 1),
        "user_trans_ip_nuniq": (2, 0, 1),
        "user_trans_ip_null_ratio": (1 / 3, 1, 0),
        "user_amount_cnt_7d": (2, None, 3),
        "user_amount_med_7d": (40, None, 7),
        "user_amount_cnt_6h": (2, None, 3),
        "user_amount_cnt_24h": (None, None, None),
        "user_amount_sum_0w": (10, 5, None),
        "user_platform_pa_amount_sum": (30, 0, 0),
        "user_platform_pa_amount_min": (10, 0, 0),
        "user_platform_-999_timestamp_max": (1468799, 0, 0),
        "user_platform_pb_min_day": (None, 7, 15),
        "user_max_time": (1468799, 629999, 1339200),
    }
    for feature, values in expected.items():
        assert tuple(
            actual[user][feature] for user in ("u1", "u2", "u3")
        ) == pytest.approx(values), feature


@pytest.mark.parametrize("group_rows", [5, 1000])
def test_breakdown_supports_fractional_values_and_slices_spanning_multiple_bitmasks(
    spark, group_rows
):
    log_df = spark.range(300).selectExpr(
        "string(id % 2) AS user_id", "id", "id / 4 AS price"
    )
    slices = {str(start): f"id >= {start}" for start in range(0, 350, 5)}
    measures = break_down("price", slices, ["med", "sum", "std"], "{}_{}".format)
    with settings(spark, {limits.GROUP_ROWS.setting: group_rows}):
        actual = collect_by_user(compute_user_features(log_df, measures))["1"]
    for start in range(0, 350, 5):
        prices = [i / 4 for i in range(start, 300) if i % 2]
        expected = (
            (np.median(prices), sum(prices), np.std(prices, ddof=1))
            if prices
            else (None, None, None)
        )
        assert tuple(
            actual[f"{start}_{stat}"] for stat in ("med", "sum", "std")
        ) == pytest.approx(expected)


def test_fit_categories_raises_instead_of_truncating_above_pivot_limit(spark):
    log_df = spark.range(20).selectExpr("string(id) AS platform")
    with settings(spark, {"spark.sql.pivotMaxValues": 19}), pytest.raises(
        ValueError, match="pivotMaxValues"
    ):
        pivots.fit_categories(log_df, ["platform"])


def test_deduplicates_one_or_both_sources(spark):
    duplicates_df = spark.createDataFrame(
        [("u", 1), ("u", 1)], "user_id string, amount long"
    )
    log_df = logs.union_logs({"train": duplicates_df, "test": duplicates_df})
    assert logs.deduplicate_sources(log_df).count() == 3
    assert logs.deduplicate_sources(log_df, schema.SPLITS).count() == 2


def test_target_means_match_hand_computed_values(spark):
    rows = [
        ("a", 1, 1),
        ("a", 0, 2),
        ("a", 1, 2),
        ("b", 0, 1),
        ("b", 0, 2),
        ("c", 0, 1),
    ]
    rows += [(category, None, None) for category in ("a", "c", "z", None)]
    user_schema = "user_id int, category string, label int, fold int"
    users_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], user_schema
    )
    means = TargetMeans.fit(
        users_df.dropna(subset="label"), {"kind": "category"}, folds=2
    )
    actual = collect_by_user(means.encode_out_of_fold(users_df, {"kind": "category"}))
    encoded = [actual[i]["kind_label_kfold_mean"] for i in range(len(rows))]
    assert encoded == pytest.approx([1 / 2, 1, 1, 0, 0, 1 / 3, 2 / 3, 0, 1 / 3, 1 / 3])


def test_folds_are_stratified_deterministic_and_independent_across_seeds(spark):
    labels_df = spark.range(5003).selectExpr(
        "string(id) AS user_id", "int(id % 4 = 0) AS label"
    )
    folds_df = assign_folds(labels_df, {"first": 44, "second": 2020})
    assert_same_rows(
        assign_folds(labels_df.repartition(5), {"first": 44, "second": 2020}), folds_df
    )
    folds_pdf = folds_df.toPandas()
    for _, group in folds_pdf.groupby("label"):
        fold_sizes = group["first"].value_counts()
        assert (
            sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    assert 0.17 < (folds_pdf["first"] == folds_pdf["second"]).mean() < 0.23


@pytest.mark.usefixtures("as_if_large")
def test_range_partitioned_auc_matches_pairwise_auc(spark):
    rng = np.random.default_rng(5)
    groups = rng.choice(3, 900, p=[0.8, 0.1, 0.1])
    labels = rng.integers(0, 2, 900)
    scores = np.round(rng.normal(labels), 1)
    labels[groups == 2] = 1
    scored_df = spark.createDataFrame(
        pa.table({"g": groups, "label": labels, "score": scores})
    )
    assert {
        row.g: row.auc for row in roc_auc(scored_df, ["g"]).collect()
    } == pytest.approx(
        {
            group: pairwise_auc(labels[groups == group], scores[groups == group])
            for group in range(3)
        }
    )


@pytest.mark.parametrize("most_listed", [0, 1000])
def test_split_hot_users_preserves_all_rows(spark, most_listed):
    user_id_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1000 = 1 THEN NULL ELSE string(id % 500) END"
    log_df = spark.range(60_000).selectExpr(f"{user_id_expr} AS user_id", "id")
    with settings(
        spark,
        {
            limits.GROUP_ROWS.setting: 2000,
            limits.MAX_IN_LIST_USERS.setting: most_listed,
        },
    ):
        regular_df, hot_df = split_hot_users(log_df)
    assert hot_df.groupBy("user_id").count().collect() == [("hot", 20_000)]
    assert_same_rows(regular_df.union(hot_df), log_df)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_distributes_duplicate_rows_across_tasks(spark, monkeypatch):
    written, materialize = {}, workspace.materialize
    monkeypatch.setattr(
        workspace,
        "materialize",
        lambda df, name: written.setdefault(name, materialize(df, name)),
    )
    duplicates_df = spark.range(9000, numPartitions=9).selectExpr(
        "'hot' AS user_id", "7 AS moment"
    )
    numbered_df = ranking.add_row_numbers_large_groups(
        duplicates_df, ["user_id"], ["moment"], "seq"
    )
    assert sorted(numbered_df.toArrow()["seq"].to_pylist()) == list(range(1, 9001))
    assert (
        max(
            row["count"]
            for row in written["ranges"].groupBy("_range").count().collect()
        )
        <= 4000
    )


def test_high_cardinality_pivot_handles_regular_and_hot_users(spark):
    log_df = spark.range(6_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 7)) AS user_id",
        "id - 90 AS amount",
        "format_string('%04d', id * id % 2003 % 1000 + id div 3000 * 1000) AS kind",
        "format_string('%04d', id % 2000) AS channel",
    )
    with settings(
        spark, {"spark.sql.pivotMaxValues": 2_000, limits.GROUP_ROWS.setting: 1_000}
    ):
        pivot = pivots.amount_pivot(pivots.fit_categories(log_df, ["kind", "channel"]))
        assert split_hot_users(log_df)[1].count() == 3_000
        actual = collect_by_user(
            compute_packed_features(log_df, [pivot], lambda df: df).rows
        )
    amounts = {}
    for row in log_df.collect():
        for column in ("kind", "channel"):
            amounts.setdefault((row.user_id, column, row[column]), []).append(
                row.amount
            )
    assert len(pivot.categories["channel"]) == 2_000 and len(actual) == 8
    for user, row in actual.items():
        category_amounts = (amounts.get((user, *value)) for value in pivot.values)
        assert row["feature_values"] == [
            agg(x) if x else 0 for x in category_amounts for agg in (len, sum, max, min)
        ]


@pytest.mark.usefixtures("as_if_large")
def test_cutoff_table_counts_users_at_or_above_each_score(spark):
    rng = np.random.default_rng(2)
    users = [
        ([0, 1, None][rng.integers(3)], int(rng.integers(30)) / 40) for _ in range(200)
    ] + [(None, 0.9)]
    actual = (
        cutoff_table(spark.createDataFrame(users, "label int, prob double"))
        .sort("cutoff_rank")
        .collect()
    )
    assert [row[:2] for row in actual] == list(
        enumerate(sorted({prob for _, prob in users}, reverse=True), start=1)
    )
    labels = [label for label, _ in users]
    for row in actual:
        flagged_labels = [label for label, prob in users if prob >= row.cutoff]
        tp, fp, unlabelled = map(flagged_labels.count, (1, 0, None))
        precision = tp / (tp + fp) if tp + fp else None
        assert row[2:] == (
            tp,
            fp,
            unlabelled,
            precision,
            tp / labels.count(1),
            fp / labels.count(0),
        )
