"""Tests for the combined feature table, using each feature group's SQL query as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import tallies, wide
from riskloom.operators.packed import PackedFeatures
from riskloom.plans.cohort import Cohort
from riskloom.plans.feature_tables import ModelInput, write_feature_table
from riskloom.plans.features import (
    TARGET_ENCODINGS,
    build_features,
    features_from_tallies,
)
from riskloom.queries import (
    features,
    features_sql,
    operations_sql,
    preparation_sql,
    profiles_sql,
    transactions_sql,
)
from riskloom.runtime.workspace import materialize
from riskloom.sources.tables import Inputs
from tests import awkward
from tests.dense_svd import assert_embeddings_match
from tests.support import collect_by_user, make_input_table, run_sql, write_inputs

WIDE_FEATURE_QUERIES = [
    f"""SELECT * EXCLUDE (label, service3_level, signup_channel, device_model)
    FROM ({preparation_sql.ENCODED_POPULATION})""",
    profiles_sql.FREE_TEXT_CODES,
    profiles_sql.GROUP_SIZES,
    profiles_sql.PROFILE_QUOTIENTS,
    features_sql.ACTIVITY_QUOTIENTS,
    transactions_sql.AMOUNT_STATISTICS,
    transactions_sql.DISTINCT_COUNTS,
    transactions_sql.MISSING_ADDRESSES,
    transactions_sql.AMOUNTS_AFTER_DAYS,
    transactions_sql.AMOUNTS_AFTER_HOURS,
    transactions_sql.AMOUNTS_BY_WEEKDAY,
    transactions_sql.FIRST_DAY_OF_WATCHED_TYPE,
    transactions_sql.LAST_TIMES,
    operations_sql.DAILY_ACTIVITY,
]


def compute_expected_cells(data_dir):
    """Return expected values by (user_id, feature), including nulls but not embeddings or target encodings."""
    cells = {}
    for sql in WIDE_FEATURE_QUERIES:
        for row in run_sql(sql, data_dir).to_pylist():
            cells |= {
                (row["user_id"], name): value
                for name, value in row.items()
                if name != "user_id"
            }
    for row in run_sql(profiles_sql.PROFILE_PRODUCTS, data_dir).to_pylist():
        cells[row["user_id"], row["feature"]] = row["value"]
    for sql in (
        transactions_sql.AMOUNTS_BY_CATEGORY,
        transactions_sql.LAST_TIMES_BY_CATEGORY,
    ):
        for row in run_sql(sql, data_dir).to_pylist():
            user, column, category = (
                row.pop(key) for key in ("user_id", "column_name", "category")
            )
            cells |= {
                (user, f"user_{column}_{category}_{metric}"): value
                for metric, value in row.items()
            }
    user_ids = set(run_sql(profiles_sql.GROUP_SIZES, data_dir)["user_id"].to_pylist())
    return {key: value for key, value in cells.items() if key[0] in user_ids}


def assert_cells_match(actual, expected):
    actual = {
        key: value for key, value in actual.items() if not key[1].startswith("svd_")
    }
    expected = {key: value for key, value in expected.items() if value is not None}
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(map(float, expected.values())),
        1e-9,
        1e-7,
    )


def collect_cells(cells_df):
    rows = cells_df.toArrow().to_pylist()
    cells = {(row["user_id"], row["feature"]): row["value"] for row in rows}
    assert len(cells) == len(rows)
    assert all(map(math.isfinite, cells.values()))
    return cells


@pytest.fixture(scope="module")
def model_input(spark, awkward_dir, tmp_path_factory):
    return ModelInput.write(spark, awkward_dir, tmp_path_factory.mktemp("model_input"))


def test_features_match_sql_on_sample_data(spark, sample_dir):
    assert_cells_match(
        collect_cells(features.feature_table(spark, sample_dir)),
        compute_expected_cells(sample_dir),
    )


@pytest.mark.usefixtures("as_if_large")
def test_features_match_sql_on_large_data_code_path(spark, awkward_dir):
    assert_cells_match(
        collect_cells(features.feature_table(spark, awkward_dir)),
        compute_expected_cells(awkward_dir),
    )


def test_write_feature_table_handles_undeclared_columns_and_sums_beyond_int64(
    spark, tmp_path
):
    tables = awkward.tables()
    tables["train_label"] += [{"user_id": "only in logs", "label": 0}]
    tables["test_trans"] += [
        {"user_id": "t13", "amount": 2**62, "tm_diff": awkward.VALID_TIME}
    ] * 4
    for name in ("train_base", "test_base"):
        n_rows = len(tables[name])
        extra_columns = {
            "shoe size": [4.5] * n_rows,
            "is.vip": [True] * n_rows,
            "nick`name": ["b", "a"] * n_rows,
        }
        tables[name] = make_input_table(name, tables[name]).drop_columns(
            ["service3_level", "device_model"]
        )
        for column, values in extra_columns.items():
            tables[name] = tables[name].append_column(column, pa.array(values[:n_rows]))
    data_dir = write_inputs(tmp_path / "in", tables)

    actual = collect_by_user(write_feature_table(spark, data_dir, tmp_path / "out"))
    assert [actual["u02"][column] for column in extra_columns] == [4.5, 1, 2]
    assert [actual["u01"][column] for column in extra_columns] == [None, None, 0]
    assert (
        actual["t13"]["user_amount_sum"]
        == actual["t13"]["user_amount_sum_3w"]
        == 2.0**64
    )
    assert all(row["user_amount_cnt_24h"] is None for row in actual.values())
    active_users = {
        user: row for user, row in actual.items() if row["op_count"] is not None
    }
    for weighting in ("tfidf", "countvec"):
        assert_embeddings_match(active_users, data_dir, weighting)


def test_model_input_adds_target_encodings_and_splits_by_label(
    model_input, awkward_dir
):
    assert model_input.train.drop("label").columns == model_input.test.columns
    expected = compute_expected_cells(awkward_dir)
    for sql in (profiles_sql.NEW_USER_RISK_RATES, profiles_sql.OUT_OF_FOLD_RISK_RATES):
        for row in run_sql(sql, awkward_dir).to_pylist():
            expected |= {(row["user_id"], name): row[name] for name in TARGET_ENCODINGS}
    train, test = (
        collect_cells(PackedFeatures.of(df).to_cells())
        for df in (model_input.train, model_input.test)
    )
    assert {user for user, _ in train} == set(awkward.LABELLED_USERS)
    assert {user for user, _ in test} == set(awkward.UNLABELLED_USERS)
    assert_cells_match(train | test, expected)


def test_user_summaries_match_model_input_tables(
    spark, model_input, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ModelInput, "write", lambda *_: model_input)
    pivot_queries = (
        transactions_sql.AMOUNTS_BY_CATEGORY,
        transactions_sql.LAST_TIMES_BY_CATEGORY,
    )
    n_amount_categories, n_time_categories = (
        len(run_sql(f"SELECT DISTINCT column_name, category FROM ({sql})", awkward_dir))
        for sql in pivot_queries
    )
    rows_by_user = collect_by_user(model_input.train) | collect_by_user(
        model_input.test
    )
    summaries = collect_by_user(features.model_input_tables(spark, awkward_dir))
    assert summaries.keys() == rows_by_user.keys()
    for user, row in summaries.items():
        assert row["split"] == ("train" if user in awkward.LABELLED_USERS else "test")
        assert row["label"] == rows_by_user[user].get("label")
        assert row["feature_count"] == 267 + 4 * n_amount_categories + n_time_categories
        assert row["null_features"] == list(rows_by_user[user].values()).count(None)
        assert all(row[name] == rows_by_user[user][name] for name in TARGET_ENCODINGS)


def test_catalog_lists_every_feature_of_both_splits(
    spark, model_input, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ModelInput, "write", lambda *_: model_input)
    catalog = {
        (row.split, row.feature): row[2:]
        for row in features.feature_catalog(spark, awkward_dir).collect()
    }
    feature_names = wide.feature_names(model_input.test)
    assert len(catalog) == 2 * len(feature_names)
    for split, df in (("train", model_input.train), ("test", model_input.test)):
        for name, column in zip(
            feature_names, df.drop("user_id", "label").toArrow().columns, strict=True
        ):
            values = column.drop_null().to_pylist()
            mean = (
                pytest.approx(np.mean(values), rel=1e-12, abs=1e-9) if values else None
            )
            min_max = (min(values, default=None), max(values, default=None))
            assert catalog[split, name] == (
                len(column),
                column.null_count,
                *min_max,
                mean,
            )


def test_features_from_incremental_aggregates_match_full_recompute(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    _, feature_model = build_features(Cohort.training(inputs))
    users_df, *log_dfs = inputs.tables("train_base", "train_op", "train_trans")
    expected, _ = build_features(Cohort.unlabelled(users_df, *log_dfs), feature_model)
    partial_aggs = [
        tallies.compute_tallies(
            *(df.filter(f"pmod(hash(tm_diff), 2) = {bucket}") for df in log_dfs)
        )
        for bucket in (0, 1)
    ]
    actual = features_from_tallies(
        users_df, materialize(tallies.update(*partial_aggs), "tallies"), feature_model
    )
    assert sorted(actual.features) == sorted(expected.features)
    assert collect_cells(actual.to_cells()) == pytest.approx(
        collect_cells(expected.to_cells()), rel=1e-9, abs=1e-7
    )
