"""Tests for distributed embeddings, using a dense NumPy SVD of the same matrices as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import factor_tree, svd
from riskloom.operators.embeddings import Embeddings
from riskloom.operators.tokens import TokenCounts, count_tokens
from riskloom.queries import operations, operations_sql
from riskloom.runtime import limits
from riskloom.schema import OPERATION_COLUMNS
from tests.dense_svd import assert_embeddings_match, fit_dense_svd, load_token_counts
from tests.support import (
    assert_same_rows,
    collect_by_user,
    run_sql,
    settings,
    write_inputs,
)


@pytest.fixture(params=["sample", "awkward", "large route"])
def data_dir(request):
    if request.param == "large route":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(
        "sample_dir" if request.param == "sample" else "awkward_dir"
    )


def test_tfidf_embeddings(spark, data_dir):
    assert_embeddings_match(
        collect_by_user(operations.tfidf_svd(spark, data_dir)), data_dir, "tfidf"
    )


def test_count_embeddings(spark, data_dir):
    assert_embeddings_match(
        collect_by_user(operations.count_svd(spark, data_dir)), data_dir, "countvec"
    )


def test_multilevel_factor_merge_matches_reference(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(factor_tree, "CELLS_PER_BLOCK", 30)
    monkeypatch.setattr(svd, "_FEWEST_CELLS_PER_TASK", 100)
    monkeypatch.setattr(factor_tree, "FACTORS_PER_MERGE", 3)
    features_df = operations.operation_feature_block(spark, awkward_dir)
    for weighting in ("tfidf", "countvec"):
        assert_embeddings_match(collect_by_user(features_df), awkward_dir, weighting)
    assert_same_rows(
        features_df.select(features_df.columns[:4]),
        run_sql(operations_sql.DAILY_ACTIVITY, awkward_dir),
    )


def test_vocabulary_above_dense_limit_matches_reference(spark, tmp_path):
    ranks = np.random.default_rng(4).zipf(1.2, size=(4000, 2))
    op_rows = [
        {
            "user_id": f"u{i % 150}",
            "op_type": f"t{type_rank}",
            "op_mode": f"m{mode_rank % 40}",
            "tm_diff": "",
        }
        for i, (type_rank, mode_rank) in enumerate(ranks)
    ]
    assert len(set(ranks[:, 0])) > limits.MAX_DENSE_VOCABULARY.default
    data_dir = write_inputs(tmp_path, {"train_op": op_rows, "test_op": []})
    actual = collect_by_user(operations.operation_feature_block(spark, data_dir))
    for weighting in ("tfidf", "countvec"):
        assert_embeddings_match(actual, data_dir, weighting)


def test_stored_loadings_match_dense_svd(spark, awkward_dir):
    rows = operations.svd_loadings(spark, awkward_dir).collect()
    actual = {
        (r.weighting, r.column_name, r.component, r.token): (
            r.singular_value,
            r.loading,
        )
        for r in rows
    }
    expected = {}
    for weighting in ("tfidf", "countvec"):
        for column in OPERATION_COLUMNS:
            model = fit_dense_svd(load_token_counts(awkward_dir, column), weighting)
            for (token_idx, component), loading in np.ndenumerate(model.loadings):
                expected[weighting, column, component, model.tokens[token_idx]] = (
                    model.singular_values[component],
                    loading,
                )
    assert len(rows) == len(expected)
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=0, atol=1e-9
    )


def test_new_user_embeddings_use_model_fitted_on_training_data(spark, awkward_dir):
    actual = collect_by_user(operations.embed_new_users(spark, awkward_dir))
    assert_embeddings_match(
        actual,
        awkward_dir,
        "tfidf",
        fitted_on="FROM train_op",
        applied_to="FROM test_op",
    )
    assert {
        user: row["unseen_tokens"]
        for user, row in actual.items()
        if row["unseen_tokens"]
    } == {"t11": 1}


@pytest.mark.parametrize("route", ["small", "large"])
def test_components_beyond_rank_and_columns_without_tokens_are_zero(
    spark, tmp_path, request, route
):
    if route == "large":
        request.getfixturevalue("as_if_large")
    texts = {"a": "aa aa bb", "b": "aa aa aa aa bb bb", "c": "cc", "d": "-"}
    op_rows = [
        {"user_id": user, "op_type": text, "op_mode": "", "tm_diff": ""}
        for user, text in texts.items()
    ]
    actual = collect_by_user(
        operations.count_svd(
            spark, write_inputs(tmp_path, {"train_op": op_rows, "test_op": []})
        )
    )
    embeddings = {
        user: [row[f"svd_countvec_op_type_{i}"] for i in range(10)]
        for user, row in actual.items()
    }
    assert embeddings["a"] == pytest.approx([5**0.5] + [0] * 9, abs=1e-9)
    assert embeddings["c"] == pytest.approx([0, 1] + [0] * 8, abs=1e-9)
    assert embeddings["d"] == [0] * 10
    assert all(vector[2:] == [0] * 8 for vector in embeddings.values())
    assert all(
        row[f"svd_countvec_op_mode_{i}"] == 0
        for row in actual.values()
        for i in range(10)
    )


def test_small_singular_values_stay_accurate_with_outlier_user(spark):
    counts = np.random.default_rng(3).integers(1, 9, size=(60, 12))
    counts[0] *= 10**9
    rows = [
        (f"u{user}", "op_type", f"t{token:02d}", int(n))
        for (user, token), n in np.ndenumerate(counts)
    ]
    counts_df = spark.createDataFrame(
        rows, "user_id string, column_name string, token string, token_count long"
    )
    model = Embeddings.fit(TokenCounts(counts_df, ["op_type"]), ["countvec"])
    expected = np.linalg.svd(counts.astype(float), compute_uv=False)[:10]
    np.testing.assert_allclose(
        model.singular_values["countvec"]["op_type"], expected, rtol=1e-5
    )


def test_components_match_dense_svd_with_outlier_user_across_vocabulary_sizes(
    spark, monkeypatch
):
    monkeypatch.setattr(factor_tree, "CELLS_PER_BLOCK", 20_000)
    rng = np.random.default_rng(5)
    matrices = {}
    rows = []
    for vocab_size in (600, 601, 5_000):
        counts = rng.poisson(20 / np.arange(1, vocab_size + 1), size=(300, vocab_size))
        counts[np.arange(vocab_size) % 300, np.arange(vocab_size)] += 1
        counts[0] *= 10**9
        matrices[f"column_{vocab_size}"] = counts
        rows += [
            {
                "user_id": f"u{u}",
                "column_name": f"column_{vocab_size}",
                "token": f"t{t:04d}",
                "token_count": counts[u, t],
            }
            for u, t in np.argwhere(counts)
        ]
    model = Embeddings.fit(
        TokenCounts(spark.createDataFrame(pa.Table.from_pylist(rows)), list(matrices))
    )

    for column, counts in matrices.items():
        weights = counts * (np.log(301 / (1 + np.count_nonzero(counts, axis=0))) + 1)
        loadings = (
            model.table.rows.where(f"column_name = '{column}'")
            .toArrow()
            .sort_by("token")
        )
        for weighting, matrix in (
            ("countvec", counts),
            ("tfidf", weights / np.linalg.norm(weights, axis=1)[:, None]),
        ):
            _, singular_values, vectors = np.linalg.svd(
                matrix.astype(float), full_matrices=False
            )
            components = [
                vector * np.sign(max(vector, key=abs)) for vector in vectors[:10]
            ]
            np.testing.assert_allclose(
                model.singular_values[weighting][column],
                singular_values[:10],
                rtol=1e-6,
            )
            np.testing.assert_allclose(
                loadings[weighting].to_pylist(),
                np.transpose(components),
                rtol=0,
                atol=1e-6,
            )


@pytest.mark.parametrize("users", [1_000, 4_000])
def test_count_tokens_limits_rows_per_task(spark, users):
    log_df = spark.range(10 * users).selectExpr(
        "string(id div 10) AS user_id", "concat('op', id % 5) AS op_type"
    )
    with settings(spark, {"spark.riskloom.tokenTaskRows": 1_000}):
        counts = (
            count_tokens(log_df, ["op_type"])
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert counts.token_count.tolist() == [2] * (5 * users)
    assert counts.groupby("task").token_count.sum().max() <= 1_500
