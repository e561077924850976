"""Tests that approximate queries stay within their error bounds on inputs large enough to trigger approximation."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators.activity import estimate_distinct
from riskloom.operators.auc import estimate_auc
from riskloom.queries import features, operations, transactions
from riskloom.queries.shared_sql import CLEANED_INPUTS, expand_template
from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_by_user,
    pairwise_auc,
    run_sql,
    write_inputs,
)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the edge-case tables plus a user with 30,000 long-tailed amounts, each from a distinct IP address."""
    amounts = np.random.default_rng(1).pareto(0.7, 30_000) * 1000
    tables = awkward.tables()
    tables["test_trans"] += [
        {
            "user_id": "busy",
            "amount": int(amount),
            "ip": f"a{i}",
            "tm_diff": f"{i % 31} days 10:00:00",
        }
        for i, amount in enumerate(amounts)
    ]
    return write_inputs(tmp_path_factory.mktemp("busy"), tables)


@pytest.mark.parametrize("route", ["small", "large"])
def test_approx_medians_are_within_rank_error_bound(spark, busy_dir, request, route):
    if route == "large":
        request.getfixturevalue("as_if_large")
    actual = collect_by_user(transactions.approx_amount_median(spark, busy_dir))
    filters = {"user_amount_median": "true"} | {
        f"user_amount_med_{d}d": f"days_diff > {d}" for d in (15, 10, 7)
    }
    agg_sql = ", ".join(
        f"list(amount) FILTER (amount IS NOT NULL AND {c}) AS {name}"
        for name, c in filters.items()
    )
    expected = run_sql(
        f"{CLEANED_INPUTS} SELECT user_id, {agg_sql} FROM transactions GROUP BY ALL",
        busy_dir,
    )
    assert len(actual) == len(expected)
    for row in expected.to_pylist():
        estimates = actual[row["user_id"]]
        assert estimates["user_amount_cnt"] == len(row["user_amount_median"] or [])
        for name in filters:
            if not row[name]:
                assert estimates[name] is None
                continue
            amounts = np.array(row[name])
            assert (
                max(
                    (amounts < estimates[name]).mean(),
                    (amounts > estimates[name]).mean(),
                )
                <= 0.502
            )


def test_approx_distinct_counts_are_exact_at_low_cardinality_and_close_at_high(
    spark, busy_dir
):
    exact_counts = run_sql(
        f"""SELECT user_id, count(*) AS log_rows, {expand_template("count(DISTINCT @) AS @_nuniq", ("ip", "ip_3"))}
        FROM ({expand_template("FROM @_op UNION ALL BY NAME FROM @_trans", ("train", "test"), " UNION ALL BY NAME ")})
        WHERE user_id <> 'busy' GROUP BY ALL""",
        busy_dir,
    )
    estimates_df = operations.approx_distinct_counts(spark, busy_dir)
    assert_same_rows(estimates_df.filter("user_id != 'busy'"), exact_counts)
    high_cardinality_row = collect_by_user(estimates_df)["busy"]
    assert (high_cardinality_row["ip_nuniq"], high_cardinality_row["ip_3_nuniq"]) == (
        pytest.approx(30_000, rel=0.04),
        0,
    )


def test_approx_distinct_counts_are_unaffected_by_duplicates_and_partitioning(
    spark, request
):
    log_df = spark.range(40_000).selectExpr(
        "'busy' AS user_id", "string(id) AS ip", "string(id % 9000) AS ip_3"
    )
    baseline = collect_by_user(estimate_distinct(log_df))["busy"]
    request.getfixturevalue("as_if_large")
    with_duplicates = collect_by_user(
        estimate_distinct(log_df.union(log_df).repartition(7))
    )["busy"]
    assert with_duplicates == baseline | {"log_rows": 80_000}


def test_approx_auc_is_within_tolerance_for_extreme_and_tied_scores(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(20_000) < 0.25).astype("int32")
    signal = rng.normal(labels * 0.8)
    scores = {
        "extreme": np.exp(40 * signal),
        "tied": np.round(signal),
        "flat": np.ones(len(labels)),
    }
    users_df = spark.createDataFrame(pa.table({"label": labels, **scores})).selectExpr(
        "*", "double(NULL) AS absent"
    )
    actual = {
        row.score_name: row[1:]
        for row in estimate_auc(users_df, [*scores, "absent"]).collect()
    }
    assert actual.pop("absent") == (0, 0, None)
    for name, values in scores.items():
        expected_auc = pytest.approx(pairwise_auc(labels, values), abs=0.002)
        assert actual[name] == (labels.sum(), len(labels) - labels.sum(), expected_auc)


def test_approx_auc_of_spending_features_is_within_tolerance(spark, sample_dir):
    spending = run_sql(
        f"""{CLEANED_INPUTS}
        SELECT label, sum(amount)::DOUBLE AS sum, avg(amount) AS mean, max(amount) AS max
        FROM transactions JOIN train_label USING (user_id) WHERE amount IS NOT NULL GROUP BY user_id, label""",
        sample_dir,
    ).to_pydict()
    labels = spending.pop("label")
    assert {
        row.score_name: row[1:]
        for row in features.approx_auc(spark, sample_dir).collect()
    } == {
        f"user_amount_{name}": (
            sum(labels),
            labels.count(0),
            pytest.approx(pairwise_auc(labels, scores), abs=0.002),
        )
        for name, scores in spending.items()
    }
