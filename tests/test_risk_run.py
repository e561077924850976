"""End-to-end tests for the risk pipeline and its variants, evaluated by held-out AUC on the sample data."""

import datetime
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from riskloom.queries import trials
from riskloom.schema import RUN_TABLES
from tests.support import pairwise_auc, run_sql, write_inputs

MIN_AUC = 0.65


def stop(*_):
    raise KeyboardInterrupt


def read_csv(folder):
    parts = [
        pd.read_csv(file, float_precision="round_trip", keep_default_na=False)
        for file in folder.glob("*.csv")
    ]
    return pd.concat(part for part in parts if len(part))


def compute_fold_aucs(scores, column="prob"):
    assert scores[column].between(0, 1).all()
    for _, group in scores.groupby("label"):
        assert np.ptp(group.fold.value_counts().reindex(range(1, 6)).to_numpy()) <= 1
    return [
        pairwise_auc(group.label, group[column]) for _, group in scores.groupby("fold")
    ]


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def shuffled_dir(sample_dir, tmp_path_factory):
    """Write the sample data with randomly permuted labels, so any remaining signal indicates target leakage."""
    tables = {name: run_sql(f"FROM {name}", sample_dir) for name in RUN_TABLES}
    labels = np.random.default_rng(0).permutation(
        tables["train_label"]["label"].to_numpy()
    )
    tables["train_label"] = (
        tables["train_label"].drop_columns("label").append_column("label", [labels])
    )
    return write_inputs(tmp_path_factory.mktemp("shuffled"), tables)


def test_profile_only_model_meets_min_auc(spark, sample_dir):
    scores = trials.oof_scores(spark, sample_dir).toPandas()
    assert len(scores) == len(run_sql("FROM train_label", sample_dir))
    assert np.mean(compute_fold_aucs(scores)) >= MIN_AUC


def test_multi_seed_scores_use_independent_folds_and_are_averaged(spark, sample_dir):
    scores = trials.multi_seed_scores(spark, sample_dir).toPandas()
    np.testing.assert_allclose(
        scores.groupby("user_id").seed_prob.transform("mean"), scores.prob
    )
    first, second = (
        group.set_index("user_id").sort_index() for _, group in scores.groupby("seed")
    )
    assert first.index.is_unique and first.index.equals(second.index)
    assert (
        min(
            np.mean(compute_fold_aucs(seed_scores, "seed_prob"))
            for seed_scores in (first, second)
        )
        >= MIN_AUC
    )
    first, second = first.dropna(), second.dropna()
    assert (first.fold == second.fold).mean() < 0.3
    assert pairwise_auc(first.label, first.prob) >= MIN_AUC


@pytest.mark.parametrize("query", [trials.risk_scores, trials.oof_scores])
def test_no_target_leakage_with_shuffled_labels(spark, shuffled_dir, query):
    assert np.mean(compute_fold_aucs(query(spark, shuffled_dir).toPandas())) < 0.6
