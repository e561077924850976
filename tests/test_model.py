"""Tests for cross-validated gradient boosting on small synthetic datasets with a known signal."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.model import boosting, cross_validation, early_stopping
from riskloom.model.cross_validation import FoldModels, TrainingSet
from riskloom.model.early_stopping import AucTrace, EarlyStoppedModel
from riskloom.model.ensemble import Ensemble
from riskloom.model.settings import BoostingSettings
from riskloom.model.vectors import VectorTable, to_vectors
from riskloom.operators.packed import PackedFeatures
from riskloom.runtime.workspace import create_scratch_folder
from riskloom.schema import InputError
from tests.support import assert_same_rows, track_concurrency

SETTINGS = BoostingSettings(
    learning_rate=0.5,
    max_depth=2,
    feature_fraction=1.0,
    round_budget=9,
    patience=2,
    folds=3,
)


def make_training_set(spark, shuffle_labels=False):
    """Generate 900 labelled and 100 unlabelled users. Risk increases with ``strong`` and when ``gappy`` is null."""
    rng = np.random.default_rng(0)
    strong = rng.normal(size=1000)
    is_missing = rng.random(1000) < 0.3
    labels = (strong + 1.5 * is_missing + rng.normal(size=1000) > 1).astype("int32")
    table = pa.table(
        {
            "user_id": [f"u{i}" for i in range(1000)],
            "label": pa.array(
                rng.permutation(labels) if shuffle_labels else labels,
                mask=np.arange(1000) >= 900,
            ),
            "strong": strong,
            "gappy": pa.array(rng.normal(size=1000), mask=is_missing),
            "huge": rng.normal(size=1000) * 1e305,
            "dead": pa.nulls(1000, pa.float64()),
        }
    )
    users_df = spark.createDataFrame(table)
    labelled_df = users_df.dropna(subset="label")
    vectors = VectorTable.write(
        PackedFeatures.of(users_df),
        labelled_df,
        [SETTINGS.seed],
        3,
        create_scratch_folder(spark),
    )
    return TrainingSet.of(vectors, SETTINGS)


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(spark)


@pytest.fixture(scope="module")
def models(training):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(early_stopping, "_ROUNDS_PER_JOB", 3)
        return FoldModels.fit(training)


def test_model_is_independent_of_input_partitioning(spark):
    """Use enough users that MLlib computes split thresholds from a sample of the rows."""
    settings = BoostingSettings(round_budget=2, max_depth=2, folds=2)
    users_df = spark.range(24_000).selectExpr(
        "string(id) AS user_id", "int(id > 15000) AS label", "sqrt(id) AS x"
    )

    def fit_and_score(df):
        vectors = VectorTable.write(
            PackedFeatures.of(df), df, [settings.seed], 2, create_scratch_folder(spark)
        )
        training = TrainingSet.of(vectors, settings)
        return FoldModels.fit(training).score_out_of_fold(training)

    assert_same_rows(fit_and_score(users_df), fit_and_score(users_df.repartition(3)))


def test_shuffled_labels_cannot_be_learned(spark):
    assert FoldModels.fit(make_training_set(spark, shuffle_labels=True)).mean_auc < 0.6


def test_truncated_model_preserves_params_after_save_and_load(
    spark, training, tmp_path
):
    settings = BoostingSettings(max_depth=2)
    truncated = boosting.truncate_model(
        spark, boosting.fit_model(training.without(1), settings, 3, seed=7), 2
    )
    EarlyStoppedModel(truncated, AucTrace(3, 200)).save(spark, str(tmp_path))
    model = EarlyStoppedModel.load(spark, str(tmp_path)).model
    assert (
        model.getNumTrees,
        model.numFeatures,
        model.getStepSize(),
        model.getMaxBins(),
    ) == (2, 4, 0.01, 255)
    assert (
        model.getMaxDepth(),
        model.getMinInstancesPerNode(),
        model.getFeatureSubsetStrategy(),
    ) == (2, 25, "0.4")


def test_each_tree_is_evaluated_once_when_training_is_extended(training, monkeypatch):
    evaluated = []
    margin_steps = boosting.margin_steps
    monkeypatch.setattr(
        boosting,
        "margin_steps",
        lambda *args: evaluated.extend(args[-1]) or margin_steps(*args),
    )
    model = EarlyStoppedModel.fit(
        training.without(1), training.without(1), SETTINGS, seed=1
    )
    assert len(model.trace.aucs) > 4 * SETTINGS.patience
    assert evaluated == list(range(1, SETTINGS.round_budget + 1))


def test_interrupted_training_resumes_without_refitting_completed_folds(
    training, tmp_path, monkeypatch
):
    short_training = replace(training, settings=replace(SETTINGS, round_budget=2))
    fit_model = boosting.fit_model
    attempts = []

    def fail_once_in_fold_two(users, settings, trees, seed):
        attempts.append(seed - settings.seed)
        if seed == settings.seed + 2 and attempts.count(2) == 1:
            raise KeyboardInterrupt
        return fit_model(users, settings, trees, seed)

    monkeypatch.setattr(boosting, "fit_model", fail_once_in_fold_two)
    with pytest.raises(KeyboardInterrupt):
        FoldModels.fit(short_training, str(tmp_path))
    assert list(FoldModels.fit(short_training, str(tmp_path)).models) == [1, 2, 3]
    assert sorted(attempts) == [1, 2, 2, 3]


def test_to_vectors_selects_features_by_name_and_removes_floating_point_noise(spark):
    rows = [("u1", 0.1 + 0.2, 1e-17, 5.0), ("u2", 0.3, -1e-17, 6.0)]
    packed = PackedFeatures.of(
        spark.createDataFrame(rows, "user_id string, a double, b double, unused double")
    )
    first, second = (
        row.features.toArray().tolist()
        for row in to_vectors(packed, ["b", "a"]).collect()
    )
    assert first == second == pytest.approx([0, 0.3])
    with pytest.raises(InputError, match="c, d"):
        to_vectors(packed, ["a", "c", "d"])


def test_fit_rejects_too_few_labels(training):
    with pytest.raises(ValueError, match="too few"):
        FoldModels.fit(
            replace(training, users=training.users.filter("user_id IN ('u1', 'u2')"))
        )


def test_default_tree_depth_respects_max_depth_and_max_leaves():
    defaults = BoostingSettings()
    assert defaults.tree_depth <= defaults.max_depth
    assert (
        2**defaults.tree_depth <= defaults.max_leaves < 2 ** (defaults.tree_depth + 1)
    )


@given(
    st.lists(st.sampled_from([0.5, 0.6, 0.7, 0.8]), min_size=1, max_size=30),
    st.integers(1, 6),
)
def test_auc_trace_stops_when_patience_is_exhausted(aucs, patience):
    trace = AucTrace(budget=len(aucs), patience=patience)
    trace.extend(aucs)
    rounds_since_best = [
        length - 1 - int(np.argmax(aucs[:length])) for length in range(1, len(aucs) + 1)
    ]
    length = (
        rounds_since_best.index(patience) + 1
        if patience in rounds_since_best
        else len(aucs)
    )
    assert trace.is_finished
    assert (trace.aucs, trace.best_round) == (
        aucs[:length],
        np.argmax(aucs[:length]) + 1,
    )


def test_folds_run_sequentially_with_same_scores_when_memory_is_limited(
    training, monkeypatch
):
    short_training = replace(training, settings=replace(SETTINGS, round_budget=2))
    concurrency = []
    expected_df = FoldModels.fit(short_training).score_everyone(short_training)
    monkeypatch.setattr(cross_validation, "_CACHED_VALUES_PER_CORE", 1)
    monkeypatch.setattr(
        boosting, "fit_model", track_concurrency(boosting.fit_model, concurrency)
    )
    assert_same_rows(
        FoldModels.fit(short_training).score_everyone(short_training), expected_df
    )
    assert concurrency == [1, 1, 1]


def write_small_vector_table(spark, seeds):
    users_df = spark.range(60).selectExpr(
        "string(id) AS user_id", "int(id % 2) AS label", "sqrt(id) AS x"
    )
    return VectorTable.write(
        PackedFeatures.of(users_df),
        users_df,
        seeds,
        SETTINGS.folds,
        create_scratch_folder(spark),
    )


def test_seeds_run_sequentially_when_memory_is_limited(spark, monkeypatch):
    concurrency = []
    monkeypatch.setattr(cross_validation, "_CACHED_VALUES_PER_CORE", 1)
    monkeypatch.setattr(
        FoldModels,
        "fit",
        track_concurrency(lambda training, _: training.settings.seed, concurrency),
    )
    assert Ensemble.fit(
        write_small_vector_table(spark, [7, 8]), SETTINGS, [7, 8]
    ).by_seed == {7: 7, 8: 8}
    assert concurrency == [1, 1]


def test_cached_training_set_is_disk_only_and_preserves_values(training):
    with training.cached() as cached_training:
        storage_level = cached_training.users.storageLevel
        assert storage_level.useDisk and not storage_level.useMemory
        assert (
            cached_training.users.collect()
            == training.users.filter("fold IS NOT NULL").sort("user_id").collect()
        )


def test_partition_count_is_capped_to_bound_histogram_shuffle(spark):
    cores = spark.sparkContext.defaultParallelism
    features = [f"f{i}" for i in range(500)]

    def get_num_partitions(users_per_core):
        users_df = spark.range(cores * users_per_core).selectExpr(
            "int(id % 5 + 1) AS fold"
        )
        return (
            TrainingSet(users_df, features, BoostingSettings())
            .resolved_settings()
            .partitions
        )

    assert list(map(get_num_partitions, [10_000, 100_000, 600_000])) == [
        np.ceil(cores / 5),
        np.ceil(cores / 3),
        cores,
    ]


def test_vector_table_uses_zstd_compression(spark):
    files = write_small_vector_table(spark, [7]).packed.rows.inputFiles()
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
