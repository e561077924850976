"""Train a model, persist all fitted state, and score new users using only the saved artifacts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.model import explanations
from riskloom.model.cross_validation import count_training_partitions
from riskloom.model.ensemble import Ensemble, resolve_seeds
from riskloom.model.settings import DEFAULT_SETTINGS, BoostingSettings
from riskloom.model.vectors import VectorTable, to_vectors
from riskloom.operators.reshape import with_expressions
from riskloom.plans.cohort import Cohort
from riskloom.plans.features import FeatureFit, build_features
from riskloom.runtime import storage
from riskloom.runtime.parallel import run_in_parallel
from riskloom.runtime.workspace import create_scratch_folder, scratch_scope
from riskloom.schema import USER
from riskloom.sources.tables import Inputs

_CURRENT_VERSION_FILE = "current.json"


@dataclass(frozen=True)
class RiskModel:
    """The fitted feature state and the ensemble of fold models trained on those features."""

    fit: FeatureFit
    models: Ensemble

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RiskModel:
        """Load the latest model version committed by :func:`train` under ``model_dir``."""
        folder = current_version(spark, model_dir)
        return cls(
            *run_in_parallel(
                spark,
                lambda: FeatureFit.load(spark, folder),
                lambda: Ensemble.load(spark, folder),
            )
        )

    def score(self, users: Cohort) -> DataFrame:
        """Return each user's ``prob`` and a presence flag for each log. Users are scored independently."""
        packed, _ = build_features(users, self.fit)
        presence_flags = {
            "has_operations": f"{packed.value('op_count')} IS NOT NULL",
            "has_transactions": f"{packed.value('user_amount_cnt')} IS NOT NULL",
        }
        flagged = replace(packed, rows=with_expressions(packed.rows, presence_flags))
        return self.models.score(to_vectors(flagged, self.models.features)).select(
            USER, *presence_flags, "prob"
        )


def current_version(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest model version committed by :func:`train` under ``model_dir``."""
    return storage.join_path(
        model_dir,
        storage.read_manifest(
            spark, storage.join_path(model_dir, _CURRENT_VERSION_FILE)
        )["version"],
    )


def train(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    seeds: Sequence[int] | None = None,
) -> Ensemble:
    """Fit the features and each seed's fold models on the four train tables, and save them under ``model_dir``.

    Each run writes to a new version folder and updates the current-version pointer last, so scoring never mixes
    features and models from different runs.
    """
    inputs, seeds = Inputs(spark, input_dir), resolve_seeds(settings, seeds)
    version = f"model-{uuid.uuid4().hex}"
    folder = storage.join_path(model_dir, version)
    with scratch_scope(spark):
        packed, feature_fit = build_features(Cohort.training(inputs))
        labels = inputs.table("train_label")
        num_partitions = count_training_partitions(labels, packed.features, settings)
        vectors, _ = run_in_parallel(
            spark,
            lambda: VectorTable.write(
                packed,
                labels,
                seeds,
                settings.folds,
                create_scratch_folder(spark),
                num_partitions,
            ),
            lambda: feature_fit.save(spark, folder),
        )
        models = Ensemble.fit(vectors, settings, seeds, folder)
    storage.write_manifest(
        spark, storage.join_path(model_dir, _CURRENT_VERSION_FILE), {"version": version}
    )
    return models


def score(
    spark: SparkSession, model_dir: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Score the users in the three test tables with a saved model and write the ``scores`` table."""
    users = Cohort.new_users(Inputs(spark, input_dir))
    with scratch_scope(spark):
        return storage.write_table(
            RiskModel.load(spark, model_dir).score(users), output_dir, "scores"
        )


def explain(
    spark: SparkSession, model_dir: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Compute each test user's feature contributions with a saved model and write the ``explanations`` table."""
    model = RiskModel.load(spark, model_dir)
    with scratch_scope(spark):
        packed, _ = build_features(
            Cohort.new_users(Inputs(spark, input_dir)), model.fit
        )
        return storage.write_table(
            explanations.explain(model.models, packed), output_dir, "explanations"
        )
