"""Train one model per fold with early stopping, and score users with the fold models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from math import ceil
from statistics import fmean, pstdev

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskloom.model import boosting
from riskloom.model.early_stopping import AucTrace, EarlyStoppedModel
from riskloom.model.settings import BoostingSettings
from riskloom.model.vectors import VECTOR, VectorTable, fold_column
from riskloom.operators.folds import FOLD
from riskloom.operators.reshape import union_by_name
from riskloom.runtime import storage
from riskloom.runtime.parallel import map_in_parallel
from riskloom.schema import LABEL, TEST, TRAIN, USER

# Bounds on the number of feature values per training partition. Each partition builds a histogram per tree node
# regardless of its row count, so very small partitions are not worth the overhead.
_MIN_VALUES_PER_PARTITION = 4_000_000
_MAX_VALUES_PER_PARTITION = 320_000_000

# Maximum feature values cached per core across concurrent fits. MLlib caches four bytes per value for each fit.
_CACHED_VALUES_PER_CORE = 160_000_000

_MANIFEST = "models.json"


@dataclass(frozen=True)
class TrainingSet:
    """Feature vector, label and fold per user. Label and fold are null for users that are only scored.

    ``bucketed``, if available, holds the same rows bucketed to match the training partitions.
    """

    users: DataFrame
    features: Sequence[str]
    settings: BoostingSettings
    bucketed: DataFrame | None = None

    @classmethod
    def of(
        cls,
        table: VectorTable,
        settings: BoostingSettings,
        features: Sequence[str] | None = None,
    ) -> TrainingSet:
        """Build a training set with the fold assignments for ``settings.seed``, using all features by default."""
        features = list(table.packed.features if features is None else features)

        def select_training_columns(source: VectorTable) -> DataFrame:
            df = source.vectors(features).withColumnRenamed(
                fold_column(settings.seed), FOLD
            )
            return df.select(USER, LABEL, FOLD, VECTOR)

        return cls(
            select_training_columns(table),
            features,
            settings,
            table.bucketed and select_training_columns(table.bucketed),
        )

    @cached_property
    def labelled_users(self) -> int:
        """The number of labelled users across all folds."""
        return self.users.filter(f"{FOLD} IS NOT NULL").count()

    def fits_at_once(self) -> int:
        """Return the maximum number of concurrent fits. Each fit scans its own cached copy once per tree level."""
        cache_capacity = (
            self.users.sparkSession.sparkContext.defaultParallelism
            * _CACHED_VALUES_PER_CORE
        )
        return max(
            cache_capacity // max(self.labelled_users * len(self.features), 1), 1
        )

    def resolved_settings(self) -> BoostingSettings:
        """Return the settings, deriving the partition count if it is unset.

        Every partition shuffles its histograms, so the available cores are divided among concurrent folds.
        """
        num_values = self.labelled_users * len(self.features)
        cores = self.users.sparkSession.sparkContext.defaultParallelism
        cores_per_fit = cores / min(self.fits_at_once(), self.settings.folds)
        partitions = max(
            min(cores_per_fit, num_values / _MIN_VALUES_PER_PARTITION),
            num_values / _MAX_VALUES_PER_PARTITION,
        )
        return replace(
            self.settings, partitions=self.settings.partitions or ceil(partitions)
        )

    @contextmanager
    def cached(self) -> Iterator[TrainingSet]:
        """Persist the decoded labelled rows within the context, since every fit and evaluation rereads them.

        MLlib's split thresholds and sums depend on row order and partitioning. Both are made deterministic here, so
        the same data and settings produce the same model. Features stay in their stored float32 form during the
        sort, and are persisted to disk to leave memory for MLlib's own cache.
        """
        if self.labelled_users < self.settings.folds:
            raise ValueError(
                f"{self.labelled_users} labelled users are too few for {self.settings.folds} folds"
            )
        source_df = self.users if self.bucketed is None else self.bucketed
        labelled_df = source_df.filter(f"{FOLD} IS NOT NULL").withColumn(
            VECTOR, vector_to_array(VECTOR, "float32")
        )
        partitions = self.resolved_settings().partitions
        # Spark skips the shuffle when the bucketing already matches, except when repartitioning to one partition.
        use_coalesce = partitions == 1 and self.bucketed is not None
        partitioned_df = (
            labelled_df.coalesce(1)
            if use_coalesce
            else labelled_df.repartition(partitions, USER)
        )
        sorted_df = partitioned_df.sortWithinPartitions(USER)
        users = sorted_df.withColumn(VECTOR, array_to_vector(VECTOR)).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            users.count()
            yield replace(self, users=users, bucketed=None)
        finally:
            users.unpersist()

    def held_out(self, fold: int) -> DataFrame:
        """Return the validation split: the users in ``fold``."""
        return self.users.filter(f"{FOLD} = {fold}")

    def without(self, fold: int) -> DataFrame:
        """Return the training split: the users in every fold except ``fold``."""
        return self.users.filter(f"{FOLD} != {fold}")

    def unlabelled(self) -> DataFrame:
        """Return the users with no fold assignment."""
        return self.users.filter(f"{FOLD} IS NULL")


def count_training_partitions(
    labels: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> int:
    """Return the training partition count for the users in ``labels``, without needing their feature vectors."""
    return (
        TrainingSet(labels.selectExpr(f"1 AS {FOLD}"), features, settings)
        .resolved_settings()
        .partitions
    )


@dataclass(frozen=True)
class ModelSet(ABC):
    """Models that share an ordered feature list and whose predicted probabilities are averaged."""

    spark: SparkSession
    features: Sequence[str]

    @property
    @abstractmethod
    def members(self) -> list[EarlyStoppedModel]:
        """The models in a deterministic order."""

    def score(self, users: DataFrame) -> DataFrame:
        """Replace the vector column with per-model probabilities (``prob_1``, ``prob_2``, ...) and their mean, ``prob``."""
        prob_cols = [f"prob_{index}" for index in range(1, len(self.members) + 1)]
        for prob_col, member in zip(prob_cols, self.members, strict=True):
            users = boosting.with_probability(users, member.model, prob_col)
        return users.drop(VECTOR).selectExpr(
            "*", f"({' + '.join(prob_cols)}) / {len(prob_cols)} AS prob"
        )

    @property
    def mean_auc(self) -> float | None:
        """The mean validation AUC. Slightly optimistic, since the same data was used for early stopping."""
        return fmean(self._defined_aucs) if self._defined_aucs else None

    @property
    def std_auc(self) -> float | None:
        """The population standard deviation of the validation AUCs."""
        return pstdev(self._defined_aucs) if self._defined_aucs else None

    @property
    def _defined_aucs(self) -> list[float]:
        return [
            member.trace.best_auc
            for member in self.members
            if member.trace.best_auc is not None
        ]


@dataclass(frozen=True)
class FoldModels(ModelSet):
    """One model per fold, each truncated to its best round, and the settings used to train them."""

    by_fold: Mapping[int, EarlyStoppedModel]
    settings: BoostingSettings

    @property
    def members(self) -> list[EarlyStoppedModel]:
        """The models in fold order."""
        return list(self.by_fold.values())

    @property
    def models(self) -> dict[int, GBTClassificationModel]:
        """The underlying MLlib models, keyed by fold."""
        return {fold: member.model for fold, member in self.by_fold.items()}

    @property
    def traces(self) -> dict[int, AucTrace]:
        """The validation AUC history, keyed by fold."""
        return {fold: member.trace for fold, member in self.by_fold.items()}

    @classmethod
    def fit(cls, dataset: TrainingSet, folder: str | None = None) -> FoldModels:
        """Fit each fold with early stopping on validation AUC, running as many in parallel as memory allows.

        If ``folder`` is given, each model is saved there as soon as it finishes, and folds completed by an earlier
        call are loaded instead of refitted. The folder must not be shared with another training set.
        """
        spark = dataset.users.sparkSession
        settings = dataset.resolved_settings()

        def fit_fold(fold: int) -> EarlyStoppedModel:
            if folder and (
                saved := storage.load_if_complete(
                    EarlyStoppedModel.load, spark, _model_path(folder, fold)
                )
            ):
                return saved
            fitted = EarlyStoppedModel.fit(
                labelled.without(fold),
                labelled.held_out(fold),
                settings,
                settings.seed + fold,
            )
            return fitted.save(spark, _model_path(folder, fold)) if folder else fitted

        with dataset.cached() as labelled:
            members = map_in_parallel(
                spark, fit_fold, settings.fold_numbers, dataset.fits_at_once()
            )
        models = cls(
            spark,
            dataset.features,
            dict(zip(settings.fold_numbers, members, strict=True)),
            settings,
        )
        if folder:
            models._write_manifest(folder)
        return models

    def score_out_of_fold(self, dataset: TrainingSet) -> DataFrame:
        """Return the label, fold and out-of-fold ``prob`` for each labelled user."""
        scored_dfs = (
            boosting.with_probability(dataset.held_out(f), m, "prob")
            for f, m in self.models.items()
        )
        return union_by_name(scored_dfs).select(USER, LABEL, FOLD, "prob")

    def score_everyone(self, dataset: TrainingSet) -> DataFrame:
        """Return ``prob`` per user: out-of-fold if labelled, otherwise averaged over all fold models."""
        splits = {
            TRAIN: self.score_out_of_fold(dataset),
            TEST: self.score(dataset.unlabelled()),
        }
        return union_by_name(
            df.selectExpr(USER, f"'{name}' AS split", LABEL, FOLD, "prob")
            for name, df in splits.items()
        )

    def save(self, folder: str) -> None:
        """Save the models and their AUC traces, then write a manifest with the feature names and settings."""
        map_in_parallel(
            self.spark,
            lambda f: self.by_fold[f].save(self.spark, _model_path(folder, f)),
            self.by_fold,
        )
        self._write_manifest(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FoldModels:
        """Load the models saved under ``folder``."""
        manifest = storage.read_manifest(spark, storage.join_path(folder, _MANIFEST))
        settings = BoostingSettings(**manifest["settings"])
        folds = settings.fold_numbers
        members = map_in_parallel(
            spark,
            lambda fold: EarlyStoppedModel.load(spark, _model_path(folder, fold)),
            folds,
        )
        return cls(
            spark,
            manifest["features"],
            dict(zip(folds, members, strict=True)),
            settings,
        )

    def _write_manifest(self, folder: str) -> None:
        manifest = {"features": list(self.features), "settings": asdict(self.settings)}
        storage.write_manifest(
            self.spark, storage.join_path(folder, _MANIFEST), manifest
        )


def _model_path(folder: str, fold: int) -> str:
    return storage.join_path(folder, f"fold_{fold}")
