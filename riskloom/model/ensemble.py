"""Average fold models across multiple seeds to reduce prediction variance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.cross_validation import FoldModels, ModelSet, TrainingSet
from riskloom.model.early_stopping import EarlyStoppedModel
from riskloom.model.settings import BoostingSettings
from riskloom.model.vectors import VectorTable
from riskloom.operators.folds import FOLD
from riskloom.operators.reshape import union_by_name
from riskloom.runtime import storage
from riskloom.runtime.parallel import map_in_parallel
from riskloom.schema import LABEL, USER

_MANIFEST = "seeds.json"


def resolve_seeds(settings: BoostingSettings, seeds: Sequence[int] | None) -> list[int]:
    """Deduplicate ``seeds``, preserving order. Fall back to ``settings.seed`` if none are given."""
    return list(dict.fromkeys(seeds or [settings.seed]))


@dataclass(frozen=True)
class Ensemble(ModelSet):
    """One set of fold models per seed, trained on the same features with separate fold assignments."""

    by_seed: Mapping[int, FoldModels]

    @property
    def members(self) -> list[EarlyStoppedModel]:
        """All models, by seed and then by fold."""
        return [member for models in self.by_seed.values() for member in models.members]

    @classmethod
    def fit(
        cls,
        vectors: VectorTable,
        settings: BoostingSettings,
        seeds: Sequence[int],
        folder: str | None = None,
    ) -> Ensemble:
        """Run cross-validation for each seed. See :meth:`FoldModels.fit` for how ``folder`` is used.

        Seeds run in parallel only when there is enough memory for all of their folds.
        """
        spark = vectors.packed.rows.sparkSession
        datasets = {
            seed: TrainingSet.of(vectors, replace(settings, seed=seed))
            for seed in seeds
        }
        max_concurrency = max(datasets[seeds[0]].fits_at_once() // settings.folds, 1)

        def fit_seed(seed: int) -> FoldModels:
            return FoldModels.fit(datasets[seed], folder and _seed_folder(folder, seed))

        by_seed = dict(
            zip(
                seeds,
                map_in_parallel(spark, fit_seed, seeds, max_concurrency),
                strict=True,
            )
        )
        if folder:
            storage.write_manifest(
                spark, storage.join_path(folder, _MANIFEST), {"seeds": list(seeds)}
            )
        return cls(spark, list(vectors.packed.features), by_seed)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ensemble:
        """Load the ensemble saved under ``folder``."""
        seeds = storage.read_manifest(spark, storage.join_path(folder, _MANIFEST))[
            "seeds"
        ]
        fold_models = map_in_parallel(
            spark,
            lambda seed: FoldModels.load(spark, _seed_folder(folder, seed)),
            seeds,
        )
        return cls(
            spark, fold_models[0].features, dict(zip(seeds, fold_models, strict=True))
        )

    def score_per_seed(self, vectors: VectorTable) -> DataFrame:
        """Return ``seed_prob`` per user and ``seed``, as computed by :meth:`FoldModels.score_everyone`."""
        return union_by_name(
            models.score_everyone(TrainingSet.of(vectors, models.settings)).selectExpr(
                USER, f"{seed} AS seed", "split", LABEL, FOLD, "prob AS seed_prob"
            )
            for seed, models in self.by_seed.items()
        )


def _seed_folder(folder: str, seed: int) -> str:
    return storage.join_path(folder, f"seed_{seed}")
