"""Early stopping based on the validation AUC after each boosting round."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.model import boosting
from riskloom.model.settings import BoostingSettings
from riskloom.operators.auc import roc_auc
from riskloom.runtime import storage
from riskloom.runtime.workspace import materialize, scratch_scope
from riskloom.schema import LABEL, USER

ROUND = "boost_round"

# Boosting rounds evaluated per Spark job. Batching bounds each job's row count and query plan size.
_ROUNDS_PER_JOB = 50

_MANIFEST = "trace.json"


@dataclass
class AucTrace:
    """Validation AUC per boosting round. Values are ``None`` if the validation set is missing a class."""

    budget: int
    patience: int
    aucs: list[float | None] = field(default_factory=list)
    best_round: int = 1

    @property
    def best_auc(self) -> float | None:
        """The highest AUC so far, first reached at ``best_round``."""
        return self.aucs[self.best_round - 1] if self.aucs else None

    @property
    def is_finished(self) -> bool:
        """Whether the round limit is reached or AUC has not strictly improved for ``patience`` rounds."""
        return len(self.aucs) >= min(self.budget, self.best_round + self.patience)

    def extend(self, aucs: Iterable[float | None]) -> None:
        """Append per-round AUCs until the stopping criterion is met."""
        for auc in aucs:
            if self.is_finished:
                return
            previous_best = self.best_auc
            self.aucs.append(auc)
            if auc is not None and (previous_best is None or auc > previous_best):
                self.best_round = len(self.aucs)


@dataclass(frozen=True)
class EarlyStoppedModel:
    """A model truncated to its best round, with its AUC trace and, if saved, its storage path."""

    model: GBTClassificationModel
    trace: AucTrace
    location: str | None = None

    @classmethod
    def fit(
        cls,
        users: DataFrame,
        validation_df: DataFrame,
        settings: BoostingSettings,
        seed: int,
    ) -> EarlyStoppedModel:
        """Train on ``users`` until the exact AUC on ``validation_df`` stops improving.

        MLlib supports neither early stopping on AUC nor warm starts, so the model is refitted with twice as many
        trees while AUC is still improving. The earlier fits together cost about as much as the last one. A longer
        fit reproduces the previous fit's trees, so evaluation resumes from the stored margins and each tree is
        evaluated once.
        """
        spark = users.sparkSession
        num_trees = settings.patience
        model = None
        state = None
        with scratch_scope(spark):
            while state is None or not state.trace.is_finished:
                num_trees = min(2 * num_trees, settings.round_budget)
                previous_model, model = model, boosting.fit_model(
                    users, settings, num_trees, seed
                )
                if previous_model is None or not boosting.has_tree_prefix(
                    spark, model, previous_model
                ):
                    state = _ValidationState(
                        validation_df,
                        AucTrace(settings.round_budget, settings.patience),
                    )
                state.follow(model)
        return cls(
            boosting.truncate_model(spark, model, state.trace.best_round), state.trace
        )

    def save(self, spark: SparkSession, folder: str) -> EarlyStoppedModel:
        """Save the model in MLlib format. The trace is written last and serves as the completion marker."""
        self.model.write().overwrite().save(folder)
        storage.write_manifest(
            spark, storage.join_path(folder, _MANIFEST), asdict(self.trace)
        )
        return replace(self, location=folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EarlyStoppedModel:
        """Load the model saved under ``folder``."""
        trace = AucTrace(
            **storage.read_manifest(spark, storage.join_path(folder, _MANIFEST))
        )
        return cls(GBTClassificationModel.load(folder), trace, folder)


@dataclass
class _ValidationState:
    """The validation set, its AUC trace, and each user's ``margin`` after the last evaluated round."""

    users: DataFrame
    trace: AucTrace
    margins: DataFrame | None = None

    def follow(self, model: GBTClassificationModel) -> None:
        """Extend the AUC trace until the stopping criterion is met or all of the model's trees are evaluated."""
        while not self.trace.is_finished and len(self.trace.aucs) < model.getNumTrees:
            rounds = range(len(self.trace.aucs) + 1, model.getNumTrees + 1)[
                :_ROUNDS_PER_JOB
            ]
            deltas = boosting.margin_steps(self.users, model, rounds)
            initial_df = (
                deltas.selectExpr("*", "0D AS margin")
                if self.margins is None
                else deltas.join(self.margins, USER)
            )
            cumsum_sql = "reduce(steps, array(margin), (sums, step) -> array_append(sums, element_at(sums, -1) + step))"
            margins_df = initial_df.selectExpr(
                USER, LABEL, f"slice({cumsum_sql}, 2, {len(rounds)}) AS margins"
            )
            if rounds[-1] < self.trace.budget:
                margins_df = materialize(margins_df, "margins")
                self.margins = margins_df.selectExpr(
                    USER, "element_at(margins, -1) AS margin"
                )
            scored_df = margins_df.selectExpr(
                LABEL, f"posexplode_outer(margins) AS ({ROUND}, score)"
            )
            with scratch_scope(self.users.sparkSession):
                aucs = dict(roc_auc(scored_df, [ROUND]).select(ROUND, "auc").collect())
            self.trace.extend(map(aucs.get, range(len(rounds))))
