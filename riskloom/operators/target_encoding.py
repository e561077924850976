"""Target-encode categories as their share of risky users, using out-of-fold means to prevent label leakage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom import recipe, schema
from riskloom.functions.categories import fill_null, pair_key
from riskloom.functions.quoting import identifier, literal
from riskloom.operators.folds import FOLD, assign_folds
from riskloom.operators.lookup import look_up
from riskloom.operators.profiles import decode_ordinal_sql
from riskloom.operators.reshape import (
    aggregate,
    melt,
    alias_expressions,
    union_by_name,
    with_expressions,
)
from riskloom.runtime import storage
from riskloom.runtime.measured import SizedTable
from riskloom.runtime.workspace import materialize
from riskloom.schema import LABEL, USER

# Synthetic category containing every user. Its mean label is the prior.
_GLOBAL_KEY = "*"

_TABLE = "target_means"
_MANIFEST = "target_means.json"


def profile_categories() -> dict[str, str]:
    """Return SQL expressions for the twelve target-encoded features of a raw profile.

    Keys are built from the raw strings rather than their codes, so no dictionary lookup is needed.
    """

    def build_category_sql(column: str) -> str:
        if column in schema.NOMINAL_COLUMNS:
            return fill_null(column, recipe.MISSING_PROFILE_VALUE)
        return f"string({decode_ordinal_sql(column) if column in schema.ORDINAL_COLUMNS else column})"

    column_exprs = {
        column: build_category_sql(column) for column in recipe.TARGET_ENCODED_COLUMNS
    }
    cross_exprs = {
        name: pair_key(
            build_category_sql(left),
            fill_null(build_category_sql(right), recipe.MISSING_TOKEN),
        )
        for name, (left, right) in recipe.CROSSES.items()
    }
    return column_exprs | cross_exprs


def encoded_name(feature: str) -> str:
    """Return the output column name for a target-encoded feature."""
    return f"{feature}_label_kfold_mean"


@dataclass(frozen=True)
class TargetMeans:
    """Unsmoothed mean labels per ``feature`` and ``category``, plus the prior (the global mean label).

    ``categories`` maps feature names to SQL expressions. Null categories are not fitted and encode as the prior.
    """

    table: SizedTable
    prior: float | None

    @classmethod
    def fit(
        cls, labelled: DataFrame, categories: Mapping[str, str], folds: int = 0
    ) -> TargetMeans:
        """Fit the means of all categories in a single aggregation.

        If ``folds`` is set, the input must have a ``fold`` column, and an out-of-fold mean is also computed for
        each fold by excluding its rows.
        """
        statistics = {
            "users": "count(1)",
            "positives": f"sum({LABEL})",
            "mean_label": f"avg({LABEL})",
        }
        if folds:
            out_of_fold_means = (
                f"avg(if({FOLD} != {fold}, {LABEL}, NULL))"
                for fold in range(1, folds + 1)
            )
            statistics["held_out_means"] = f"array({', '.join(out_of_fold_means)})"
        key_exprs = {**categories, _GLOBAL_KEY: literal(_GLOBAL_KEY)}
        melted = melt(
            labelled,
            [LABEL, FOLD] if folds else [LABEL],
            key_exprs,
            "feature",
            "category",
        )
        means = aggregate(
            melted.filter("category IS NOT NULL"), ["feature", "category"], statistics
        )
        table = SizedTable.materialize(means, _TABLE)
        prior_rows = (
            table.rows.filter(f"feature = {literal(_GLOBAL_KEY)}")
            .select("mean_label")
            .collect()
        )
        return cls(table, prior_rows[0].mean_label if prior_rows else None)

    def encode(self, users: DataFrame, categories: Mapping[str, str]) -> DataFrame:
        """Add each category's mean over all labelled users. Intended for users outside the training set."""
        return self._encode(users, categories, "mean_label", "{}")

    def encode_out_of_fold(
        self, users: DataFrame, categories: Mapping[str, str]
    ) -> DataFrame:
        """Add each category's out-of-fold mean, or its mean over all folds if the user's fold is null."""
        means_sql = "concat(array(mean_label), held_out_means)"
        return self._encode(users, categories, means_sql, f"{{}}[coalesce({FOLD}, 0)]")

    def _encode(
        self,
        users: DataFrame,
        categories: Mapping[str, str],
        value_sql: str,
        mean_template: str,
    ) -> DataFrame:
        joined, lookup_columns = look_up(
            users, categories, self.table, ("feature", "category"), value_sql
        )
        encodings = {
            encoded_name(
                feature
            ): f"coalesce({mean_template.format(column)}, {self._prior_sql})"
            for feature, column in lookup_columns.items()
        }
        return with_expressions(joined, encodings).drop(*lookup_columns.values())

    def report(self) -> DataFrame:
        """Return one row per fitted category with its user count, positive count, mean label and the prior."""
        category_means = self.table.rows.filter(f"feature != {literal(_GLOBAL_KEY)}")
        return category_means.selectExpr(
            "feature",
            "category",
            "users",
            "positives",
            "mean_label",
            f"{self._prior_sql} AS prior_mean",
        )

    @property
    def _prior_sql(self) -> str:
        return "double(NULL)" if self.prior is None else f"{self.prior!r}D"

    def save(self, folder: str) -> None:
        """Write the means and the prior under ``folder``."""
        spark = self.table.save(folder, _TABLE).rows.sparkSession
        storage.write_manifest(
            spark, storage.join_path(folder, _MANIFEST), {"prior": self.prior}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TargetMeans:
        """Load the means and the prior from ``folder``."""
        manifest = storage.read_manifest(spark, storage.join_path(folder, _MANIFEST))
        return cls(SizedTable.load(spark, folder, _TABLE), manifest["prior"])


def cross_fit(
    users: DataFrame,
    categories: Mapping[str, str],
    folds: int = recipe.FOLDS,
    seed: int = recipe.ENCODING_SEED,
) -> tuple[DataFrame, TargetMeans]:
    """Fit on the labelled users and encode them out of fold; unlabelled users get the means over all folds.

    Returns each user's label, fold and encodings, and the fitted means.
    """
    labelled = assign_folds(users.filter(f"{LABEL} IS NOT NULL"), {FOLD: seed}, folds)
    all_users = union_by_name([labelled, users.filter(f"{LABEL} IS NULL")])
    keyed_df = materialize(
        all_users.selectExpr(USER, LABEL, FOLD, *alias_expressions(categories)),
        "user_categories",
    )
    key_exprs = {feature: identifier(feature) for feature in categories}
    means = TargetMeans.fit(keyed_df.filter(f"{LABEL} IS NOT NULL"), key_exprs, folds)
    return means.encode_out_of_fold(keyed_df, key_exprs).drop(*categories), means
