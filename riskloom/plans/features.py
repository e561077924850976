"""Build one row of numeric features per user from the profile table and both logs.

Features are grouped into five blocks, each with one row per user. The blocks are independent, so they are built
in parallel and joined once. Given a :class:`FeatureFit`, the same code builds the same features for new users
without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType

from riskloom import recipe
from riskloom.functions.quoting import identifier
from riskloom.operators import pivots, profiles, spending, tallies
from riskloom.operators.activity import daily_activity
from riskloom.operators.dictionaries import (
    Dictionaries,
    free_text_sentinels,
    nominal_sentinels,
)
from riskloom.operators.embeddings import Embeddings
from riskloom.operators.logs import clean_as_doubles
from riskloom.operators.measures import Measure, compute_packed_features
from riskloom.operators.packed import PackedFeatures
from riskloom.operators.reshape import alias_expressions
from riskloom.operators.target_encoding import (
    TargetMeans,
    cross_fit,
    encoded_name,
    profile_categories,
)
from riskloom.operators.tokens import TokenCounts, count_tokens
from riskloom.plans.cohort import Cohort, task_count
from riskloom.runtime.parallel import run_in_parallel
from riskloom.runtime.workspace import materialize, materialize_buckets
from riskloom.schema import UNUSED_PROFILE_COLUMNS, USER
from riskloom.sources.tables import require_columns

TARGET_ENCODINGS = tuple(map(encoded_name, profile_categories()))


@dataclass(frozen=True)
class FeatureFit:
    """The fitted state of the feature pipeline. A component that is ``None`` has not been fitted yet."""

    dictionaries: Dictionaries | None = None
    categories: pivots.Categories | None = None
    embeddings: Embeddings | None = None
    target_means: TargetMeans | None = None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted state to ``folder``. All components must be fitted."""
        run_in_parallel(
            spark,
            lambda: self.dictionaries.save(folder),
            lambda: pivots.save_categories(spark, self.categories, folder),
            lambda: self.embeddings.save(folder),
            lambda: self.target_means.save(folder),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureFit:
        """Load the fitted state from ``folder``."""
        return cls(
            Dictionaries.load(spark, folder),
            pivots.load_categories(spark, folder),
            Embeddings.load(spark, folder),
            TargetMeans.load(spark, folder),
        )


def build_profile_block(
    users_df: DataFrame, dictionaries: Dictionaries | None = None
) -> tuple[DataFrame, Dictionaries]:
    """Encode profiles numerically, keeping the label and adding frequency, product and ratio features.

    Undeclared string, numeric and boolean columns are also included as features.
    """
    dictionaries = dictionaries or Dictionaries.fit(
        users_df, nominal_sentinels() | free_text_sentinels(users_df)
    )
    require_columns(users_df, dictionaries.sentinels, "the profile table")
    decoded_df = profiles.decode_ordinals(users_df.drop(*UNUSED_PROFILE_COLUMNS))
    encoded_df = dictionaries.encode(decoded_df, recipe.FREQUENCY_COLUMNS)
    numeric_columns = [
        f.name
        for f in encoded_df.drop(USER).schema
        if isinstance(f.dataType, NumericType | BooleanType)
    ]
    derived_exprs = profiles.product_expressions() | profiles.ratio_expressions(
        recipe.PROFILE_RATIOS
    )
    return (
        encoded_df.selectExpr(
            USER, *map(identifier, numeric_columns), *alias_expressions(derived_exprs)
        ),
        dictionaries,
    )


def transaction_measures(categories: pivots.Categories) -> list[Measure]:
    """Return the measures that define all transaction log features."""
    return [
        *spending.amount_statistics(),
        *spending.distinct_counts(),
        *spending.null_statistics(),
        *spending.slice_statistics(spending.all_slices()),
        pivots.amount_pivot(categories),
        pivots.last_time_pivot(categories),
        spending.first_day_of(),
        spending.last_time(),
    ]


def build_transaction_block(
    transactions_df: DataFrame,
    categories: pivots.Categories | None = None,
    tasks: int | None = None,
) -> tuple[PackedFeatures, pivots.Categories]:
    """Compute several hundred features per user with a single shuffle of the unioned transaction logs."""
    categories = categories or pivots.fit_categories(transactions_df)
    return (
        compute_packed_features(
            transactions_df, transaction_measures(categories), clean_as_doubles, tasks
        ),
        categories,
    )


def build_embedding_block(
    operations_df: DataFrame,
    embeddings: Embeddings | None = None,
    tasks: int | None = None,
) -> tuple[DataFrame, Embeddings]:
    """Compute four embeddings per user from shared token counts."""
    if embeddings is None:
        token_counts = TokenCounts.of(operations_df, tasks=tasks)
        counts_df = token_counts.rows
        embeddings = Embeddings.fit(token_counts)
    else:
        counts_df = count_tokens(operations_df, tasks=tasks)
    return embeddings.embed(counts_df).drop("unseen_tokens"), embeddings


def build_target_encoding_block(
    users_df: DataFrame, means: TargetMeans | None = None
) -> tuple[DataFrame, TargetMeans]:
    """Compute twelve target encodings per user, out-of-fold for users whose labels are used to fit the means."""
    if means is None:
        encoded_df, means = cross_fit(users_df, profile_categories())
    else:
        encoded_df = means.encode(users_df, profile_categories())
    return encoded_df.select(USER, *TARGET_ENCODINGS), means


def build_features(
    cohort: Cohort, fit: FeatureFit | None = None, target_encodings: bool = True
) -> tuple[PackedFeatures, FeatureFit]:
    """Return all features for a cohort and the fitted state used, fitting on the cohort unless ``fit`` is given.

    A user with no rows in a log gets null for all of that log's features, including counts. The log blocks are
    already partitioned by user after aggregation, so they are joined without materialization or another shuffle.
    They use the same task count, which scales with the row count so that each task's sorts fit in memory.
    Co-partitioned profiles are materialized in matching buckets, so they also avoid another shuffle.
    """
    if fit is None:
        # Fitting scans the profiles several times; materialize them to avoid repeating the label join.
        cohort = replace(
            cohort,
            profiles=_materialize_rows(cohort.profiles, "population", cohort.tasks),
        )
    fit, tasks = fit or FeatureFit(), cohort.tasks or task_count(
        cohort.profiles, cohort.operations, cohort.transactions
    )
    (
        (profile, dictionaries),
        (amounts, categories),
        (activity, _),
        (vectors, embeddings),
        (encodings, means),
    ) = run_in_parallel(
        cohort.profiles.sparkSession,
        lambda: _materialize_block(
            *build_profile_block(cohort.profiles, fit.dictionaries), cohort.tasks
        ),
        lambda: _pack_block(
            *build_transaction_block(cohort.transactions, fit.categories, tasks)
        ),
        lambda: _pack_block(daily_activity(cohort.operations, tasks)),
        lambda: _pack_block(
            *build_embedding_block(cohort.operations, fit.embeddings, tasks)
        ),
        lambda: (
            _pack_block(*build_target_encoding_block(cohort.profiles, fit.target_means))
            if target_encodings
            else (None, None)
        ),
    )
    joined = profile.attach(*filter(None, [amounts, activity, vectors, encodings]))
    packed = replace(_with_activity_ratios(joined), partitions=tasks)
    return packed, FeatureFit(dictionaries, categories, embeddings, means)


def features_from_tallies(
    users_df: DataFrame, tallies_df: DataFrame, fit: FeatureFit
) -> PackedFeatures:
    """Build features from raw profiles and pre-aggregated logs; matches :func:`build_features` except for order."""
    pivot_measures = [
        pivots.amount_pivot(fit.categories),
        pivots.last_time_pivot(fit.categories),
    ]
    (profile, _), *blocks = run_in_parallel(
        users_df.sparkSession,
        lambda: _materialize_block(*build_profile_block(users_df, fit.dictionaries)),
        lambda: _materialize_block(
            *build_target_encoding_block(users_df, fit.target_means)
        ),
        lambda: _materialize_block(tallies.amount_features(tallies_df)),
        lambda: _materialize_block(tallies.value_features(tallies_df)),
        lambda: _materialize_block(tallies.pivot_features(tallies_df, pivot_measures)),
        lambda: _materialize_block(tallies.daily_activity(tallies_df)),
        lambda: _materialize_block(
            fit.embeddings.embed(tallies.token_counts(tallies_df)).drop("unseen_tokens")
        ),
    )
    return _with_activity_ratios(profile.attach(*(block for block, _ in blocks)))


def _with_activity_ratios(features: PackedFeatures) -> PackedFeatures:
    operands = {
        name: tuple(map(features.value, pair))
        for name, pair in recipe.ACTIVITY_RATIOS.items()
    }
    return features.extend(profiles.ratio_expressions(operands))


def _pack_block(
    block: DataFrame | PackedFeatures, fitted_state: object = None
) -> tuple[PackedFeatures, object]:
    return (
        block
        if isinstance(block, PackedFeatures)
        else PackedFeatures.of(block).only_finite()
    ), fitted_state


def _materialize_block(
    block: DataFrame | PackedFeatures,
    fitted_state: object = None,
    num_buckets: int | None = None,
) -> tuple[PackedFeatures, object]:
    """Pack and eagerly materialize a block to truncate its lineage before the blocks are joined."""
    packed, _ = _pack_block(block)
    return (
        PackedFeatures(
            _materialize_rows(packed.rows, "block", num_buckets), packed.features
        ),
        fitted_state,
    )


def _materialize_rows(df: DataFrame, name: str, num_buckets: int | None) -> DataFrame:
    return (
        materialize_buckets(df, name, USER, num_buckets)
        if num_buckets
        else materialize(df, name)
    )
