"""Compute ROC AUC per group as the fraction of correctly ranked (positive, negative) pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from riskloom.functions.quoting import identifier, literal
from riskloom.operators.folds import FOLD
from riskloom.operators.ranking import (
    add_running_totals,
    add_running_totals_small_groups,
)
from riskloom.operators.reshape import aggregate, melt
from riskloom.schema import LABEL

_IS_SCORED = "score IS NOT NULL AND NOT isnan(score)"

# Approximate AUC summarizes each class's scores with this many quantiles, each with a relative rank error of at most
# 1 / _QUANTILE_ACCURACY. The estimate is then within 1/1000 + 2/5000 of the exact AUC.
_QUANTILES = 1000
_QUANTILE_ACCURACY = 5000


def roc_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str] = ("score",),
) -> DataFrame:
    """Compute exact ``positives``, ``negatives`` and ``auc`` per group from rows with a label and a ``score``.

    Tied pairs count as 0.5, null and NaN scores are excluded, and single-class groups have a null AUC. Rows are
    pre-aggregated by score, so pairs are never materialized and a very frequent score reduces to one row.
    """
    counts_df = aggregate(
        scored_df.filter(_IS_SCORED),
        [*group_cols, *order_cols],
        {"positives": f"count_if({LABEL} = 1)", "negatives": f"count_if({LABEL} = 0)"},
    )
    return _compute_auc_from_counts(
        add_running_totals(counts_df, group_cols, order_cols, ["negatives"]), group_cols
    )


def cutoff_table(scored_df: DataFrame) -> DataFrame:
    """Compute flagged counts, precision, recall and false positive rate at each distinct ``prob`` threshold.

    Thresholds are inclusive and ranked highest first. Unlabelled users are counted separately. Rows are
    pre-aggregated by score and the running totals are range-partitioned, so this scales to one threshold per user.
    Rates with a zero denominator are null.
    """
    count_exprs = {
        "cutoffs": "1L",
        "positives": f"count_if({LABEL} = 1)",
        "negatives": f"count_if({LABEL} = 0)",
        "test": f"count_if({LABEL} IS NULL)",
    }
    counts_df = aggregate(
        scored_df.selectExpr("0 AS everyone", "-prob AS place", LABEL),
        ["everyone", "place"],
        count_exprs,
    )
    return add_running_totals(
        counts_df, ["everyone"], ["place"], list(count_exprs)
    ).selectExpr(
        "cutoffs_before + 1 AS cutoff_rank",
        "0 - place AS cutoff",
        *(
            f"{column}_before + {column} AS flagged_{column}"
            for column in ("positives", "negatives", "test")
        ),
        "try_divide(flagged_positives, flagged_positives + flagged_negatives) AS precision",
        "try_divide(flagged_positives, positives_total) AS recall",
        "try_divide(flagged_negatives, negatives_total) AS false_positive_rate",
    )


def fold_auc(df: DataFrame, score_cols: Sequence[str], num_folds: int) -> DataFrame:
    """Compute each column's AUC as a risk score, with one row per ``score_name`` and fold, including empty folds."""
    # Doubles cannot distinguish consecutive integers above 2^53, so use the original integer as a tiebreaker.
    tiebreakers = {
        f.name: identifier(f.name)
        for f in df.schema
        if isinstance(f.dataType, LongType)
    }
    stack_args = ", ".join(
        f"{literal(c)}, double({identifier(c)}), {tiebreakers.get(c, '0L')}"
        for c in score_cols
    )
    scored_df = df.selectExpr(
        LABEL,
        FOLD,
        f"stack({len(score_cols)}, {stack_args}) AS (score_name, score, exact)",
    )
    auc_df = roc_auc(scored_df, ["score_name", FOLD], ["score", "exact"])
    folds_df = df.sparkSession.range(1, num_folds + 1, numPartitions=1).selectExpr(
        f"int(id) AS {FOLD}"
    )
    return _add_missing_groups(
        auc_df, folds_df.selectExpr(_explode_score_names(score_cols), FOLD)
    )


def summarize_folds(auc_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, mean and population standard deviation of the non-null fold AUCs per group."""
    return aggregate(
        auc_df,
        group_cols,
        {
            "folds": "int(count(auc))",
            "mean_auc": "avg(auc)",
            "std_auc": "stddev_pop(auc)",
        },
    )


def estimate_auc(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Estimate each column's AUC in a single pass, without sorting or shuffling the input rows.

    Each class's scores are summarized by evenly spaced quantiles. Quantiles adapt to the distribution, so
    outliers do not affect the error. Class counts are exact.
    """
    score_exprs = {name: f"double({identifier(name)})" for name in score_cols}
    scored_df = melt(df, [LABEL], score_exprs, "score_name", "score").filter(_IS_SCORED)
    quantile_levels = ", ".join(f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES))
    quantiles_df = aggregate(
        scored_df,
        ["score_name", LABEL],
        {
            "users": "count(1)",
            "quantiles": f"percentile_approx(score, array({quantile_levels}), {_QUANTILE_ACCURACY})",
        },
    )
    counts_df = aggregate(
        quantiles_df.selectExpr(
            "score_name", LABEL, "users", "explode(quantiles) AS score"
        ),
        ["score_name", "score"],
        {
            "positives": f"sum(if({LABEL} = 1, users, 0))",
            "negatives": f"sum(if({LABEL} = 0, users, 0))",
        },
    )
    cumulative_df = add_running_totals_small_groups(
        counts_df, ["score_name"], ["score"], ["negatives"]
    )
    auc_df = _compute_auc_from_counts(cumulative_df, ["score_name"]).selectExpr(
        "score_name",
        f"positives div {_QUANTILES} AS positives",
        f"negatives div {_QUANTILES} AS negatives",
        "auc",
    )
    return _add_missing_groups(
        auc_df,
        df.sparkSession.range(1, numPartitions=1).selectExpr(
            _explode_score_names(score_cols)
        ),
    )


def _compute_auc_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    concordant_pairs = "sum(positives * (negatives_before + negatives / 2))"
    return aggregate(
        counts_df,
        group_cols,
        {
            "positives": "sum(positives)",
            "negatives": "sum(negatives)",
            "auc": f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        },
    )


def _explode_score_names(score_cols: Sequence[str]) -> str:
    return f"explode(array({', '.join(map(literal, score_cols))})) AS score_name"


def _add_missing_groups(auc_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add a row with zero counts and a null AUC for each group that has no scored users."""
    return groups_df.join(auc_df, groups_df.columns, "left").fillna(
        0, ["positives", "negatives"]
    )
