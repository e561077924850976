"""Compute any mix of per-user statistics in one aggregation.

Features are declared as measures. The log is shuffled once regardless of the number of measures. Medians and
distinct counts need all of a user's values, so for hot users they are computed from per-value counts instead,
which gives the same exact result.
"""

import uuid
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quoting import identifier
from riskloom.operators.aggregates import Aggregate, DistinctCount
from riskloom.operators.breakdown import (
    Breakdown,
    break_down_hot_users,
    mask_column,
    with_masks,
)
from riskloom.operators.packed import VALUES, PackedFeatures
from riskloom.operators.pivots import Pivot, pivot_users
from riskloom.operators.reshape import aggregate, join_blocks, melt, union_by_name
from riskloom.operators.skew import Job, apply_per_user
from riskloom.operators.wide import column_names
from riskloom.runtime.workspace import materialize
from riskloom.schema import USER

Measure = Aggregate | DistinctCount | Breakdown | Pivot
Kind = TypeVar("Kind", bound=Measure)


def compute_user_features(
    log_df: DataFrame, measures: Sequence[Measure], preprocess: Job = lambda df: df
) -> DataFrame:
    """Return one row per user in the log, with one column per feature.

    ``preprocess`` cleans the rows before aggregation. It runs after partitioning by user, so deduplicating
    there needs no extra shuffle.
    """
    agg_df, slots = _compute_measures(log_df, measures, preprocess)
    feature_exprs = [
        sql for slot, measure in slots.items() for sql in measure.columns(slot)
    ]
    return agg_df.selectExpr(USER, *feature_exprs).toDF(
        USER, *column_names(_feature_names(measures))
    )


def compute_packed_features(
    log_df: DataFrame,
    measures: Sequence[Measure],
    preprocess: Job,
    tasks: int | None = None,
) -> PackedFeatures:
    """Like :func:`compute_user_features`, but pack the features into one array. ``tasks`` sets the partition count."""
    agg_df, slots = _compute_measures(log_df, measures, preprocess, tasks)
    arrays_sql = ", ".join(measure.doubles(slot) for slot, measure in slots.items())
    return PackedFeatures(
        agg_df.selectExpr(USER, f"concat({arrays_sql}) AS {VALUES}"),
        _feature_names(measures),
    )


def aggregate_per_user(log_df: DataFrame, aggregates: Sequence[Aggregate]) -> DataFrame:
    """Run a plain group-by on the user. Suits a few aggregates, where partial aggregation handles hot users."""
    return aggregate(
        log_df, [USER], {measure.name: measure.sql for measure in aggregates}
    )


def select_aggregates(measures: Sequence[Measure], *names: str) -> list[Aggregate]:
    """Return the named aggregates in the order requested."""
    by_name = {
        measure.name: measure for measure in measures if isinstance(measure, Aggregate)
    }
    return [by_name[name] for name in names]


def _feature_names(measures: Sequence[Measure]) -> list[str]:
    return [feature for measure in measures for feature in measure.features]


def _compute_measures(
    log_df: DataFrame,
    measures: Sequence[Measure],
    preprocess: Job,
    tasks: int | None = None,
) -> tuple[DataFrame, dict[str, Measure]]:
    slots = {f"_m{position}": measure for position, measure in enumerate(measures)}
    breakdowns = _filter_by_type(slots, Breakdown)
    agg_df = apply_per_user(
        log_df,
        lambda df: _aggregate_regular_users(
            with_masks(preprocess(df), breakdowns), slots
        ),
        lambda df: _aggregate_hot_users(with_masks(preprocess(df), breakdowns), slots),
        tasks,
    )
    return agg_df, slots


def _filter_by_type(
    slots: dict[str, Measure], measure_type: type[Kind]
) -> dict[str, Kind]:
    return {
        slot: measure
        for slot, measure in slots.items()
        if isinstance(measure, measure_type)
    }


def _aggregate_regular_users(df: DataFrame, slots: dict[str, Measure]) -> DataFrame:
    """Aggregate regular users. Pivots group by value first, so they need a separate aggregation after the shuffle."""
    pivots = _filter_by_type(slots, Pivot)
    agg_exprs = {
        slot: m.aggregate_over(mask_column(slot))
        for slot, m in _filter_by_type(slots, Breakdown).items()
    }
    agg_exprs |= {
        slot: m.sql
        for slot, m in slots.items()
        if isinstance(m, Aggregate | DistinctCount)
    }
    if not pivots:
        return aggregate(df, [USER], agg_exprs)
    if not agg_exprs:
        return pivot_users(df, pivots)
    # Spark reuses an exchange only if both branches read the same columns. Observing all inputs prevents pruning.
    complete_rows = F.expr(
        f"count({', '.join(map(identifier, _all_input_columns(slots)))}) AS complete_rows"
    )
    observed_df = df.observe(f"riskloom_{uuid.uuid4().hex}", complete_rows)
    combined_df = union_by_name(
        [aggregate(observed_df, [USER], agg_exprs), pivot_users(observed_df, pivots)]
    )
    return aggregate(
        combined_df, [USER], {slot: f"any_value({slot}, true)" for slot in slots}
    )


def _aggregate_hot_users(df: DataFrame, slots: dict[str, Measure]) -> DataFrame:
    agg_exprs = {slot: m.sql for slot, m in _filter_by_type(slots, Aggregate).items()}
    distinct_columns = {
        slot: m.column for slot, m in _filter_by_type(slots, DistinctCount).items()
    }
    breakdowns = _filter_by_type(slots, Breakdown)
    pivots = _filter_by_type(slots, Pivot)
    has_medians = any(
        "med" in breakdown.statistics for breakdown in breakdowns.values()
    )
    if (
        sum(map(bool, (agg_exprs, distinct_columns, breakdowns, pivots, has_medians)))
        > 1
    ):
        df = materialize(df.select(USER, *_all_input_columns(slots)), "hot_rows")

    blocks = []
    if breakdowns:
        blocks.append(break_down_hot_users(df, breakdowns))
    if pivots:
        blocks.append(pivot_users(df, pivots))
    if distinct_columns:
        blocks.append(_count_distinct_values(df, distinct_columns))
    if agg_exprs or not blocks:
        blocks.append(aggregate(df, [USER], agg_exprs))
    return join_blocks(*blocks).selectExpr(USER, *slots)


def _all_input_columns(slots: dict[str, Measure]) -> list[str]:
    return list(
        dict.fromkeys(
            column
            for slot, measure in slots.items()
            for column in _input_columns(slot, measure)
        )
    )


def _input_columns(slot: str, measure: Measure) -> Sequence[str]:
    """Return the columns that a measure reads."""
    match measure:
        case Aggregate():
            return measure.inputs
        case DistinctCount():
            return [measure.column]
        case Breakdown():
            return [measure.column, mask_column(slot)]
        case Pivot():
            return [measure.source, *measure.categories]


def _count_distinct_values(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Count distinct values per user. Deduplicating first includes the value in the shuffle key, avoiding skew."""
    melted_df = melt(
        df,
        [USER],
        {slot: f"string({c})" for slot, c in columns.items()},
        "slot",
        "value",
    )
    count_exprs = {
        slot: f"count_if(slot = '{slot}' AND value IS NOT NULL)" for slot in columns
    }
    return aggregate(melted_df.distinct(), [USER], count_exprs)
