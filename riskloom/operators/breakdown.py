"""Compute statistics of one column over many slices of a user's rows, such as "after day 15".

One conditional aggregate per slice and statistic would put hundreds of functions into a single aggregation,
which is too wide for whole-stage code generation. Instead, each row gets a bitmask of the slices it belongs
to, and one short expression loops over the slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.ranking import add_running_totals
from riskloom.operators.reshape import aggregate, union_by_name, with_expressions
from riskloom.schema import USER

_SLICES_PER_MASK = 63

# SQL for each statistic in terms of ``x``, the array of a slice's non-null values, and ``total``, their sum.
_ARRAY_STAT_EXPRS = {
    "cnt": "bigint(size(x))",
    "sum": "total",
    "min": "array_min(x)",
    "max": "array_max(x)",
    "mean": "try_divide(total, size(x))",
    "std": "if(size(x) > 1, sqrt(reduce(x, 0D, (s, v) -> s + pow(v - total / size(x), 2)) / (size(x) - 1)), NULL)",
    "med": "(double(get(x, int((size(x) - 1) div 2))) + get(x, int(size(x) div 2))) / 2",
}

# The same statistics as row aggregates over ``value``. The exact median is omitted as it needs unbounded state.
_ROW_STAT_EXPRS = {
    "cnt": "count(value)",
    "sum": "coalesce(sum(value), 0)",
    "min": "min(value)",
    "max": "max(value)",
    "mean": "try_divide(sum(value), count(value))",
    "std": "stddev_samp(value)",
}


@dataclass(frozen=True)
class Breakdown:
    """Feature definitions for per-slice statistics of ``column``; build them with :func:`break_down`.

    Evaluates to an array with one struct of statistics per slice, null where the user has no rows in the slice.
    """

    column: str
    conditions: Sequence[str]
    statistics: Sequence[str]
    features: Sequence[str]

    @property
    def mask(self) -> str:
        """SQL for a row's slice membership bitmask, with one bit per slice."""
        return " | ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(self.conditions)
        )

    @property
    def slices(self) -> str:
        """SQL for the array of slice bit positions."""
        return f"sequence(0, {len(self.conditions) - 1})"

    def aggregate_over(self, mask_col: str) -> str:
        """Build the aggregate SQL for users whose rows fit in one task. ``mask_col`` holds :attr:`mask`."""
        entries = f"collect_list(if({self.column} IS NULL, NULL, struct({self.column} AS v, {mask_col} AS m)))"
        values = f"filter({entries}, entry -> bit_get(entry.m, slice) = 1Y).v"
        if "med" in self.statistics:
            values = f"sort_array({values})"
        sliced = f"transform({self.slices}, slice -> if(bit_get(bit_or({mask_col}), slice) = 1Y, {values}, NULL))"
        stat_exprs = ", ".join(
            f"{_ARRAY_STAT_EXPRS[statistic]} AS {statistic}"
            for statistic in self.statistics
        )
        if not any(
            "total" in _ARRAY_STAT_EXPRS[statistic] for statistic in self.statistics
        ):
            return (
                f"transform({sliced}, x -> if(x IS NULL, NULL, struct({stat_exprs})))"
            )
        typed_zero = "coalesce(get(x, 0) * 0L, 0L)"
        return f"transform({sliced}, x -> reduce(x, {typed_zero}, (s, v) -> s + v, total -> struct({stat_exprs})))"

    def columns(self, result_col: str) -> list[str]:
        """Return SQL that extracts each feature from the aggregated array in ``result_col``."""
        return [
            expr
            for bit in range(len(self.conditions))
            for expr in self._cells(f"{result_col}[{bit}]")
        ]

    def doubles(self, result_col: str) -> str:
        """Return SQL that flattens all features into one array of doubles."""
        cast_exprs = ", ".join(f"double({expr})" for expr in self._cells("slice"))
        return f"flatten(transform({result_col}, slice -> array({cast_exprs})))"

    def _cells(self, stats_struct: str) -> list[str]:
        return [f"{stats_struct}.{statistic}" for statistic in self.statistics]


def break_down(
    column: str,
    slices: Mapping[str, str],
    statistics: Sequence[str],
    make_feature_name: Callable[[str, str], str],
) -> list[Breakdown]:
    """Define a feature for each slice and statistic.

    All statistics of an empty slice are null; a slice whose values are all null has a count and a sum of 0.

    Args:
        column: the numeric column to aggregate; nulls are ignored.
        slices: SQL conditions keyed by slice name. Slices may overlap.
        statistics: any of cnt, sum, min, max, mean, std (sample standard deviation) and med (exact median).
        make_feature_name: returns the feature name for a slice name and a statistic.
    """
    names = list(slices)
    batches = [
        names[start : start + _SLICES_PER_MASK]
        for start in range(0, len(names), _SLICES_PER_MASK)
    ]
    return [
        Breakdown(
            column,
            [slices[name] for name in batch],
            statistics,
            [
                make_feature_name(name, statistic)
                for name in batch
                for statistic in statistics
            ],
        )
        for batch in batches
    ]


def mask_column(key: str) -> str:
    """Return the name of the mask column that :func:`with_masks` adds for a breakdown."""
    return f"{key}_mask"


def with_masks(df: DataFrame, breakdowns: Mapping[str, Breakdown]) -> DataFrame:
    """Add each breakdown's mask in a separate projection, since codegen does not apply inside ``collect_list``."""
    return with_expressions(
        df, {mask_column(key): breakdown.mask for key, breakdown in breakdowns.items()}
    )


def break_down_hot_users(
    df: DataFrame, breakdowns: Mapping[str, Breakdown]
) -> DataFrame:
    """Compute each breakdown per user from rows with mask columns, without collecting a user's rows in one task."""
    slice_keys = [USER, "breakdown", "slice"]
    slice_stats = aggregate(
        union_by_name(
            _explode_slices(df, key, spec) for key, spec in breakdowns.items()
        ),
        slice_keys,
        _ROW_STAT_EXPRS,
    )
    median_slices: dict[str, list[tuple[str, int]]] = {}
    for key, breakdown in breakdowns.items():
        if "med" in breakdown.statistics:
            median_slices.setdefault(breakdown.column, []).extend(
                (key, bit) for bit in range(len(breakdown.conditions))
            )
    if median_slices:
        medians = union_by_name(
            _compute_slice_medians(df, column, slices)
            for column, slices in median_slices.items()
        )
        slice_stats = slice_stats.join(medians, slice_keys, "left")

    def build_agg_expr(key: str, breakdown: Breakdown) -> str:
        stat_columns = ", ".join(breakdown.statistics)
        entry = f"if(breakdown = '{key}' AND slice >= 0, struct(slice, struct({stat_columns})), NULL)"
        return f"transform({breakdown.slices}, bit -> map_from_entries(collect_list({entry}))[bit])"

    return aggregate(
        slice_stats,
        [USER],
        {key: build_agg_expr(key, breakdown) for key, breakdown in breakdowns.items()},
    )


def median_of_runs(value_col: str, count_col: str) -> str:
    """Build a SQL aggregate for the median, given distinct values with running totals of ``count_col``."""
    contains_median = f"{count_col} > 0 AND {count_col}_before <= {count_col}_total div 2 AND {count_col}_before + {count_col} > ({count_col}_total - 1) div 2"
    return f"avg(if({contains_median}, double({value_col}), NULL))"


def _explode_slices(df: DataFrame, key: str, breakdown: Breakdown) -> DataFrame:
    """Explode to one row per matching slice. Unmatched rows get a null slice so their user is not dropped."""
    masked = df.selectExpr(
        USER, f"{breakdown.column} AS value", f"{mask_column(key)} AS mask"
    )
    matching_slices = f"filter({breakdown.slices}, bit -> bit_get(mask, bit) = 1)"
    return masked.selectExpr(
        USER,
        "value",
        f"'{key}' AS breakdown",
        f"explode_outer({matching_slices}) AS slice",
    )


def _compute_slice_medians(
    df: DataFrame, column: str, slices: Sequence[tuple[str, int]]
) -> DataFrame:
    """Compute the median of each (breakdown key, bit) slice, using a single sort of the distinct values."""
    count_exprs = {
        f"{key}_{bit}": f"count_if(bit_get({mask_column(key)}, {bit}) = 1)"
        for key, bit in slices
    }
    value_counts = aggregate(
        df.filter(f"{column} IS NOT NULL"), [USER, column], count_exprs
    )
    running_totals = add_running_totals(
        value_counts, [USER], [column], list(count_exprs)
    )
    medians = aggregate(
        running_totals,
        [USER],
        {name: median_of_runs(column, name) for name in count_exprs},
    )
    stack_args = ", ".join(f"'{key}', {bit}, {key}_{bit}" for key, bit in slices)
    return medians.selectExpr(
        USER, f"stack({len(slices)}, {stack_args}) AS (breakdown, slice, med)"
    )
