"""Mergeable partial aggregates (tallies) for computing all log features incrementally.

A tally is keyed by user, ``part`` and ``item``, where an item is an amount, a transaction column value, an operation
day or a token. The ``slices`` bitmask subdivides an item: amounts by the time slices they fall in, and days by whether
the operation type is non-null. Exact medians and distinct counts can be computed without the raw rows, and a
high-volume user becomes many small rows that Spark can distribute across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import recipe
from riskloom.functions.quoting import literal
from riskloom.operators import activity, logs, pivots, spending
from riskloom.operators.breakdown import median_of_runs
from riskloom.operators.logs import DAY, SECONDS
from riskloom.operators.packed import VALUES, PackedFeatures
from riskloom.operators.ranking import add_running_totals
from riskloom.operators.reshape import aggregate, melt, union_by_name
from riskloom.operators.tokens import count_tokens
from riskloom.schema import AMOUNT, OPERATION_COLUMNS, USER

KEYS = [USER, "part", "item", "slices"]

_MERGE_EXPRESSIONS = {
    "n": "sum(n)",
    "amount_cnt": "sum(amount_cnt)",
    "amount_sum": "sum(amount_sum)",
    "amount_min": "min(amount_min)",
    "amount_max": "max(amount_max)",
    f"{DAY}_min": f"min({DAY}_min)",
    f"{SECONDS}_max": f"max({SECONDS}_max)",
}
SCHEMA = (
    f"{USER} string, part string, item string, slices long, n long, amount_cnt long, amount_sum double,"
    f" amount_min double, amount_max double, {DAY}_min int, {SECONDS}_max long"
)

_OPERATION_DAY = "operation_day"
_SLICES = spending.all_slices()
_ALL_ROWS_SLICE = len(_SLICES)


def compute_tallies(operations: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate raw log rows into tallies, without deduplicating."""
    cleaned = logs.fill_and_time(transactions).withColumn(
        AMOUNT, F.col(AMOUNT).cast("double")
    )
    mask = " | ".join(
        f"if({cond}, {1 << bit}L, 0L)"
        for bit, cond in enumerate([*_SLICES.values(), "true"])
    )
    amounts = cleaned.selectExpr(
        USER, f"'{AMOUNT}'", f"string({AMOUNT})", mask, "1L"
    ).toDF(*KEYS, "n")
    melted = melt(
        cleaned,
        ["*"],
        {column: f"string({column})" for column in spending.COUNTED_COLUMNS},
        "part",
        "item",
    )
    values = melted.selectExpr(
        *KEYS[:3],
        "1L AS n",
        f"bigint({AMOUNT} IS NOT NULL) AS amount_cnt",
        *(f"{AMOUNT} AS amount_{statistic}" for statistic in ("sum", "min", "max")),
        f"{DAY} AS {DAY}_min",
        f"{SECONDS} AS {SECONDS}_max",
    )
    day_exprs = [
        USER,
        f"'{_OPERATION_DAY}'",
        f"string({DAY})",
        "bigint(op_type IS NOT NULL)",
        "1L",
    ]
    days = logs.with_times(operations).selectExpr(*day_exprs).toDF(*KEYS, "n")
    tokens = count_tokens(operations).toDF(*KEYS[:3], "n")
    return aggregate(
        union_by_name([amounts, values, days, tokens]), KEYS, _MERGE_EXPRESSIONS
    )


def update(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming tallies into existing ones, setting ``changed`` on inserted and updated rows."""
    combined = union_by_name([existing, incoming.withColumn("changed", F.lit(True))])
    return aggregate(
        combined, KEYS, _MERGE_EXPRESSIONS | {"changed": "count(changed) > 0"}
    )


def row_counts(tallies: DataFrame) -> DataFrame:
    """Return per-user operation and transaction counts as ``op_rows`` and ``trans_rows``."""
    parts = {"op_rows": _OPERATION_DAY, "trans_rows": AMOUNT}
    return aggregate(
        tallies,
        [USER],
        {name: f"sum(if(part = '{part}', n, 0))" for name, part in parts.items()},
    )


def daily_activity(tallies: DataFrame) -> DataFrame:
    """Compute the equivalent of :func:`riskloom.operators.activity.daily_activity` from tallies."""
    days = tallies.filter(f"part = '{_OPERATION_DAY}'").withColumnRenamed("item", DAY)
    return activity.summarize_days(
        aggregate(days, [USER, DAY], {"day_ops": "sum(slices * n)"})
    )


def token_counts(tallies: DataFrame) -> DataFrame:
    """Compute the equivalent of :func:`riskloom.operators.tokens.count_tokens` from tallies."""
    tokens = tallies.filter(F.col("part").isin(*OPERATION_COLUMNS))
    return tokens.selectExpr(
        USER, "part AS column_name", "item AS token", "n AS token_count"
    )


def value_features(tallies: DataFrame) -> DataFrame:
    """Compute distinct counts, null IP statistics, the watched type's first day and the latest transaction time."""
    null_count, null_ratio = spending.null_statistics("ip")
    null_count_sql = "sum(if(part = 'ip' AND item IS NULL, n, 0))"
    is_watched = f"part = 'type1' AND item = {literal(recipe.WATCHED_TYPE)}"
    features = {
        **{
            count.name: f"count(if(part = '{count.column}', item, NULL))"
            for count in spending.distinct_counts()
        },
        null_count.name: null_count_sql,
        null_ratio.name: f"{null_count_sql} / sum(if(part = 'ip', n, 0))",
        spending.first_day_of().name: f"min(if({is_watched}, {DAY}_min, NULL))",
        spending.last_time().name: f"max({SECONDS}_max)",
    }
    return aggregate(
        tallies.filter(F.col("part").isin(*spending.COUNTED_COLUMNS)), [USER], features
    )


def pivot_features(
    tallies: DataFrame, pivot_specs: Sequence[pivots.Pivot]
) -> PackedFeatures:
    """Compute the features of the given pivots from tallies."""
    values = tallies.filter(F.col("part").isin(*spending.COUNTED_COLUMNS))
    by_alias = {
        f"_pivot_{position}": pivot for position, pivot in enumerate(pivot_specs)
    }
    pivoted = pivots.pivot_aggregated_cells(
        values.withColumnsRenamed({"part": "column_name", "item": "category"}), by_alias
    )
    cells_sql = ", ".join(pivot.doubles(alias) for alias, pivot in by_alias.items())
    features = [feature for pivot in pivot_specs for feature in pivot.features]
    return PackedFeatures(
        pivoted.selectExpr(USER, f"concat({cells_sql}) AS {VALUES}"), features
    )


def amount_features(tallies: DataFrame) -> PackedFeatures:
    """Compute each user's overall and per-slice amount statistics from amount frequencies."""
    slice_ids = (
        f"filter(sequence(0, {_ALL_ROWS_SLICE}), bit -> bit_get(slices, bit) = 1)"
    )
    exploded = tallies.filter(f"part = '{AMOUNT}'").selectExpr(
        USER,
        f"explode({slice_ids}) AS slice",
        "double(item) AS value",
        "if(item IS NULL, 0, n) AS n",
    )
    group_keys = [USER, "slice"]
    counts = aggregate(
        exploded, [*group_keys, "value"], {"n": "sum(n)", "paid": "sum(n * value)"}
    )
    running_totals = add_running_totals(counts, group_keys, ["value"], ["n", "paid"])
    m2, m3 = (
        f"sum(n * pow(value - try_divide(paid_total, n_total), {power}))"
        for power in (2, 3)
    )
    statistics = spending.statistics_from_moments(
        "sum(n)", "sum(paid)", "min(value)", "max(value)", m2, m3
    )
    slice_stats = aggregate(
        running_totals, group_keys, statistics | {"med": median_of_runs("value", "n")}
    )

    by_slice = aggregate(
        slice_stats,
        [USER],
        {"by_slice": "map_from_entries(collect_list(struct(slice, struct(*))))"},
    )
    overall_exprs = {
        f"user_amount_{name}": f"by_slice[{_ALL_ROWS_SLICE}].{name}"
        for name in statistics
    }
    overall_exprs["user_amount_median"] = f"by_slice[{_ALL_ROWS_SLICE}].med"
    (breakdown,) = spending.slice_statistics(_SLICES)
    slices_sql = breakdown.doubles(
        f"transform({breakdown.slices}, bit -> by_slice[bit])"
    )
    values_sql = (
        f"concat(array({', '.join(overall_exprs.values())}), {slices_sql}) AS {VALUES}"
    )
    return PackedFeatures(
        by_slice.selectExpr(USER, values_sql), [*overall_exprs, *breakdown.features]
    )
