"""Per-user transaction features, declared as measures over the cleaned transaction log."""

from collections.abc import Iterable, Mapping, Sequence

from riskloom import recipe
from riskloom.functions.quoting import literal
from riskloom.operators.aggregates import Aggregate, DistinctCount
from riskloom.operators.breakdown import Breakdown, break_down
from riskloom.operators.logs import DAY, DAYS_PER_WEEK, HOUR, SECONDS, WEEKDAY
from riskloom.operators.measures import Measure
from riskloom.schema import ADDRESS_COLUMNS, AMOUNT, CATEGORY_COLUMNS

COUNTED_COLUMNS = (DAY, *CATEGORY_COLUMNS, *ADDRESS_COLUMNS)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_MEDIAN_ACCURACY = 1000


def amount_statistics() -> list[Measure]:
    """Return nine summary statistics over all of a user's transaction amounts.

    Skew is the adjusted sample skewness: null for fewer than three amounts, and 0 if they are all equal.
    """
    n = f"count({AMOUNT})"
    skew = (
        f"CASE WHEN {n} < 3 THEN NULL WHEN min({AMOUNT}) = max({AMOUNT}) THEN 0"
        f" ELSE skewness({AMOUNT}) * sqrt({n} * ({n} - 1D)) / ({n} - 2) END"
    )
    return [
        Aggregate("user_amount_min", f"min({AMOUNT})", [AMOUNT]),
        Aggregate("user_amount_max", f"max({AMOUNT})", [AMOUNT]),
        Aggregate("user_amount_mean", f"try_divide(sum({AMOUNT}), {n})", [AMOUNT]),
        Aggregate("user_amount_std", f"sqrt(var_samp({AMOUNT}))", [AMOUNT]),
        *break_down(AMOUNT, {"all": "true"}, ["med"], lambda *_: "user_amount_median"),
        Aggregate("user_amount_skew", skew, [AMOUNT]),
        Aggregate("user_amount_var", f"var_samp({AMOUNT})", [AMOUNT]),
        Aggregate("user_amount_sum", f"coalesce(sum({AMOUNT}), 0)", [AMOUNT]),
        Aggregate("user_amount_cnt", n, [AMOUNT]),
    ]


def statistics_from_moments(
    n: str, total: str, minimum: str, maximum: str, m2: str, m3: str
) -> dict[str, str]:
    """Build SQL for all amount statistics but the median from summed squared (m2) and cubed (m3) mean deviations."""
    variance = f"CASE WHEN {n} < 2 THEN NULL WHEN {minimum} = {maximum} THEN 0 ELSE {m2} / ({n} - 1) END"
    skew = f"try_divide({m3}, pow({m2}, 1.5)) * {n} * sqrt({n} - 1) / ({n} - 2)"
    return {
        "min": minimum,
        "max": maximum,
        "mean": f"try_divide(double({total}), {n})",
        "std": f"sqrt({variance})",
        "skew": f"CASE WHEN {n} < 3 THEN NULL WHEN {minimum} = {maximum} THEN 0 ELSE {skew} END",
        "var": variance,
        "sum": f"coalesce({total}, 0)",
        "cnt": n,
    }


def day_slices(cutoffs: Iterable[int] = recipe.DAY_CUTOFFS) -> dict[str, str]:
    """Return predicates for transactions after each cutoff day; "15d" means after day 15, not the last 15 days."""
    return {f"{day}d": f"{DAY} > {day}" for day in cutoffs}


def hour_slices(cutoffs: Iterable[int] = recipe.HOUR_CUTOFFS) -> dict[str, str]:
    """Return overlapping predicates for transactions whose hour of day exceeds each cutoff."""
    return {f"{hour}h": f"{HOUR} > {hour}" for hour in cutoffs}


def weekday_slices() -> dict[str, str]:
    """Return one predicate per day of a seven-day cycle starting at the log epoch."""
    return {f"{day}w": f"{WEEKDAY} = {day}" for day in range(DAYS_PER_WEEK)}


def all_slices() -> dict[str, str]:
    """Return the predicates for all sixteen time slices in the recipe."""
    return day_slices() | hour_slices() | weekday_slices()


def slice_statistics(
    slices: Mapping[str, str],
    statistics: Sequence[str] = ("mean", "std", "max", "min", "sum", "med", "cnt"),
) -> list[Breakdown]:
    """Return per-slice amount statistics; ``slices`` maps feature name suffixes to SQL predicates.

    All statistics are null for a user with no transactions in a slice. If the user has transactions there but all
    amounts are null, the count and sum are 0, so a model can distinguish the two cases.
    """
    return break_down(
        AMOUNT,
        slices,
        statistics,
        lambda suffix, statistic: f"user_amount_{statistic}_{suffix}",
    )


def approx_medians(slices: Mapping[str, str]) -> list[Aggregate]:
    """Estimate the overall and per-slice median amounts using bounded-size quantile sketches."""
    conditions = {"user_amount_median": "true"} | {
        f"user_amount_med_{s}": c for s, c in slices.items()
    }
    template = (
        f"percentile_approx(if({{}}, double({AMOUNT}), NULL), 0.5, {_MEDIAN_ACCURACY})"
    )
    return [
        Aggregate(name, template.format(cond), [AMOUNT, DAY, HOUR, WEEKDAY])
        for name, cond in conditions.items()
    ]


def value_counts(
    columns: Iterable[str] = (AMOUNT, *CATEGORY_COLUMNS, *ADDRESS_COLUMNS)
) -> list[Aggregate]:
    """Return a non-null count measure for each column."""
    return [
        Aggregate(f"user_{column}_count", f"count({column})", [column])
        for column in columns
    ]


def distinct_counts(columns: Iterable[str] = COUNTED_COLUMNS) -> list[DistinctCount]:
    """Return a distinct count measure for each column."""
    return [DistinctCount(f"user_trans_{column}_nuniq", column) for column in columns]


def null_statistics(column: str = "ip") -> list[Aggregate]:
    """Return the null count and null ratio measures for ``column``."""
    null_count = f"count_if({column} IS NULL)"
    return [
        Aggregate(f"user_trans_{column}_null_cnt", null_count, [column]),
        Aggregate(
            f"user_trans_{column}_null_ratio", f"{null_count} / count(1)", [column]
        ),
    ]


def first_day_of(column: str = "type1", value: str = recipe.WATCHED_TYPE) -> Aggregate:
    """Return a measure for the earliest day on which ``column`` equals ``value``; null if no row matches."""
    first_day = f"min(if({column} = {literal(value)}, {DAY}, NULL))"
    return Aggregate(f"user_{column}_{value}_min_day", first_day, [column, DAY])


def last_time() -> Aggregate:
    """Return a measure for the latest transaction time, in elapsed seconds."""
    return Aggregate("user_max_time", f"max({SECONDS})", [SECONDS])
