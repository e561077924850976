"""Compute point-in-time user features as of the end of each active day, with no lookahead.

The logs are first aggregated to one row per user and day. Windows then run over those daily rows, so they stay
small regardless of how many events a user has.
"""

from pyspark.sql import DataFrame

from riskloom.operators import logs, spending
from riskloom.operators.activity import daily_counts
from riskloom.operators.breakdown import median_of_runs
from riskloom.operators.logs import DAY, SECONDS
from riskloom.operators.lookup import join_many_to_one
from riskloom.operators.ranking import add_running_totals
from riskloom.operators.reshape import (
    aggregate,
    melt,
    alias_expressions,
    with_expressions,
)
from riskloom.operators.skew import apply_per_user
from riskloom.runtime.measured import SizedTable
from riskloom.runtime.workspace import materialize
from riskloom.schema import AMOUNT, USER

_USER_DAY = [USER, DAY]
_CUMULATIVE_WINDOW = f"OVER (PARTITION BY {USER} ORDER BY {DAY})"


def feature_history(operations: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per user and active day in either log, with cumulative features through the end of that day.

    ``transactions`` is the union of the transaction logs. Rows with an unparseable time are excluded. A log's
    features, including counts, are null until the user's first row in that log. Medians and distinct counts are exact.
    """
    valid_transactions = logs.clean_transactions(transactions).filter(
        f"{DAY} IS NOT NULL"
    )
    payments = materialize(
        valid_transactions.select(USER, AMOUNT, SECONDS, *spending.COUNTED_COLUMNS),
        "timed_transactions",
    )
    medians = apply_per_user(
        payments.select(*_USER_DAY, AMOUNT).dropna(),
        _running_medians,
        _running_medians_of_hot_users,
    )
    daily_stats = (
        _daily_spending(payments)
        .join(_count_first_seen_values(payments), _USER_DAY)
        .join(medians, _USER_DAY, "left")
        .join(daily_counts(operations).filter(f"{DAY} IS NOT NULL"), _USER_DAY, "full")
    )
    amount_stats = spending.statistics_from_moments(
        "n", "total", "least", "greatest", "squares", "cubes"
    )
    amount_stats["median"] = "median"
    stat_order = ("min", "max", "mean", "std", "median", "skew", "var", "sum", "cnt")
    features = {
        **{
            f"user_amount_{statistic}": amount_stats[statistic]
            for statistic in stat_order
        },
        **{count.name: f"new_{count.column}" for count in spending.distinct_counts()},
        "user_trans_ip_null_cnt": "without_ip",
        "user_trans_ip_null_ratio": "without_ip / payments",
        "user_max_time": "last_time",
    }
    return _compute_cumulative_stats(daily_stats).selectExpr(
        *_USER_DAY,
        *alias_expressions(
            {name: f"if(payments > 0, {sql}, NULL)" for name, sql in features.items()}
        ),
        "day_ops AS op_count",
        "busiest_day AS click_day_max",
        "try_divide(day_ops, active_days) AS click_day_count",
    )


def _daily_spending(payments: DataFrame) -> DataFrame:
    """Aggregate counts, min/max and sums of squared and cubed deviations from the daily mean per user and day."""
    n = f"count({AMOUNT})"
    variance = f"var_pop({AMOUNT})"
    agg_exprs = {
        "payments": "count(1)",
        "without_ip": "count_if(ip IS NULL)",
        "last_time": f"max({SECONDS})",
        "n": n,
        "total": f"sum(CAST({AMOUNT} AS DECIMAL(38, 0)))",
        "least": f"min({AMOUNT})",
        "greatest": f"max({AMOUNT})",
        "mean": f"avg({AMOUNT})",
        "squares": f"{n} * {variance}",
        "cubes": f"if({variance} > 0, {n} * skewness({AMOUNT}) * pow({variance}, 1.5), 0)",
    }
    return aggregate(payments, _USER_DAY, agg_exprs)


def _count_first_seen_values(payments: DataFrame) -> DataFrame:
    """Count each user's first-seen values per day and column."""
    values = melt(
        payments,
        _USER_DAY,
        {c: f"string({c})" for c in spending.COUNTED_COLUMNS},
        "column_name",
        "value",
    )
    first_seen = aggregate(
        values.filter("value IS NOT NULL"),
        [USER, "column_name", "value"],
        {DAY: f"min({DAY})"},
    )
    count_exprs = {
        f"new_{column}": f"count_if(column_name = '{column}')"
        for column in spending.COUNTED_COLUMNS
    }
    return aggregate(first_seen, _USER_DAY, count_exprs)


def _compute_cumulative_stats(daily_stats: DataFrame) -> DataFrame:
    """Convert daily statistics to cumulative statistics.

    Moments are accumulated around the first day's mean to avoid catastrophic cancellation with large, similar amounts.
    """
    sum_columns = [
        "payments",
        "without_ip",
        "n",
        "total",
        "day_ops",
        *(f"new_{c}" for c in spending.COUNTED_COLUMNS),
    ]
    agg_exprs = {
        **{name: f"sum({name})" for name in sum_columns},
        "least": "min(least)",
        "greatest": "max(greatest)",
        "last_time": "max(last_time)",
        "median": "last(median, true)",
        "busiest_day": "max(day_ops)",
        "active_days": "count(day_ops)",
        "gaps": "sum(n * gap)",
        "squares": "sum(squares + n * gap * gap)",
        "cubes": "sum(cubes + 3 * squares * gap + n * pow(gap, 3))",
    }
    shifted = with_expressions(
        daily_stats, {"gap": f"mean - first(mean, true) {_CUMULATIVE_WINDOW}"}
    )
    totals = with_expressions(
        shifted,
        {name: f"{sql} {_CUMULATIVE_WINDOW}" for name, sql in agg_exprs.items()},
    )
    mean_shift = "try_divide(gaps, n)"
    central_moments = {
        "squares": f"squares - gaps * {mean_shift}",
        "cubes": f"cubes - 3 * squares * {mean_shift} + 2 * gaps * pow({mean_shift}, 2)",
    }
    return with_expressions(totals, central_moments)


def _running_medians(amounts: DataFrame) -> DataFrame:
    daily_amounts = aggregate(amounts, _USER_DAY, {"paid": f"collect_list({AMOUNT})"})
    cumulative = daily_amounts.selectExpr(
        *_USER_DAY, f"sort_array(flatten(collect_list(paid) {_CUMULATIVE_WINDOW})) AS x"
    )
    return cumulative.selectExpr(
        *_USER_DAY, "(double(x[(size(x) - 1) div 2]) + x[size(x) div 2]) / 2 AS median"
    )


def _running_medians_of_hot_users(amounts: DataFrame) -> DataFrame:
    """Compute running medians from the cumulative count of each distinct amount per user and day."""
    payment_days = SizedTable.materialize(
        aggregate(amounts, [USER], {"days": f"collect_set({DAY})"}), "paying_days"
    )
    daily_amounts = join_many_to_one(
        aggregate(amounts, [*_USER_DAY, AMOUNT], {"n": "count(1)"}),
        payment_days,
        [USER],
        AMOUNT,
    )
    exploded = daily_amounts.selectExpr(
        USER, AMOUNT, "n", f"explode(filter(days, later -> later >= {DAY})) AS later"
    )
    counts = aggregate(
        exploded.withColumnRenamed("later", DAY), [*_USER_DAY, AMOUNT], {"n": "sum(n)"}
    )
    running_totals = add_running_totals(counts, _USER_DAY, [AMOUNT], ["n"])
    return aggregate(running_totals, _USER_DAY, {"median": median_of_runs(AMOUNT, "n")})
