"""Per-user activity counts and address features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.aggregates import Aggregate
from riskloom.operators.logs import DAY, with_times
from riskloom.operators.measures import compute_user_features
from riskloom.operators.reshape import aggregate, melt, union_by_name
from riskloom.schema import ADDRESS_COLUMNS, USER

# The theta sketch retains the 2^13 smallest hashes. It is exact below that cardinality, with about 1% error above it.
_SKETCH_BITS = 13


def daily_counts(operations: DataFrame) -> DataFrame:
    """Count operations with a non-null type per user and day as ``day_ops``. Unparseable timestamps get a null day."""
    return aggregate(with_times(operations), [USER, DAY], {"day_ops": "count(op_type)"})


def daily_activity(
    operations: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute each user's total operations, daily maximum and mean per active day, using ``num_partitions`` if set."""
    daily_df = daily_counts(operations)
    return summarize_days(
        daily_df.repartition(num_partitions, USER) if num_partitions else daily_df
    )


def summarize_days(daily_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`daily_counts` into the :func:`daily_activity` features."""
    return aggregate(
        daily_df,
        [USER],
        {
            "op_count": "sum(day_ops)",
            "click_day_max": f"max(if({DAY} IS NOT NULL, day_ops, NULL))",
            "click_day_count": f"try_divide(sum(day_ops), count({DAY}))",
        },
    )


def operation_counts(operations: DataFrame) -> DataFrame:
    """Compute only the ``op_count`` feature of :func:`daily_activity`, without parsing timestamps."""
    return aggregate(operations, [USER], {"op_count": "count(op_type)"})


def set_sizes(
    operation_set_size: str, transaction_set_size: str, union_size: str
) -> dict[str, str]:
    """Build SQL expressions for five set overlap metrics from the sizes of two sets and their union."""
    intersection_size = (
        f"({operation_set_size} + {transaction_set_size} - {union_size})"
    )
    return {
        "intersection_size": intersection_size,
        "union_size": union_size,
        "op_only_size": f"{union_size} - {transaction_set_size}",
        "trans_only_size": f"{union_size} - {operation_set_size}",
        "symmetric_size": f"{union_size} - {intersection_size}",
    }


def set_overlap(
    operations: DataFrame,
    transactions: DataFrame,
    columns: Sequence[str] = ADDRESS_COLUMNS,
) -> DataFrame:
    """Compute the overlap of distinct non-null values between operations and transactions, per user and column.

    Sets are never collected. Each distinct value is one row with a flag per source, so a user with millions
    of addresses is distributed across the cluster.
    """
    combined_df = union_by_name(
        [
            operations.selectExpr(USER, *columns, "true AS is_operation"),
            transactions.selectExpr(USER, *columns, "false AS is_operation"),
        ]
    )
    unpivoted_df = melt(
        combined_df,
        [USER, "is_operation"],
        {c: c for c in columns},
        "column_name",
        "value",
    )
    membership_df = aggregate(
        unpivoted_df,
        [USER, "column_name", "value"],
        {"operated": "bool_or(is_operation)", "paid": "bool_or(NOT is_operation)"},
    )
    size_exprs = set_sizes(
        "count(if(operated, value, NULL))",
        "count(if(paid, value, NULL))",
        "count(value)",
    )
    return aggregate(membership_df, [USER, "column_name"], size_exprs)


def estimate_distinct(
    log_df: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Compute each user's exact row count (``log_rows``) and approximate distinct count per column.

    Theta sketches are used because their estimates are unaffected by row order and duplicates. Values
    are hashed first, since the sketch would otherwise ignore empty strings.
    """
    hashed_df = log_df.selectExpr(
        USER, *(f"if({c} IS NULL, NULL, xxhash64({c})) AS {c}" for c in columns)
    )
    estimates = [
        Aggregate(
            f"{column}_nuniq",
            f"theta_sketch_estimate(theta_sketch_agg({column}, {_SKETCH_BITS}))",
            [column],
        )
        for column in columns
    ]
    return compute_user_features(
        hashed_df, [Aggregate("log_rows", "count(1)", []), *estimates]
    )
