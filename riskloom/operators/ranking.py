"""Row numbers and running totals for groups that are too large for a single window partition.

Rows are range-partitioned by the group and sort keys, so a large group spans many consecutive partitions. Each
partition is processed independently, then joined to a table with one offset per partition and group. The
partitions are materialized first, so their bounds stay stable across downstream reads and task retries.

All ordering is ascending, with nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quoting import identifier
from riskloom.operators.reshape import aggregate, with_expressions
from riskloom.runtime import limits, workspace
from riskloom.runtime.measured import SizedTable

_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def fits_in_one_task(table: SizedTable) -> bool:
    """Return whether the table's total row count is within the per-group row limit."""
    return table.row_count <= limits.GROUP_ROWS.of(table.rows.sparkSession)


def add_row_numbers_small_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``, for groups known to fit in one task."""
    return with_expressions(
        df, {name: f"bigint(row_number() OVER ({_window(group_by, order_by)}))"}
    )


def add_row_numbers_large_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``, for groups of any size.

    Tied rows get consecutive numbers. The source partition ID is the final sort key, so even a large number of
    identical rows is distributed across several range partitions.
    """
    sort_keys = _ascending([*group_by, *order_by, "_origin"])
    partitioned_df = workspace.materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "ranges",
    )
    range_stats_df = aggregate(
        partitioned_df,
        [*group_by, "_range"],
        {"_rows": "count(1)", "_first": "min(_serial)"},
    )
    preceding_count_sql = _sum_over(
        "_rows", _window(group_by, ["_range"]), _PRECEDING_ROWS
    )
    offsets_df = range_stats_df.selectExpr(
        *group_by, "_range", f"{preceding_count_sql} + 1 - _first AS _shift"
    )
    numbered_df = with_expressions(
        _join_range_stats(partitioned_df, offsets_df, group_by),
        {name: "_serial + _shift"},
    )
    return numbered_df.select(*map(identifier, [*df.columns, name]))


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """For each weight column W, add ``W_before`` (sum over the group's preceding rows) and ``W_total`` (group sum).

    ``df`` must be unique on the ``group_by`` and ``order_by`` columns, as it is after grouping by them.
    """
    table = SizedTable.materialize(df, "weights")
    if fits_in_one_task(table):
        return add_running_totals_small_groups(
            table.rows.coalesce(1), group_by, order_by, weights
        )

    by_range_df = table.rows.repartitionByRange(*_ascending([*group_by, *order_by]))
    partitioned_df = workspace.materialize(
        by_range_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    range_stats_df = aggregate(
        partitioned_df,
        [*group_by, "_range"],
        {weight: f"sum({weight})" for weight in weights},
    )
    offsets_df = add_running_totals_small_groups(
        range_stats_df, group_by, ["_range"], weights
    ).drop(*weights)
    range_window = _window([*group_by, "_range"], order_by)
    running_sums = {
        f"{w}_before": f"{w}_before + {_sum_over(w, range_window, _PRECEDING_ROWS)}"
        for w in weights
    }
    return with_expressions(
        _join_range_stats(partitioned_df, offsets_df, group_by), running_sums
    ).drop("_range")


def add_running_totals_small_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Like :func:`add_running_totals`, for groups known to fit in one task."""
    window = _window(group_by, order_by)
    running_sums = {
        f"{weight}_before": _sum_over(weight, window, _PRECEDING_ROWS)
        for weight in weights
    }
    totals = {
        f"{weight}_total": _sum_over(weight, window, _ALL_ROWS) for weight in weights
    }
    return with_expressions(df, running_sums | totals)


def _join_range_stats(
    partitioned_df: DataFrame, range_stats_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join each row to the statistics for its range partition and group."""
    lookup_df = SizedTable.materialize(range_stats_df, "range_offsets").join_side()
    return partitioned_df.join(lookup_df, [*group_by, "_range"])


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(identifier(column)) for column in columns]


def _window(group_by: Sequence[str], order_by: Sequence[str]) -> str:
    ordering = ", ".join(f"{identifier(column)} ASC NULLS LAST" for column in order_by)
    return f"PARTITION BY {', '.join(map(identifier, group_by))} ORDER BY {ordering}"


def _sum_over(weight: str, window: str, frame: str) -> str:
    return f"coalesce(sum({weight}) OVER ({window} {frame}), 0)"
