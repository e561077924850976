"""Concatenate each user's operations into time-ordered event sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom import recipe
from riskloom.functions.categories import fill_null
from riskloom.operators.logs import SECONDS, with_times
from riskloom.operators.ranking import add_row_numbers_large_groups
from riskloom.operators.reshape import (
    aggregate,
    melt,
    alias_expressions,
    with_expressions,
)
from riskloom.operators.skew import apply_per_user
from riskloom.runtime import limits
from riskloom.schema import OPERATION_COLUMNS, USER

# Sentinel greater than any valid timestamp, so that unparseable timestamps sort last.
_MAX_SECONDS = 2**31 - 1


def build_event_sequences(
    operations_df: DataFrame, columns: Sequence[str] = OPERATION_COLUMNS
) -> DataFrame:
    """Return ``event_count`` and ``sequence_text`` (comma-separated values in time order) per user and column.

    Ties within the same second are broken by the value's text.
    """
    exprs = alias_expressions(
        {column: fill_null(column, recipe.MISSING_TOKEN) for column in columns}
    )
    events_df = with_times(operations_df).selectExpr(
        USER, f"coalesce({SECONDS}, {_MAX_SECONDS}) AS moment", *exprs
    )
    sequences_df = apply_per_user(
        events_df,
        lambda df: _concat_single_pass(df, columns),
        lambda df: _concat_in_chunks(df, columns),
    )
    return sequences_df.select(USER, "column_name", "event_count", "sequence_text")


def _concat_single_pass(events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    concat_exprs = {
        column: _ordered_concat_sql(column, order="moment") for column in columns
    }
    sequences_df = aggregate(
        events_df, [USER], {"event_count": "count(1)", **concat_exprs}
    )
    return melt(
        sequences_df,
        [USER, "event_count"],
        {c: c for c in columns},
        "column_name",
        "sequence_text",
    )


def _concat_in_chunks(events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort and concatenate a hot user's events in parallel chunks. Only the final merge runs in a single task."""
    group_keys = [USER, "column_name"]
    melted_df = melt(
        events_df, [USER, "moment"], {c: c for c in columns}, "column_name", "value"
    )
    numbered_df = add_row_numbers_large_groups(
        melted_df, group_keys, ["moment", "value"], "position"
    )
    chunk_id_sql = f"position div {limits.GROUP_ROWS.of(events_df.sparkSession)}"
    chunks_df = aggregate(
        with_expressions(numbered_df, {"passage": chunk_id_sql}),
        [*group_keys, "passage"],
        {"events": "count(1)", "text": _ordered_concat_sql("value", order="position")},
    )
    merge_exprs = {
        "event_count": "sum(events)",
        "sequence_text": _ordered_concat_sql("text", order="passage"),
    }
    return aggregate(chunks_df, group_keys, merge_exprs)


def _ordered_concat_sql(column: str, order: str) -> str:
    return (
        f"array_join(sort_array(collect_list(struct({order}, {column}))).{column}, ',')"
    )
