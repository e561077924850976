"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.quoting import identifier, literal
from riskloom.schema import USER


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name`` for use in ``selectExpr``."""
    return [f"{sql} AS {identifier(name)}" for name, sql in expressions.items()]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    if not expressions:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(expressions)))


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_exprs: Mapping[str, str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``value_exprs``, so one aggregation can cover many columns.

    Unlike ``unpivot``, this keeps the partitioning of ``df`` visible to the optimiser.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {sql}" for name, sql in value_exprs.items()
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(value_exprs)}, {stack_args}) AS ({name_column}, {value_column})",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_blocks(users_df: DataFrame, *blocks: DataFrame) -> DataFrame:
    """Left join feature blocks that have one row per user. Users missing from a block get nulls."""
    return reduce(lambda acc, block: acc.join(block, USER, "left"), blocks, users_df)
