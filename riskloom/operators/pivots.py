"""Pivot each user's spending and last activity by transaction category.

Categories are fitted once and then frozen, so new users get the columns the model was trained on. Rows are
grouped by category, and the aggregated cells are placed in an array at their fitted position. The per-row cost
is therefore independent of category cardinality, and partial aggregation handles hot users.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom import recipe
from riskloom.functions.categories import fill_null
from riskloom.functions.quoting import literal
from riskloom.operators.aggregates import Aggregate
from riskloom.operators.logs import SECONDS
from riskloom.operators.reshape import aggregate, melt
from riskloom.operators.wide import rename_by_position
from riskloom.runtime import storage
from riskloom.runtime.measured import SizedTable
from riskloom.schema import AMOUNT, CATEGORY_COLUMNS, USER

Categories = Mapping[str, Sequence[str]]

_MANIFEST = "pivot_categories.json"
_CATEGORY_KEYS = ["column_name", "category"]
_AGG_FUNCTIONS = {"cnt": "count", "sum": "sum", "max": "max", "min": "min"}


def fit_categories(
    transactions_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> Categories:
    """Collect the sorted distinct values of each column, including "missing", in a single scan.

    Every value produces output columns, so a column with more than ``spark.sql.pivotMaxValues`` values raises
    an error, as it does in Spark's built-in ``pivot``.
    """
    max_values = int(transactions_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    value_exprs = {
        column: fill_null(column, recipe.MISSING_CATEGORY) for column in columns
    }
    rows = (
        melt(transactions_df, [], value_exprs, *_CATEGORY_KEYS)
        .distinct()
        .take(len(columns) * max_values + 1)
    )
    categories = {
        column: sorted(row.category for row in rows if row.column_name == column)
        for column in columns
    }
    if high_cardinality_columns := [
        column for column in columns if len(categories[column]) > max_values
    ]:
        raise ValueError(
            f"{', '.join(high_cardinality_columns)}: more than {max_values} values, which is too many to pivot; "
            "raise spark.sql.pivotMaxValues if a table that wide is intended"
        )
    return categories


def save_categories(
    spark: SparkSession, categories: Categories, directory: str
) -> None:
    """Save the fitted categories to ``directory``."""
    storage.write_manifest(
        spark, storage.join_path(directory, _MANIFEST), dict(categories)
    )


def load_categories(spark: SparkSession, directory: str) -> Categories:
    """Load the fitted categories from ``directory``."""
    return storage.read_manifest(spark, storage.join_path(directory, _MANIFEST))


@dataclass(frozen=True)
class Pivot:
    """Statistics of ``source`` for each fitted value of the category columns. Empty cells default to 0.

    ``cells`` maps each statistic to its feature name suffix. As a measure, a pivot evaluates to an array of all cells.
    """

    categories: Categories
    source: str
    cells: Mapping[str, str]

    @property
    def values(self) -> list[tuple[str, str]]:
        """The (column, value) pairs, in output order."""
        return [
            (column, value)
            for column, values in self.categories.items()
            for value in values
        ]

    @property
    def features(self) -> list[str]:
        """The feature names, one per cell."""
        return [
            _feature_prefix(*pair) + suffix
            for pair in self.values
            for suffix in self.cells.values()
        ]

    def columns(self, array_column: str) -> list[str]:
        """Return the SQL expressions that extract each feature from ``array_column``."""
        return [f"{array_column}[{position}]" for position in range(len(self.features))]

    def doubles(self, array_column: str) -> str:
        """Return SQL that casts ``array_column`` to an array of doubles."""
        return f"CAST({array_column} AS ARRAY<DOUBLE>)"

    def placed(self, position_column: str) -> str:
        """Return aggregate SQL that collects a user's cells into a dense array, zero-filling absent categories."""
        cells = ", ".join(
            f"coalesce({self.source}_{statistic}, 0)" for statistic in self.cells
        )
        entry = f"if({position_column} IS NULL, NULL, struct({position_column} AS at, array({cells}) AS cells))"

        def zero_padding(next_position: str, prev_entry: str) -> str:
            return f"array_repeat(0L, {len(self.cells)} * ({next_position} - coalesce({prev_entry}.at, -1) - 1))"

        padded = f"transform(used, (value, i) -> concat({zero_padding('value.at', 'get(used, i - 1)')}, value.cells))"
        dense = f"concat(flatten({padded}), {zero_padding(str(len(self.values)), 'try_element_at(used, -1)')})"
        return (
            f"transform(array(sort_array(collect_list({entry}))), used -> {dense})[0]"
        )

    def unseen_measures(self) -> list[Aggregate]:
        """Return one aggregate per column that counts rows whose category was not seen during fitting."""
        measures = []
        for column, values in self.categories.items():
            is_known = (
                f"{column} IN ({', '.join(map(literal, values))})"
                if values
                else "false"
            )
            measures.append(
                Aggregate(
                    _unseen_feature(column), f"count_if(NOT {is_known})", [column]
                )
            )
        return measures

    def to_rows(self, features_df: DataFrame) -> DataFrame:
        """Unpivot the features to one row per user, column and category, including ``unseen_rows`` if present."""
        renamed_df, slots = rename_by_position(features_df)
        unseen_slots = {
            c: slots[_unseen_feature(c)]
            for c in self.categories
            if _unseen_feature(c) in slots
        }
        suffixes = list(self.cells.values())
        value_columns = [*suffixes, "unseen_rows"] if unseen_slots else suffixes
        rows = []
        for column, values in self.categories.items():
            for value in values:
                fields = [literal(column), literal(value)]
                fields += [
                    slots[_feature_prefix(column, value) + suffix]
                    for suffix in suffixes
                ]
                rows.append([*fields, unseen_slots[column]] if unseen_slots else fields)
        if not rows:
            renamed_df, rows = renamed_df.filter("false"), [
                ["''", "''", *["0L"] * len(value_columns)]
            ]
        stack_args = ", ".join(field for row in rows for field in row)
        return renamed_df.selectExpr(
            USER,
            f"stack({len(rows)}, {stack_args}) AS (column_name, category, {', '.join(value_columns)})",
        )


def pivot_users(df: DataFrame, pivots: Mapping[str, Pivot]) -> DataFrame:
    """Pivot null-filled transactions to one row per user, with one array column per named pivot."""
    columns = {
        column: column for pivot in pivots.values() for column in pivot.categories
    }
    agg_exprs = {
        f"{p.source}_{name}": f"{_AGG_FUNCTIONS[name]}({p.source})"
        for p in pivots.values()
        for name in p.cells
    }
    melted_df = melt(
        df,
        [USER, *dict.fromkeys(pivot.source for pivot in pivots.values())],
        columns,
        *_CATEGORY_KEYS,
    )
    return pivot_aggregated_cells(
        aggregate(melted_df, [USER, *_CATEGORY_KEYS], agg_exprs), pivots
    )


def pivot_aggregated_cells(
    cells_df: DataFrame, pivots: Mapping[str, Pivot]
) -> DataFrame:
    """Pivot rows pre-aggregated by user, ``column_name`` and ``category``, with ``SOURCE_STATISTIC`` columns."""
    lookup_rows: dict[tuple[str, str], dict] = {}
    for name, pivot in pivots.items():
        for position, pair in enumerate(pivot.values):
            lookup_rows.setdefault(pair, dict(zip(_CATEGORY_KEYS, pair, strict=True)))[
                name
            ] = position
    schema = pa.schema(
        dict.fromkeys(_CATEGORY_KEYS, pa.string()) | dict.fromkeys(pivots, pa.int32())
    )
    positions = SizedTable.from_arrow(
        cells_df.sparkSession, pa.Table.from_pylist(list(lookup_rows.values()), schema)
    )
    joined_df = cells_df.join(positions.join_side(), _CATEGORY_KEYS, "left")
    return aggregate(
        joined_df, [USER], {name: pivot.placed(name) for name, pivot in pivots.items()}
    )


def amount_pivot(categories: Categories) -> Pivot:
    """Build a pivot of the count, sum, max and min of the amounts per category."""
    cells = {
        "cnt": "amount_count",
        "sum": "amount_sum",
        "max": "amount_max",
        "min": "amount_min",
    }
    return Pivot(categories, AMOUNT, cells)


def last_time_pivot(
    categories: Categories, columns: Sequence[str] = recipe.LAST_TIME_COLUMNS
) -> Pivot:
    """Build a pivot of the latest transaction time, in elapsed seconds, per category of ``columns``."""
    return Pivot(
        {column: categories[column] for column in columns},
        SECONDS,
        {"max": "timestamp_max"},
    )


def _feature_prefix(column: str, value: str) -> str:
    return f"user_{column}_{value}_"


def _unseen_feature(column: str) -> str:
    return f"user_{column}_unseen_rows"
