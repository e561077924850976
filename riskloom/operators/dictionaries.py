"""Encode string columns as integer codes and frequency counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from riskloom import recipe, schema
from riskloom.functions.categories import fill_null
from riskloom.functions.quoting import identifier
from riskloom.operators.lookup import look_up
from riskloom.operators.ranking import (
    fits_in_one_task,
    add_row_numbers_large_groups,
    add_row_numbers_small_groups,
)
from riskloom.operators.reshape import aggregate, melt, with_expressions
from riskloom.runtime import storage
from riskloom.runtime.measured import WORD_BYTES, SizedTable

_TABLE = "dictionaries"
_MANIFEST = "dictionaries.json"


def nominal_sentinels(
    columns: Sequence[str] = schema.NOMINAL_COLUMNS,
) -> dict[str, str]:
    """Map each nominal profile column to its null sentinel."""
    return dict.fromkeys(columns, recipe.MISSING_PROFILE_VALUE)


def free_text_sentinels(profiles: DataFrame) -> dict[str, str]:
    """Map each string column that is not handled elsewhere to its null sentinel."""
    excluded = {
        schema.USER,
        *schema.NOMINAL_COLUMNS,
        *schema.ORDINAL_COLUMNS,
        *schema.UNUSED_PROFILE_COLUMNS,
    }
    string_columns = [
        field.name
        for field in profiles.schema
        if isinstance(field.dataType, StringType)
    ]
    return {
        column: recipe.MISSING_FREE_TEXT
        for column in string_columns
        if column not in excluded
    }


@dataclass(frozen=True)
class Dictionaries:
    """Dictionary encodings for string columns, stored as rows of ``column_name``, ``value``, ``code`` and ``users``.

    A code is the value's zero-based rank in code point order, so it is independent of frequency and row order.
    """

    table: SizedTable
    sentinels: Mapping[str, str]

    @classmethod
    def fit(cls, users: DataFrame, sentinels: Mapping[str, str]) -> Dictionaries:
        """Fit dictionaries for all columns in ``sentinels`` in a single aggregation."""
        values = melt(users, [], _fill_null_exprs(sentinels), "column_name", "value")
        counts = aggregate(values, ["column_name", "value"], {"users": "count(1)"})
        materialized = SizedTable.materialize(counts, "value_counts")
        if fits_in_one_task(materialized):
            ranked = add_row_numbers_small_groups(
                materialized.rows.coalesce(1), ["column_name"], ["value"], "position"
            )
        else:
            ranked = add_row_numbers_large_groups(
                materialized.rows, ["column_name"], ["value"], "position"
            )
        encoded = ranked.selectExpr(
            "column_name", "value", "int(position - 1) AS code", "users"
        )
        size_bytes = materialized.size_bytes + WORD_BYTES * materialized.row_count
        return cls(
            SizedTable(encoded, materialized.row_count, size_bytes), dict(sentinels)
        )

    def encode(self, users: DataFrame, count_columns: Sequence[str] = ()) -> DataFrame:
        """Replace each column with its code, and add the frequency ``<column>_count`` for ``count_columns``.

        Values not seen during fitting get a null code and a count of 0.
        """
        lookup_exprs = _fill_null_exprs(self.sentinels)
        joined, entry_columns = look_up(
            users,
            lookup_exprs,
            self.table,
            ("column_name", "value"),
            "struct(code, users)",
        )
        code_exprs = {
            column: f"{entry}.code" for column, entry in entry_columns.items()
        }
        count_exprs = {
            f"{column}_count": f"coalesce({entry_columns[column]}.users, 0)"
            for column in count_columns
        }
        return with_expressions(joined, code_exprs | count_exprs).drop(
            *entry_columns.values()
        )

    def save(self, directory: str) -> None:
        """Write the dictionaries to ``directory``."""
        spark = self.table.save(directory, _TABLE).rows.sparkSession
        storage.write_manifest(
            spark,
            storage.join_path(directory, _MANIFEST),
            {"sentinels": self.sentinels},
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Dictionaries:
        """Load the dictionaries from ``directory``."""
        manifest = storage.read_manifest(spark, storage.join_path(directory, _MANIFEST))
        return cls(SizedTable.load(spark, directory, _TABLE), manifest["sentinels"])


def _fill_null_exprs(sentinels: Mapping[str, str]) -> dict[str, str]:
    return {
        column: fill_null(identifier(column), sentinel)
        for column, sentinel in sentinels.items()
    }
