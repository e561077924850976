"""Pack many features into a single array column.

Each transformation on a table with hundreds of columns adds seconds of planning and compilation, and runs outside
whole-stage code generation. Features therefore stay packed and are only expanded into columns on write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.numbers import finite_or_null
from riskloom.functions.quoting import literal
from riskloom.operators.reshape import (
    aggregate,
    join_blocks,
    union_by_name,
    with_expressions,
)
from riskloom.operators.wide import rename_by_position, column_names
from riskloom.schema import LABEL, USER, InputError

VALUES = "feature_values"


@dataclass(frozen=True)
class PackedFeatures:
    """One row per user, with an optional label and a ``feature_values`` array of doubles named by ``features``.

    ``partitions`` is the partition count, set only when the rows are known to be hash-partitioned by user.
    """

    rows: DataFrame
    features: Sequence[str]
    partitions: int | None = None

    @classmethod
    def of(cls, df: DataFrame) -> PackedFeatures:
        """Pack a DataFrame in which every column except the user and label is a numeric feature."""
        renamed_df, slots = rename_by_position(df)
        return cls(
            renamed_df.selectExpr(
                *_key_columns(renamed_df),
                f"{_double_array_sql(slots.values())} AS {VALUES}",
            ),
            list(slots),
        )

    def value(self, feature: str) -> str:
        """Return the SQL expression for one feature."""
        return f"{VALUES}[{self.features.index(feature)}]"

    def positions(self, features: Sequence[str]) -> list[int]:
        """Return the array index of each feature, or raise ``InputError`` listing all missing features."""
        positions = {
            feature: position for position, feature in enumerate(self.features)
        }
        missing = [feature for feature in features if feature not in positions]
        if missing:
            raise InputError(
                f"the feature table lacks the required columns: {', '.join(missing)}"
            )
        return [positions[feature] for feature in features]

    def with_values(
        self, values_sql: str, features: Sequence[str] | None = None
    ) -> PackedFeatures:
        """Replace the array with the expression ``values_sql``, optionally updating the feature names."""
        return PackedFeatures(
            with_expressions(self.rows, {VALUES: values_sql}), features or self.features
        )

    def only_finite(self) -> PackedFeatures:
        """Replace NaN and infinity with null."""
        return self.with_values(f"transform({VALUES}, v -> {finite_or_null('v')})")

    def attach(self, *blocks: PackedFeatures) -> PackedFeatures:
        """Left join other blocks and append their features. Users missing from a block get nulls.

        Blocks are never broadcast: they compress so well that file size is a poor estimate of in-memory size.
        """
        by_name = {f"_block_{position}": block for position, block in enumerate(blocks)}
        dfs = (
            block.rows.selectExpr(USER, f"{VALUES} AS {name}").hint("merge")
            for name, block in by_name.items()
        )
        padded = (
            f"coalesce({name}, array_repeat(double(NULL), {len(b.features)}))"
            for name, b in by_name.items()
        )
        joined_df = with_expressions(
            join_blocks(self.rows, *dfs),
            {VALUES: f"concat({VALUES}, {', '.join(padded)})"},
        )
        return PackedFeatures(
            joined_df.drop(*by_name),
            [name for block in (self, *blocks) for name in block.features],
        )

    def overwrite(self, block: PackedFeatures) -> PackedFeatures:
        """Inner join ``block`` on the user and overwrite the matching contiguous slice of features with its values."""
        start = self.features.index(block.features[0])
        count = len(block.features)
        if list(self.features[start : start + count]) != list(block.features):
            raise ValueError(
                "the block's features are not consecutive features of this table"
            )
        joined_df = self.rows.join(
            block.rows.selectExpr(USER, f"{VALUES} AS _block").hint("merge"), USER
        )
        suffix_sql = f"slice({VALUES}, {start + count + 1}, {len(self.features)})"
        spliced = {VALUES: f"concat(slice({VALUES}, 1, {start}), _block, {suffix_sql})"}
        return PackedFeatures(
            with_expressions(joined_df, spliced).drop("_block"), self.features
        )

    def extend(self, expressions: Mapping[str, str]) -> PackedFeatures:
        """Append features derived from existing ones; see :meth:`value`."""
        return self.with_values(
            f"concat({VALUES}, {_double_array_sql(expressions.values())})",
            [*self.features, *expressions],
        )

    def to_table(self) -> DataFrame:
        """Unpack into a wide DataFrame with one double column per feature."""
        keys = _key_columns(self.rows)
        feature_exprs = [
            f"get({VALUES}, {position})" for position in range(len(self.features))
        ]
        return self.rows.selectExpr(*keys, *feature_exprs).toDF(
            *keys, *column_names(self.features)
        )

    def to_cells(self) -> DataFrame:
        """Return the non-null values in long format: user, feature and value."""
        exploded_df = self.rows.selectExpr(
            USER, f"posexplode_outer({VALUES}) AS (position, value)"
        )
        return exploded_df.filter("value IS NOT NULL").selectExpr(
            USER, self._feature_at_position, "value"
        )

    def describe(self) -> DataFrame:
        """Return one row per feature with its user count, null count, min, max and mean, even for empty input."""
        values_df = self.rows.selectExpr(
            "1 AS users", f"posexplode_outer({VALUES}) AS (position, value)"
        )
        index_df = self.rows.sparkSession.range(
            len(self.features), numPartitions=1
        ).selectExpr("int(id) AS position")
        agg_exprs = {
            "users": "count(users)",
            "null_count": "count(users) - count(value)",
            "min_value": "min(value)",
            "max_value": "max(value)",
            "mean_value": "avg(value)",
        }
        stats_df = aggregate(
            union_by_name([values_df, index_df]), ["position"], agg_exprs
        )
        return stats_df.selectExpr(self._feature_at_position, *agg_exprs)

    @property
    def _feature_at_position(self) -> str:
        return f"array({', '.join(map(literal, self.features))})[position] AS feature"


def _key_columns(df: DataFrame) -> list[str]:
    return [column for column in (USER, LABEL) if column in df.columns]


def _double_array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(f'double({sql})' for sql in expressions)})"
