"""Aggregate measures that each produce a single feature."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class _SingleFeature:
    name: str

    @property
    def features(self) -> list[str]:
        """The measure's output feature names."""
        return [self.name]

    def columns(self, result_col: str) -> list[str]:
        """Return one SQL expression per feature, given the measure's result column."""
        return [result_col]

    def doubles(self, result_col: str) -> str:
        """Return a SQL expression that packs all features into an array of doubles."""
        return f"array(double({result_col}))"


@dataclass(frozen=True)
class Aggregate(_SingleFeature):
    """A feature computed from the ``inputs`` columns by SQL aggregates with bounded state."""

    sql: str
    inputs: Sequence[str]


@dataclass(frozen=True)
class DistinctCount(_SingleFeature):
    """The exact count of distinct non-null values in a column."""

    column: str

    @property
    def sql(self) -> str:
        """The SQL aggregate for users whose rows fit in one task. ``count(DISTINCT)`` would expand each row per column."""
        return f"bigint(size(collect_set({self.column})))"
