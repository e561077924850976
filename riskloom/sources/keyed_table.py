"""Parquet tables that are updated in numbered, idempotent steps.

Plain Parquet has no upsert. These classes provide the minimal support that ``foreachBatch`` sinks and incremental
jobs need: each step is written to its own directory and is committed once its ``_SUCCESS`` marker exists.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.ranking import add_row_numbers_small_groups
from riskloom.operators.reshape import union_by_name
from riskloom.operators.skew import KeySet
from riskloom.runtime import storage
from riskloom.runtime.workspace import materialize, scratch_scope

_PARTITION = "step="
_FULL = "full"
_CHANGES = "changes"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one partition per step. Replaying a step overwrites its partition."""

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, df: DataFrame, step: int) -> DataFrame:
        """Write ``df`` to the partition for ``step`` and return a DataFrame that reads it back."""
        return storage.write_table(df, self.folder, f"{_PARTITION}{step:012d}")

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return [
            int(name.removeprefix(_PARTITION))
            for name in storage.list_completed_tables(self.spark, self.folder)
        ]

    def read(self) -> DataFrame:
        """Return the rows from all committed steps."""
        partitions = storage.list_completed_tables(self.spark, self.folder)
        return self.spark.read.schema(self.schema).parquet(
            *(storage.join_path(self.folder, name) for name in partitions)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each step writes a delta of the changed rows. Every ``compact_every`` steps, a full snapshot is written
    instead, so readers merge one snapshot with a bounded number of deltas. Versions are range-partitioned and
    sorted by key, so selective key lookups can skip data using Parquet statistics.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 16

    def last_step(self) -> int | None:
        """Return the latest committed step number, or ``None`` if nothing has been committed."""
        versions = storage.list_completed_tables(self.spark, self.folder)
        return int(versions[-1].partition("-")[0]) if versions else None

    def is_repeat(self, step: int) -> bool:
        """Return whether ``step`` is the latest committed step. Raise if it is older, which suggests a lost checkpoint."""
        latest_step = self.last_step()
        if latest_step is not None and step < latest_step:
            raise RuntimeError(
                f"{self.folder} is at step {latest_step} and cannot take step {step}; was a checkpoint lost?"
            )
        return step == latest_step

    def upsert(self, changes_df: DataFrame, step: int) -> bool:
        """Upsert the rows of ``changes_df``. Return ``False`` without writing if ``step`` is already committed."""
        if self.is_repeat(step):
            return False
        self.put(changes_df, step)
        return True

    def put(self, changes_df: DataFrame, step: int) -> None:
        """Write ``step`` by applying ``changes_df`` on top of earlier steps, overwriting any previous attempt."""
        versions = self._current_versions(before=step)
        version_type = _CHANGES if 0 < len(versions) < self.compact_every else _FULL
        with scratch_scope(self.spark):
            if versions and version_type == _FULL:
                # Materialize first: range partitioning samples its input, and streaming changes must be computed only once.
                snapshot_df = self._latest(
                    [
                        materialize(changes_df, "changes"),
                        *map(self._scan, reversed(versions)),
                    ]
                )
                changes_df = snapshot_df.repartitionByRange(*self.keys)
            storage.write_table(
                changes_df.sortWithinPartitions(*self.keys),
                self.folder,
                f"{step:012d}-{version_type}",
            )

    def rows_of(self, keys: KeySet, before: int | None = None) -> DataFrame:
        """Return the latest rows whose first key column is in ``keys``, using only steps prior to ``before`` if set."""
        version_dfs = [
            self._scan(version) for version in reversed(self._current_versions(before))
        ] or [self._scan()]
        return self._latest(list(map(keys.own_rows, version_dfs)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions = self._current_versions()
        if len(versions) <= 1:
            return self._scan(*versions)
        snapshot_df, *delta_dfs = map(self._scan, versions)
        unchanged_df = snapshot_df.join(
            union_by_name(delta_dfs), list(self.keys), "left_anti"
        )
        return self._latest(delta_dfs[::-1]).unionByName(unchanged_df)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer use, for cleanup by a retention policy."""
        versions = storage.list_completed_tables(self.spark, self.folder)
        return [
            storage.join_path(self.folder, name)
            for name in versions[: _last_full_snapshot_index(versions)]
        ]

    def _current_versions(self, before: int | None = None) -> list[str]:
        committed_versions = storage.list_completed_tables(self.spark, self.folder)
        versions = [
            name
            for name in committed_versions
            if before is None or int(name.partition("-")[0]) < before
        ]
        return versions[_last_full_snapshot_index(versions) :]

    def _scan(self, *versions: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(storage.join_path(self.folder, v) for v in versions)
        )

    def _latest(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        versioned_df = union_by_name(
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        return (
            add_row_numbers_small_groups(versioned_df, self.keys, ["_age"], "_rank")
            .filter("_rank = 1")
            .drop("_age", "_rank")
        )


def _last_full_snapshot_index(versions: Sequence[str]) -> int:
    return max(
        (index for index, name in enumerate(versions) if name.endswith(_FULL)),
        default=0,
    )
