"""Convert packed features to MLlib vectors and store them with their fold assignments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.folds import assign_folds
from riskloom.operators.packed import VALUES, PackedFeatures
from riskloom.operators.reshape import join_blocks
from riskloom.runtime import storage
from riskloom.schema import LABEL, USER

VECTOR = "features"

# MLlib rejects nulls. Replace them with a sentinel below all other values, so a single split can isolate them.
_MAX_FEATURE_VALUE = "1E38"
_MISSING_SENTINEL = "-2E38"

# The low-order bits of a floating-point aggregate depend on summation order. Round them off so that trees
# do not split on numerical noise and scores do not depend on how the data was partitioned.
SANITIZED_VALUES_SQL = f"""CAST(transform({VALUES}, v -> CASE
    WHEN v IS NULL THEN {_MISSING_SENTINEL} WHEN v = 0D THEN 0D
    ELSE greatest(least(rint(v * 1E9) / 1E9, {_MAX_FEATURE_VALUE}), -{_MAX_FEATURE_VALUE})
END) AS ARRAY<FLOAT>)"""

_TABLE = "vectors"
_MANIFEST = "vectors.json"


def to_vectors(packed: PackedFeatures, features: Sequence[str]) -> DataFrame:
    """Replace the packed values with a sanitized vector of ``features``, in the given order."""
    return VectorTable(packed.with_values(SANITIZED_VALUES_SQL)).vectors(features)


def fold_column(seed: int) -> str:
    """Return the name of the fold assignment column for ``seed``."""
    return f"fold_{seed}"


@dataclass(frozen=True)
class VectorTable:
    """Non-null float features for MLlib. ``bucketed`` is the same data, bucketed to match the training partitions."""

    packed: PackedFeatures
    bucketed: VectorTable | None = None

    @classmethod
    def write(
        cls,
        packed: PackedFeatures,
        labels: DataFrame,
        seeds: Sequence[int],
        num_folds: int,
        folder: str,
        training_partitions: int | None = None,
    ) -> VectorTable:
        """Write all users' features once for reuse across fits, with one fold column per seed.

        Folds are assigned from the narrow ``labels`` table, so the features are computed only once. If the input
        partition count is a multiple of ``training_partitions``, the table is bucketed to avoid a shuffle in training.
        """
        folds_df = assign_folds(
            labels.select(USER, LABEL),
            {fold_column(seed): seed for seed in seeds},
            num_folds,
        )
        df = join_blocks(
            packed.with_values(SANITIZED_VALUES_SQL).rows, folds_df.drop(LABEL)
        )
        partition_cols = [fold_column(seeds[0])]
        bucketed = None
        if (
            packed.partitions
            and training_partitions
            and packed.partitions % training_partitions == 0
        ):
            saved_df = storage.write_bucketed_table(
                df, folder, _TABLE, USER, training_partitions, partition_cols
            )
            bucketed = cls(PackedFeatures(saved_df, packed.features))
        else:
            saved_df = storage.write_table(df, folder, _TABLE, partition_cols)
        manifest = {
            "features": list(packed.features),
            "schema": saved_df.schema.jsonValue(),
        }
        storage.write_manifest(
            saved_df.sparkSession, storage.join_path(folder, _MANIFEST), manifest
        )
        return cls(cls.load(saved_df.sparkSession, folder).packed, bucketed)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorTable:
        """Load the table saved under ``folder``."""
        manifest = storage.read_manifest(spark, storage.join_path(folder, _MANIFEST))
        df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            storage.join_path(folder, _TABLE)
        )
        return cls(PackedFeatures(df, manifest["features"]))

    def vectors(self, features: Sequence[str]) -> DataFrame:
        """Return the rows with a vector column of ``features``, in the given order."""
        if list(features) == list(self.packed.features):
            return self.packed.rows.withColumn(VECTOR, array_to_vector(VALUES)).drop(
                VALUES
            )
        slicer = VectorSlicer(
            inputCol=VALUES, outputCol=VECTOR, indices=self.packed.positions(features)
        )
        return slicer.transform(
            self.packed.rows.withColumn(VALUES, array_to_vector(VALUES))
        ).drop(VALUES)
