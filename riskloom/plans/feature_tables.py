"""Write features as wide tables for analysis and for use by other models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.history import feature_history
from riskloom.operators.packed import VALUES, PackedFeatures
from riskloom.operators.reshape import union_by_name
from riskloom.plans.cohort import Cohort, load_operation_log, load_transaction_log
from riskloom.plans.features import TARGET_ENCODINGS, build_features
from riskloom.runtime.storage import write_table
from riskloom.runtime.workspace import scratch_scope
from riskloom.schema import LABEL, LOG_TABLES, SPLITS, TEST, TRAIN, USER
from riskloom.sources.tables import Inputs


def write_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the ``features`` table with all label-independent features for train and test users."""
    all_users = Cohort.everyone(Inputs(spark, input_dir))
    with scratch_scope(spark):
        packed, _ = build_features(all_users, target_encodings=False)
        return write_table(packed.to_table().drop(LABEL), output_dir, "features")


def write_feature_history(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the ``feature_history`` table: per-user spending and activity as of the end of each active day."""
    inputs = Inputs(spark, input_dir)
    inputs.tables(*LOG_TABLES)
    with scratch_scope(spark):
        history_df = feature_history(
            load_operation_log(inputs), load_transaction_log(inputs)
        )
        return write_table(history_df, output_dir, "feature_history")


@dataclass(frozen=True)
class ModelInput:
    """The persisted train and test tables. Both have the same features; only ``train`` has a label."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def write(cls, spark: SparkSession, input_dir: str, output_dir: str) -> ModelInput:
        """Write the ``model_input/split=train`` and ``model_input/split=test`` tables.

        Category codes, frequencies, pivot columns and embeddings are fitted on both splits together. A single write
        commits both tables, so they always share a schema and come from the same run.
        """
        all_users = Cohort.everyone(Inputs(spark, input_dir))
        with scratch_scope(spark):
            packed, _ = build_features(all_users)
            with_split_df = packed.to_table().selectExpr(
                "*", f"if({LABEL} IS NULL, '{TEST}', '{TRAIN}') AS split"
            )
            written_df = write_table(
                with_split_df, output_dir, "model_input", partition_by=["split"]
            )
        train_df, test_df = (
            written_df.filter(f"split = '{split}'").drop("split") for split in SPLITS
        )
        return cls(train_df, test_df.drop(LABEL))

    def describe_users(self) -> DataFrame:
        """Return each user's split, label, total and null feature counts, and target encodings."""
        return union_by_name(
            packed.rows.selectExpr(
                USER,
                f"'{split}' AS split",
                LABEL if split == TRAIN else f"int(NULL) AS {LABEL}",
                f"size({VALUES}) AS feature_count",
                f"size(filter({VALUES}, v -> v IS NULL)) AS null_features",
                *(
                    f"{packed.value(feature)} AS {feature}"
                    for feature in TARGET_ENCODINGS
                ),
            )
            for split, packed in self._packed_splits().items()
        )

    def describe_features(self) -> DataFrame:
        """Return coverage and range per split and feature, to help detect empty, constant or drifted features."""
        splits = self._packed_splits()
        return union_by_name(
            packed.describe().selectExpr(f"'{split}' AS split", "*")
            for split, packed in splits.items()
        )

    def _packed_splits(self) -> dict[str, PackedFeatures]:
        return {
            TRAIN: PackedFeatures.of(self.train),
            TEST: PackedFeatures.of(self.test),
        }
