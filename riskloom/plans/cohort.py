"""Select the input users and logs for a job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.logs import union_logs
from riskloom.operators.profiles import attach_profiles, build_population
from riskloom.operators.reshape import union_by_name
from riskloom.operators.skew import estimate_task_count
from riskloom.runtime import limits
from riskloom.runtime.parallel import run_in_parallel
from riskloom.schema import LABEL, RUN_TABLES, SPLITS, TEST, TRAIN, USER
from riskloom.sources.tables import Inputs


def load_population(inputs: Inputs) -> DataFrame:
    """Load the raw profiles of all labelled users and all remaining test users."""
    return build_population(*inputs.tables("train_label", "train_base", "test_base"))


def labelled_users(inputs: Inputs) -> DataFrame:
    """Load the raw profiles of the labelled users."""
    return attach_profiles(*inputs.tables("train_label", "train_base")).drop(
        "has_profile"
    )


def load_operation_log(inputs: Inputs, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Union the operation logs of the given splits, without deduplicating."""
    return union_by_name(inputs.tables(*(f"{split}_op" for split in splits)))


def load_transaction_log(inputs: Inputs, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Union the raw transaction logs, recording each row's split in ``source``."""
    logs = inputs.tables(*(f"{split}_trans" for split in splits))
    return union_logs(dict(zip(splits, logs, strict=True)))


def task_count(users: DataFrame, operations: DataFrame, transactions: DataFrame) -> int:
    """Return the largest of the three task estimates, rounded up to a multiple of the core count if above it."""
    spark = users.sparkSession
    estimates = run_in_parallel(
        spark,
        lambda: estimate_task_count(users, limits.FEATURE_TASK_USERS),
        lambda: estimate_task_count(transactions, limits.FEATURE_TASK_ROWS),
        lambda: estimate_task_count(operations, limits.TOKEN_TASK_ROWS),
    )
    tasks = max(estimates)
    cores = spark.sparkContext.defaultParallelism
    return tasks if tasks <= cores else cores * ceil(tasks / cores)


@dataclass(frozen=True)
class Cohort:
    """Raw profiles, with a nullable label, and raw logs for a set of users.

    If the cohort needs more tasks than there are cores, profiles and labels are repartitioned by user into ``tasks``
    partitions, so the join and feature computation share one shuffle. Smaller cohorts leave the join strategy to
    Spark, which can often use a broadcast join.
    """

    profiles: DataFrame
    operations: DataFrame
    transactions: DataFrame
    tasks: int | None = None

    @classmethod
    def everyone(cls, inputs: Inputs) -> Cohort:
        """Load the combined train and test cohort."""
        inputs.tables(*RUN_TABLES)
        labels, train, test = inputs.tables("train_label", "train_base", "test_base")
        logs = load_operation_log(inputs), load_transaction_log(inputs)
        tasks = task_count(
            union_by_name([labels.select(USER), test.select(USER)]), *logs
        )
        if tasks <= inputs.spark.sparkContext.defaultParallelism:
            return cls(load_population(inputs), *logs)
        return cls(
            build_population(
                *(df.repartition(tasks, USER) for df in (labels, train, test))
            ),
            *logs,
            tasks,
        )

    @classmethod
    def training(cls, inputs: Inputs) -> Cohort:
        """Load the labelled users without reading any test table."""
        labels, train, _, _ = inputs.tables(
            "train_label", "train_base", "train_op", "train_trans"
        )
        logs = load_operation_log(inputs, [TRAIN]), load_transaction_log(
            inputs, [TRAIN]
        )
        tasks = task_count(labels, *logs)
        if tasks <= inputs.spark.sparkContext.defaultParallelism:
            return cls(labelled_users(inputs), *logs)
        profiles = attach_profiles(
            labels.repartition(tasks, USER), train.repartition(tasks, USER)
        )
        return cls(profiles.drop("has_profile"), *logs, tasks)

    @classmethod
    def new_users(cls, inputs: Inputs) -> Cohort:
        """Load the test users without reading any train table."""
        return cls.unlabelled(*inputs.tables("test_base", "test_op", "test_trans"))

    @classmethod
    def unlabelled(
        cls, profiles: DataFrame, operations: DataFrame, transactions: DataFrame
    ) -> Cohort:
        """Build an unlabelled cohort for scoring. As in the test split, transactions are not deduplicated."""
        null_label = F.lit(None).cast("int")
        return cls(
            profiles.withColumn(LABEL, null_label),
            operations,
            union_logs({TEST: transactions}),
        )
