"""Handle data skew in per-user jobs, so that no single task processes all rows of a hot user.

Regular users are shuffled once by user, after which deduplication, sorting and any number of
aggregations need no further exchange. The few hot users' rows stay distributed across the cluster and go
through a variant of the job that uses partial aggregation and range partitioning.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import limits
from riskloom.runtime.measured import SizedTable
from riskloom.schema import USER

Job = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for a user exactly at the group row limit. At this sampling
# rate, a user with twice the limit is missed less than once in 10^14 runs.
_SAMPLES_AT_THRESHOLD = 100

# Minimum task size, as a fraction of the target rows per task, worth scheduling on an idle core.
_MIN_TASK_FRACTION = 1 / 16


class KeySet:
    """A snapshot of distinct keys, such as user IDs, from a single-column DataFrame, used to split other DataFrames.

    Small sets use an IN filter, which is pushed down to the scan. Larger sets are materialized and joined.
    """

    def __init__(self, keys_df: DataFrame):
        max_in_list = limits.MAX_IN_LIST_USERS.of(keys_df.sparkSession)
        (self._column,) = keys_df.columns
        self._listed = [key for (key,) in keys_df.take(max_in_list + 1)]
        self._table = (
            SizedTable.materialize(keys_df, "keys")
            if len(self._listed) > max_in_list
            else None
        )

    def __bool__(self) -> bool:
        return bool(self._listed)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        if self._table:
            return df.join(self._table.join_side(), self._column, "left_semi")
        return df.filter(F.col(self._column).isin(self._listed))

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in this set."""
        if self._table:
            return df.join(self._table.join_side(), self._column, "left_anti")
        return df.filter(
            ~F.col(self._column).isin(self._listed) | F.isnull(self._column)
        )


def split_hot_users(log_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split a log into regular-user rows and hot-user rows. The latter is ``None`` if there are no hot users.

    Per-user row counts are estimated by sampling, which needs a single-column scan and a negligible shuffle. The
    estimate only selects the execution path: every row ends up in exactly one of the two outputs.
    """
    limit = limits.GROUP_ROWS.of(log_df.sparkSession)
    sample_rate = min(1.0, _SAMPLES_AT_THRESHOLD / limit)
    sample_counts_df = (
        log_df.select(USER).sample(fraction=sample_rate, seed=0).groupBy(USER).count()
    )
    hot_users = KeySet(
        sample_counts_df.filter(
            f"count > {limit * sample_rate} AND {USER} IS NOT NULL"
        ).select(USER)
    )
    return (
        (hot_users.other_rows(log_df), hot_users.own_rows(log_df))
        if hot_users
        else (log_df, None)
    )


def estimate_task_count(df: DataFrame, rows_per_task: limits.Limit) -> int:
    """Return a task count that targets ``rows_per_task`` rows each, using smaller tasks if cores would be idle."""
    full_tasks = df.count() / rows_per_task.of(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return ceil(max(full_tasks, min(full_tasks / _MIN_TASK_FRACTION, cores), 1))


def apply_per_user(
    log_df: DataFrame, job: Job, hot_job: Job | None = None, tasks: int | None = None
) -> DataFrame:
    """Apply ``job`` to regular users, partitioned by user, and ``hot_job`` to hot users.

    Both jobs must produce the same result. Omit ``hot_job`` if ``job`` only uses aggregates that Spark combines
    map-side. Spark sizes partitions by compressed bytes, so pass ``tasks`` (see :func:`estimate_task_count`) if the
    job's memory use scales with row count. Such a job must aggregate each user's rows, because the hot users'
    results are repartitioned the same way as the rest to keep the output partitioned by user.
    """
    regular_df, hot_df = split_hot_users(log_df)
    result_df = job(
        regular_df.repartition(tasks, USER) if tasks else regular_df.repartition(USER)
    )
    if hot_df is None:
        return result_df
    hot_result_df = (hot_job or job)(hot_df)
    return result_df.unionByName(
        hot_result_df.repartition(tasks, USER) if tasks else hot_result_df
    )
