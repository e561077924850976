"""Working directories under the cluster's shared checkpoint directory.

Writing tables there truncates lineage, so losing an executor causes a re-read instead of a recomputation.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint directory is set. Without one, MLlib silently skips checkpointing its iterations."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def create_unique_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory under the shared root. It persists after the application exits."""
    folder = storage.join_path(
        shared_root(spark), f"riskloom-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = storage.hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new directory for intermediate tables, deleted when its scratch scope or the application exits."""
    scope_folder = _scope_folder.get()
    if scope_folder:
        return storage.join_path(scope_folder, uuid.uuid4().hex)
    folder = create_unique_folder(spark, "scratch")
    file_system, path = storage.hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created inside the block in one new directory, and delete it on exit.

    Results must be written elsewhere before the block ends.
    """
    folder = create_unique_folder(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = storage.hadoop_path(spark, folder)
        file_system.delete(path, True)


def materialize(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back."""
    return storage.write_table(
        rows, create_scratch_folder(rows.sparkSession), name, partition_by
    )


def materialize_buckets(
    rows: DataFrame, name: str, key: str, num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but hash-partition the rows by ``key`` into ``num_buckets`` buckets."""
    return storage.write_bucketed_table(
        rows.repartition(num_buckets, key),
        create_scratch_folder(rows.sparkSession),
        name,
        key,
        num_buckets,
    )


def materialize_and_release(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but delete the job's shuffle files without waiting for garbage collection.

    Spark only exposes this as a session setting. It does not affect results, and an explicitly set value is respected.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize(rows, name)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(rows, name)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_SETTING)
