"""Shared streaming utilities: file sources, deduplication and an upsert sink."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.runtime import storage, workspace
from riskloom.schema import SCHEMAS, InputError
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import Inputs, get_table_file_name

# Applied unless the session overrides them. State grows with the logs, so store it on disk instead of the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, a file source skips files more than a week older than its newest file.
_UNLIMITED_FILE_AGE = "100000d"


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        interval: the time between micro-batches, such as "1 minute". If unset, the job processes all
            available files and then stops.
        max_bytes: soft limit on bytes read per source in each micro-batch. At least one file is read.
    """

    interval: str | None = None
    max_bytes: int = 32 * 1024**3


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def has_files(inputs: Inputs, table_name: str) -> bool:
    """Return whether a table has any data files yet."""
    if not storage.exists(inputs.spark, inputs.path(table_name)):
        raise InputError(
            f"input table {table_name} is missing: {inputs.path(table_name)} does not exist"
        )
    return bool(
        inputs.spark.read.schema(SCHEMAS[table_name])
        .parquet(inputs.path(table_name))
        .inputFiles()
    )


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up new files as they arrive.

    Existing files are checked for required columns, since missing columns would otherwise be read as null.
    """
    inputs = Inputs(spark, input_dir)
    if has_files(inputs, table_name):
        inputs.table(table_name)
    # A file source requires a directory unless the path is a glob. Adding braces lets it match a single file too.
    glob_pattern = storage.join_path(
        input_dir, "{" + get_table_file_name(table_name) + "}"
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=trigger_config.max_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(SCHEMAS[table_name]).parquet(glob_pattern)


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, so a Python worker holds only one batch at a time.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task without partial aggregation.
    Deduplicating locally first keeps heavily duplicated rows from skewing that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows across all micro-batches. The state stores only a SHA-256 digest of each distinct row."""
    hashed_df = deduplicate_within_batches(stream_df).selectExpr(
        "*", "unhex(sha2(to_json(struct(*)), 256)) AS _digest"
    )
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session for one stateful stream. The caller's settings override the defaults and are not modified."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if workspace.is_local(spark):
        # Each shuffle partition has its own state store, and a stream cannot coalesce partitions as a batch job can.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    session = spark.newSession()
    for name, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def start(
    writer: DataStreamWriter, output_dir: str, trigger_config: Pace
) -> StreamingQuery:
    """Start a query, or resume it from the checkpoint under ``output_dir``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=storage.join_path(output_dir, "checkpoint")
    )


def start_upsert_stream(
    spark: SparkSession,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    trigger_config: Pace,
) -> StreamJob:
    """Upsert a streaming aggregation into a table read through ``spark``. Each micro-batch writes only changed keys."""
    table = KeyedTable(
        spark, storage.join_path(output_dir, "table"), aggregated_df.schema, keys
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(changes_df, batch_id):
            # A replayed batch whose output is already committed must still run to update the state store.
            changes_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(start(writer, output_dir, trigger_config), table.read)
