"""Exact deduplication by deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block a unique integer id (``name``).
Pairs of adjacent ids get new ids in the same way, level by level, until one id remains per document. Two texts
are equal if and only if their final id and level match. Bytes are always compared, so hash collisions are harmless.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.batches import (
    binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    positions_within_groups,
)
from riskloom.llm.columns import document_key, text_or_empty
from riskloom.llm.repeats import replicate_rows, select_documents_by_key
from riskloom.operators.lookup import join_many_to_one
from riskloom.runtime import workspace
from riskloom.runtime.measured import SizedTable

BLOCK_BYTES = 4096
_IDS_PER_PARTITION = 1 << 40


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fold_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The largest id in each duplicate group is kept. ``fold_case`` lowercases ASCII letters first. ``text_sha256`` is
    the digest of the normalized text; it is informational and is not used for comparison.

    Null text is treated as empty, and null ids sort first. Rows with the same id and text each count towards
    ``group_size`` and share the same ``kept`` flag. Other columns are ignored. Empty input returns no rows.
    """
    texts = _texts(docs, id_col, text_col)

    @F.arrow_udf("string")
    def digest(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pc.ascii_lower(values) if fold_case else values)
        return pa.array(
            [
                hashlib.sha256(data[a:b]).hexdigest()
                for a, b in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )

    digests = texts.select("doc", digest("text").alias("digest"))
    doc_stats = digests.groupBy("doc").agg(
        F.max("digest").alias("text_sha256"), F.count("*").alias("copies")
    )
    joined_df = doc_stats.join(
        compute_content_ids(texts, fold_case, block_bytes), "doc"
    )
    content_ids = workspace.materialize(joined_df, "identities")
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc").alias("keeper"), F.sum("copies").alias("members")
    )
    duplicate_groups = SizedTable.materialize(groups.filter("members > 1"), "groups")
    canonical_doc = F.coalesce("keeper", "doc")
    return replicate_rows(
        join_many_to_one(
            content_ids, duplicate_groups, ["level", "name"], spread_by="doc"
        ),
        "doc",
    ).select(
        F.col("doc.id").alias(id_col),
        canonical_doc["id"].alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
        (canonical_doc == F.col("doc")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fold_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`find_exact_duplicates` marks as kept."""
    content_ids = compute_content_ids(
        _texts(docs, id_col, text_col), fold_case, block_bytes
    )
    return select_documents_by_key(
        docs,
        content_ids.groupBy("level", "name").agg(F.max("doc").alias("doc")),
        id_col,
        text_col,
    )


def compute_content_ids(
    texts: DataFrame, fold_case: bool, block_bytes: int
) -> DataFrame:
    """Return the ``level`` and ``name`` that identify the full ``text`` of each distinct ``doc``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    schema = StructType(
        [
            texts.schema["doc"],
            *StructType.fromDDL("position long, parts long, value binary"),
        ]
    )
    levels = [
        assign_value_ids(
            texts.mapInArrow(
                lambda batches: _split_into_blocks(batches, fold_case, block_bytes),
                schema,
            )
        )
    ]
    max_blocks = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            assign_value_ids(_pair_adjacent_ids(levels[-1].filter("parts > 1")))
        )
    final_ids = [
        ids.filter("parts = 1").select("doc", F.lit(n).alias("level"), "name")
        for n, ids in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, final_ids).distinct()


def assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace the binary ``value`` column with ``name``, an integer id unique to each distinct value.

    Values are sorted by a short hash and then by their bytes, which keeps the range bounds small. The other columns
    and the source partition id act as a salt, so a skewed value, or even a heavily duplicated row, spans several
    partitions. Each partition assigns ids independently, and ids for the same value are then reconciled. There is
    about one alias per partition, which bounds the broadcast size.
    """
    other_cols = [name for name in df.columns if name != "value"]
    hashed_df = df.withColumns(
        {"hash": F.xxhash64("value"), "origin": F.spark_partition_id()}
    )
    partitioned_df = hashed_df.repartitionByRange(
        "hash", F.xxhash64(*other_cols), "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions("hash", "value").drop("origin")
    schema = StructType(
        [
            *df.select(*other_cols).schema,
            *StructType.fromDDL("name long, edge_value binary"),
        ]
    )
    runs = workspace.materialize(sorted_df.mapInArrow(_assign_run_ids, schema), "names")
    boundary_runs = (
        runs.filter("edge_value IS NOT NULL").select("edge_value", "name").distinct()
    )
    aliases = boundary_runs.select(
        "name", F.min("name").over(Window.partitionBy("edge_value")).alias("first_name")
    )
    reconciled_df = runs.join(
        F.broadcast(aliases.filter("name != first_name")), "name", "left"
    )
    return reconciled_df.select(
        *other_cols, F.coalesce("first_name", "name").alias("name")
    )


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        document_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], fold_case: bool, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into fixed-size blocks. The last may be shorter, and an empty text yields one empty block."""
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = flatten_bytes(
            pc.ascii_lower(batch["text"]) if fold_case else batch["text"]
        )
        block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
        row_idx = np.repeat(np.arange(len(block_counts)), block_counts)
        position = positions_within_groups(block_counts)
        values = binary_array(
            data, np.append(offsets[row_idx] + position * block_bytes, len(data))
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_idx),
                "position": position,
                "parts": block_counts[row_idx],
                "value": values,
            }
        )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Concatenate each pair of adjacent ids into one value; a trailing unpaired id becomes its own value."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    pairs = ids.groupBy(
        "doc",
        F.expr("position div 2 AS position"),
        F.expr("(parts + 1) div 2 AS parts"),
    )
    return pairs.agg(F.concat_ws(" ", left, right).cast("binary").alias("value"))


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign ids to runs of equal values in a sorted partition, setting ``edge_value`` if they may span partitions."""
    last_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
    last_value = None
    for batch in filter(len, batches):
        values = batch["value"]
        hashes = batch["hash"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(values[0].as_py() != last_value, value_changed)
        run_ids = last_id + np.cumsum(is_run_start)
        last_id = run_ids[-1]
        last_value = values[-1].as_py()
        is_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        batch_with_ids = batch.drop_columns(["value", "hash"]).append_column(
            "name", pa.array(run_ids)
        )
        yield batch_with_ids.append_column(
            "edge_value", pc.if_else(is_boundary, values, None)
        )
