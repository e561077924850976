"""Shuffle rows uniformly into shards of exact sizes using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008). The number of rows each source partition sends to
each target block is sampled from the distribution induced by a uniform permutation. Sources permute their rows and
split them by those counts; blocks permute the rows they receive. A shard is a sequence of blocks and can be any size.

The full matrix is never materialized: each source derives its row from shared seeds in a logarithmic number of draws.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.columns import (
    to_positional_columns,
    content_hash,
    named,
    restore_columns,
)
from riskloom.operators.ranking import add_row_numbers_large_groups

MIN_SOURCES = 256


def split_evenly(total: int, n_parts: int) -> np.ndarray:
    """Split ``total`` into ``n_parts`` counts that differ by at most one."""
    return total // n_parts + (np.arange(n_parts) < total % n_parts).astype(np.int64)


def sample_without_replacement(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's population limit of one billion.

    Sampling each item independently gives a uniform subset of roughly the right size. Excess items are removed, or
    missing items added, in the same way, which keeps the subset uniform.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - int(sampled.sum()):
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix of row counts sent from each source partition to each block, with fixed marginal totals."""

    source_rows: np.ndarray
    block_rows: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return a source's row count per block by bisecting the sources and splitting block capacity at each step."""
        low = 0
        high = len(self.source_rows)
        capacities = self.block_rows
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = sample_without_replacement(
                rng, capacities, int(self.source_rows[low:middle].sum())
            )
            low, high, capacities = (
                (low, middle, lower_counts)
                if source < middle
                else (middle, high, capacities - lower_counts)
            )
        return capacities

    def destinations(self, source: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the target block and random within-block sort key for each row of a source partition."""
        rng = np.random.default_rng([self.seed, source, source + 1])
        block_ids = rng.permutation(
            np.repeat(np.arange(len(self.block_rows)), self.row(source))
        )
        return block_ids, rng.integers(np.iinfo(np.int64).max, size=len(block_ids))


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    Shard sizes differ by at most one row, with larger shards first. Rows are ordered by a hash of ``key_cols`` and
    permuted using ``seed``, so the result is deterministic across reruns, task retries and input partitionings. Null
    keys and any number of duplicate keys or rows are allowed: each row gets its own random position. If there are
    fewer rows than shards, the trailing shards are empty. Empty input returns no rows.
    """
    if n_shards < 1 or rows_per_task < 1 or seed < 0:
        raise ValueError(
            "n_shards and rows_per_task must be positive, and the seed must not be negative"
        )
    n_rows = df.count()
    n_sources = max(MIN_SOURCES, math.ceil(n_rows / rows_per_task))
    keyed_df = df.select(
        *to_positional_columns(df), F.xxhash64(*map(named, key_cols)).alias("key")
    )
    assigned_df, source_sizes = assign_sources(keyed_df, n_sources, rows_per_task)
    block_sizes = np.array(
        [
            split_evenly(size, math.ceil(n_sources / n_shards))
            for size in split_evenly(n_rows, n_shards)
        ]
    )
    matrix = CommunicationMatrix(source_sizes, block_sizes.ravel(), seed)

    sorted_df = assigned_df.repartition("source").sortWithinPartitions(
        "source", "key", "content"
    )
    schema = StructType(
        [
            *sorted_df.schema,
            *StructType.fromDDL("shard int, first_slot long, draw long"),
        ]
    )
    routed_df = sorted_df.mapInArrow(
        lambda batches: _assign_destinations(batches, matrix, block_sizes), schema
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("shard", "first_slot").orderBy("draw", "content")
    )
    return routed_df.withColumn(
        "slot", F.col("first_slot") + block_row_number - 1
    ).select(*restore_columns(df, "shard", "slot"))


def assign_sources(
    keyed_df: DataFrame, n_sources: int, rows_per_task: int
) -> tuple[DataFrame, np.ndarray]:
    """Add ``source`` and the tie-breaker ``content`` to rows with a hashed ``key``, and count the rows per source.

    Source partitions hold at most twice ``rows_per_task`` rows. If a hot key pushes a partition over that limit, all
    its rows are numbered using range partitioning and redistributed to additional source partitions.
    """
    assigned_df = keyed_df.withColumns(
        {"content": content_hash(keyed_df), "source": F.pmod("key", F.lit(n_sources))}
    )
    source_sizes = np.zeros(n_sources, np.int64)
    for source, count in assigned_df.groupBy("source").count().collect():
        source_sizes[source] = count
    skewed_sources = np.flatnonzero(source_sizes > 2 * rows_per_task)
    if not len(skewed_sources):
        return assigned_df, source_sizes

    n_skewed_rows = int(source_sizes[skewed_sources].sum())
    is_skewed = F.col("source").isin(skewed_sources.tolist())
    extra_source_sizes = split_evenly(
        n_skewed_rows, math.ceil(n_skewed_rows / rows_per_task)
    )
    skewed_df = assigned_df.filter(is_skewed).withColumn("source", F.lit(n_sources))
    numbered_df = add_row_numbers_large_groups(
        skewed_df, ["source"], ["key", "content"], "number"
    )
    rebalanced_df = numbered_df.withColumn(
        "source", n_sources + (F.col("number") - 1) % len(extra_source_sizes)
    ).drop("number")
    source_sizes[skewed_sources] = 0
    return assigned_df.filter(~is_skewed).unionByName(rebalanced_df), np.append(
        source_sizes, extra_source_sizes
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_destinations(
    batches: Iterator[pa.RecordBatch],
    matrix: CommunicationMatrix,
    block_sizes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Append destination columns to batches sorted by source. ``block_sizes`` has one row per shard."""
    first_slots = (np.cumsum(block_sizes, axis=1) - block_sizes).ravel()
    current_source, remaining = None, None
    for batch in batches:
        sources, counts = np.unique(batch["source"].to_numpy(), return_counts=True)
        destinations = np.empty((2, batch.num_rows), np.int64)
        for source, start, count in zip(sources, lengths_to_offsets(counts), counts):
            if source != current_source:
                current_source = source
                remaining = np.stack(matrix.destinations(source))
            destinations[:, start : start + count], remaining = (
                remaining[:, :count],
                remaining[:, count:],
            )
        block_ids, sort_keys = destinations
        shard_ids = pa.array(block_ids // block_sizes.shape[1], pa.int32())
        yield pa.record_batch(
            [*batch.columns, shard_ids, first_slots[block_ids], sort_keys],
            [*batch.column_names, "shard", "first_slot", "draw"],
        )
