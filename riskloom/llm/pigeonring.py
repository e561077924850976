"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of segments. If two fingerprints are within the distance, there is a starting segment
from which every chain of consecutive segments differs by at most its proportional share of that distance.

Chains are used for both bucketing and filtering. A bucket key is a chain's bits with one small cell masked out per
allowed difference, so matching fingerprints share a key under at least one mask. Within a bucket, longer chains
prune candidate pairs before the full distance is computed. Bucketing starts with two-segment chains, and members of
hot buckets are rebucketed by the next longer chain. A bucket keyed on the full ring is limited by the number of values
its masked bits can take (4,096 at distance 3), so bucket sizes are bounded and no match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slice_by_size, positions_within_groups
from riskloom.llm.components import EDGE_SCHEMA, UnionFind
from riskloom.operators.lookup import join_many_to_one
from riskloom.runtime import workspace
from riskloom.runtime.measured import SizedTable

CELLS_PER_SEGMENT = 4
HOT_BUCKET_THRESHOLD = 1024
_MEMBERS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Ring:
    """A ring of ``max_distance + 1`` segments, sized so that a chain's first segment must match exactly."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= CELLS_PER_SEGMENT:
            raise ValueError(f"max_distance must be between 0 and {CELLS_PER_SEGMENT}")

    @property
    def segments(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def cells(self, start: int, length: int) -> list[int]:
        """Return the bitmask of each cell in a chain, in chain order."""
        n_cells = self.segments * CELLS_PER_SEGMENT
        indices = (
            (start * CELLS_PER_SEGMENT + offset) % n_cells
            for offset in range(length * CELLS_PER_SEGMENT)
        )
        return [
            (1 << 64 * (index + 1) // n_cells) - (1 << 64 * index // n_cells)
            for index in indices
        ]

    def key_masks(self, start: int, length: int) -> list[int]:
        """Return every chain bitmask that clears ``budget(length)`` cells without exceeding any prefix's budget."""
        cells = self.cells(start, length)
        return [
            _to_signed_int64(sum(cells) - sum(cells[cell] for cell in masked_cells))
            for masked_cells in combinations(range(len(cells)), self.budget(length))
            if all(
                n_masked <= self.budget(cell // CELLS_PER_SEGMENT + 1)
                for n_masked, cell in enumerate(masked_cells, 1)
            )
        ]

    def chain_masks(self, length: int) -> np.ndarray:
        """Return the bitmask of the ``length``-segment chain for each starting segment."""
        return np.array(
            [sum(self.cells(start, length)) for start in range(self.segments)],
            np.uint64,
        )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return spanning edges for the graph of distinct ``fingerprint`` pairs within ``max_distance``.

    Each bucket emits a spanning forest of its matches instead of all pairs, which preserves the connected components.
    Buckets larger than ``hot_bucket_threshold`` are split by a longer chain; this does not affect the components.
    """
    ring = Ring(max_distance)
    bucket_keys = ["start", "key"]
    pending_df = fingerprints_df.select(
        "fingerprint", F.explode(F.lit(list(range(ring.segments)))).alias("start")
    )
    bucketed_dfs = []
    for length in range(min(2, ring.segments), ring.segments + 1):
        members_df = _assign_buckets(pending_df, ring, length)
        hot_counts_df = (
            members_df.groupBy(*bucket_keys)
            .count()
            .filter(F.col("count") > hot_bucket_threshold)
        )
        hot_buckets = (
            SizedTable.materialize(hot_counts_df, "crowded_buckets")
            if length < ring.segments
            else None
        )
        if hot_buckets is None or not hot_buckets.row_count:
            bucketed_dfs.append(members_df)
            break
        bucketed_dfs.append(
            join_many_to_one(
                members_df,
                hot_buckets,
                bucket_keys,
                spread_by="fingerprint",
                how="left_anti",
            )
        )
        hot_members_df = join_many_to_one(
            members_df,
            hot_buckets,
            bucket_keys,
            spread_by="fingerprint",
            how="left_semi",
        )
        pending_df = workspace.materialize(
            hot_members_df.select("fingerprint", "start").distinct(), "crowded_members"
        )
    grouped = reduce(DataFrame.unionByName, bucketed_dfs).groupBy(*bucket_keys)
    buckets_df = grouped.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    edges_df = buckets_df.select("start", "members").mapInArrow(
        lambda batches: _build_bucket_edges(batches, ring), EDGE_SCHEMA
    )
    # Materialize because a retried task may produce a different spanning forest, and a shuffle could mix the two.
    return workspace.materialize(edges_df, "bucket_links")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _assign_buckets(pending_df: DataFrame, ring: Ring, length: int) -> DataFrame:
    masks = F.array(
        *(
            F.lit(np.array(ring.key_masks(start, length), np.int64))
            for start in range(ring.segments)
        )
    )
    masked_df = pending_df.withColumn("mask", F.explode(F.get(masks, "start")))
    return masked_df.selectExpr(
        "start", "xxhash64(mask, fingerprint & mask) AS key", "fingerprint"
    )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    chain_filters = [
        (ring.chain_masks(length), ring.budget(length))
        for length in range(2, ring.segments)
    ]
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        for row_slice in slice_by_size(bucket_sizes, _MEMBERS_PER_BATCH):
            members = batch["members"][row_slice].flatten().to_numpy()
            bits = members.view(np.uint64)
            union_find = UnionFind(members)
            start_segments = np.repeat(
                batch["start"][row_slice].to_numpy(), bucket_sizes[row_slice]
            )
            positions = positions_within_groups(bucket_sizes[row_slice])
            right_indices = np.arange(len(members))
            for offset in range(1, bucket_sizes[row_slice].max()):
                candidates = right_indices = right_indices[
                    positions[right_indices] >= offset
                ]
                diff_bits = bits[right_indices] ^ bits[right_indices - offset]
                for masks, budget in chain_filters:
                    within_budget = (
                        np.bitwise_count(diff_bits & masks[start_segments[candidates]])
                        <= budget
                    )
                    candidates = candidates[within_budget]
                    diff_bits = diff_bits[within_budget]
                matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
                union_find.unite(matches, matches - offset)
            yield union_find.links()
