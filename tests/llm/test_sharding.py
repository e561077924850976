"""Test exact shard sizes and the statistical distribution of the shuffle."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.sharding import (
    CommunicationMatrix,
    assign_sources,
    sample_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
    collect_sorted_tuples,
)
from tests.support import settings


def assert_exact_shards(assignments, n_shards):
    assert sorted(assignments) == sorted(
        (i % n_shards, i // n_shards) for i in range(len(assignments))
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population_counts = np.array([3, 0, 2, 4])
    n_trials = 8_000
    observed = Counter(
        tuple(sample_without_replacement(rng, population_counts, 4))
        for _ in range(n_trials)
    )
    for outcome, count in observed.items():
        expected = (
            n_trials
            * math.prod(map(math.comb, population_counts, outcome))
            / math.comb(9, 4)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_matrix_matches_row_and_column_totals_above_one_billion():
    source_sizes = np.array([7, 0, 11, 1, 5]) * 10**10
    block_sizes = np.array([8, 8, 8]) * 10**10
    matrix = np.array(
        [
            CommunicationMatrix(source_sizes, block_sizes, seed=1).row(source)
            for source in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == block_sizes
    ).all()


def test_manifest_lists_every_document_once(spark, sample_dir):
    manifest = queries.shard_manifest(spark, sample_dir)
    texts = [
        (row["doc_id"], row["text"].encode()) for row in read_sample_rows(sample_dir)
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert collect_sorted_tuples(
        manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    assert_exact_shards(collect_sorted_tuples(manifest, "shard", "slot"), 24)


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def run_shuffle(n_partitions, seed):
        sharded_df = shuffle_into_shards(
            spark.range(0, 12_001, 1, n_partitions), 4, ["id"], seed
        )
        return np.array(
            sorted(collect_sorted_tuples(sharded_df, "id", "shard", "slot"))
        )

    baseline = run_shuffle(2, seed=0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 31}):
        assert (run_shuffle(7, seed=0) == baseline).all()
    assert 0.22 < (run_shuffle(2, seed=1)[:, 1] == baseline[:, 1]).mean() < 0.28
    bin_counts, _ = np.histogramdd(baseline, bins=(5, 4, 5))
    assert ((bin_counts - 120) ** 2 / 120).sum() < 140


@pytest.mark.parametrize(
    ("rows", "n_shards"),
    [(make_edge_case_rows(), 3), (make_edge_case_rows(), 50), ([], 3)],
    ids=["odd", "few", "none"],
)
def test_assigns_unique_shard_slot_to_every_row(spark, rows, n_shards):
    docs = create_df(spark, rows).selectExpr("*", "'old' AS shard", "'web' AS source")
    sharded_df = shuffle_into_shards(docs, n_shards)
    assert collect_sorted_tuples(sharded_df, "doc_id", "text", "source") == sort_rows(
        (*row, "web") for row in rows
    )
    assert_exact_shards(collect_sorted_tuples(sharded_df, "shard", "slot"), n_shards)


def test_duplicate_key_assignments_are_independent_of_input_order(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 2 AS doc_id", "map(id, id) AS unhashable"
    )
    ascending_df, descending_df = (
        shuffle_into_shards(df.sort("id", ascending=ascending), 3)
        for ascending in (True, False)
    )
    assert collect_sorted_tuples(
        ascending_df, "id", "shard", "slot"
    ) == collect_sorted_tuples(descending_df, "id", "shard", "slot")


def test_duplicate_rows_are_assigned_independently(spark):
    duplicated_df = spark.range(400_000).selectExpr("id div 2 AS doc_id")
    assignments = shuffle_into_shards(duplicated_df, 4).toPandas().sort_values("doc_id")
    shard, slot = (
        assignments[name].to_numpy().reshape(-1, 2) for name in ("shard", "slot")
    )
    assert 0.24 < (shard[:, 0] == shard[:, 1]).mean() < 0.26
    assert abs(np.corrcoef(slot.T)[0, 1]) < 0.01


def test_source_sizes_stay_bounded_with_hot_key(spark):
    assigned_df, source_sizes = assign_sources(
        spark.range(3_000).selectExpr("if(id < 1000, 7, id) AS key"), 60, 50
    )
    assert source_sizes.max() <= 100
    assert (
        np.bincount(
            [source for (source,) in collect_sorted_tuples(assigned_df, "source")]
        ).tolist()
        == source_sizes.tolist()
    )


def test_hot_key_assignments_are_exact_and_independent_of_partitioning(spark):
    def run_shuffle(n_partitions):
        df = spark.range(0, 3_000, 1, n_partitions).selectExpr(
            "if(id < 1500, NULL, id) AS doc_id", "id % 3 AS kind"
        )
        return collect_sorted_tuples(
            shuffle_into_shards(df, 7, rows_per_task=40),
            "doc_id",
            "kind",
            "shard",
            "slot",
        )

    assignments = run_shuffle(2)
    assert assignments == run_shuffle(9)
    assert Counter(row[0] for row in assignments) == Counter(
        [None] * 1_500 + list(range(1_500, 3_000))
    )
    assert_exact_shards([row[2:] for row in assignments], 7)


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(100), 3, ["id"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert collect_sorted_tuples(
        second_shard_df, "id", "slot"
    ) == collect_sorted_tuples(sharded_df.where("shard = 1"), "id", "slot")
