"""Test data skew from one heavily duplicated row: no rows are lost and no partition gets all the duplicates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import block_naming, mixing, repeats, simhash
from riskloom.llm.columns import document_key
from riskloom.runtime import limits
from tests.llm.corpus import collect_dicts, collect_sorted_tuples
from tests.support import settings

N_ROWS, N_REPEATS = 900, 600


@pytest.fixture
def docs(spark):
    """Yield documents where two thirds share a null id and the same four-word text; the rest are unique.

    Adaptive query execution is disabled so that Spark does not split skewed partitions itself.
    """
    skewed_df = spark.range(N_ROWS, numPartitions=6).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id",
        "if(id % 3 = 0, concat_ws(' ', id, id + 1, id + 2, id + 3), 'page was not found') AS text",
        "'web' AS source",
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 6,
        limits.GROUP_ROWS.setting: 100,
    }
    with settings(spark, conf_overrides):
        yield skewed_df


def collect_with_partition_ids(df):
    return collect_dicts(df.withColumn("task", F.spark_partition_id()))


def assert_complete_and_balanced(rows):
    duplicates_by_partition = Counter(
        row["task"] for row in rows if row["doc_id"] is None
    )
    assert (len(rows), duplicates_by_partition.total()) == (N_ROWS, N_REPEATS)
    assert max(duplicates_by_partition.values()) <= N_REPEATS / 2


def test_find_exact_duplicates_handles_skew(docs, monkeypatch):
    monkeypatch.setattr(repeats, "COPIES_AT_ONCE", 7)
    rows = collect_with_partition_ids(block_naming.find_exact_duplicates(docs))
    assert_complete_and_balanced(rows)
    assert Counter(row["group_size"] for row in rows) == {
        N_REPEATS: N_REPEATS,
        1: N_ROWS - N_REPEATS,
    }


def test_assign_value_ids_handles_skew(docs):
    rows = collect_with_partition_ids(
        block_naming.assign_value_ids(
            docs.selectExpr("doc_id", "binary(text) AS value")
        )
    )
    assert_complete_and_balanced(rows)
    assert Counter(Counter(row["name"] for row in rows).values()) == {
        N_REPEATS: 1,
        1: N_ROWS - N_REPEATS,
    }


def test_find_near_duplicates_handles_skew_without_broadcasts(spark, docs):
    with settings(spark, {limits.BROADCAST_BYTES.setting: 0}):
        rows = collect_with_partition_ids(simhash.find_near_duplicates(docs))
    assert_complete_and_balanced(rows)
    assert all(row["component_id"] == row["doc_id"] for row in rows)


def test_plan_mix_handles_budget_cutoff_within_duplicates(docs):
    budget = 4 * N_ROWS + 1_802
    rows = collect_with_partition_ids(
        mixing.plan_mix(
            docs, mixing.Mixture({"web": 1}, total_ratio=budget / (4 * N_ROWS))
        )
    )
    assert_complete_and_balanced(rows)
    assert Counter(row["taken"] for row in rows) == {8: 450, 6: 1, 4: 449}
    assert {row["taken"] for row in rows if row["doc_id"] is None} == {8, 6, 4}


def test_deduplication_uses_partial_aggregation_and_is_deterministic(docs):
    docs_with_metadata = docs.withColumns(
        {
            "fetch": F.spark_partition_id(),
            "headers": F.create_map(F.lit("a"), F.lit("b")),
        }
    )
    keys = docs.select(document_key("doc_id", "text")).distinct()
    deduped_dfs = [
        repeats.select_documents_by_key(
            docs_with_metadata.sortWithinPartitions(sort_col).coalesce(n_partitions),
            keys,
            "doc_id",
            "text",
        )
        for sort_col, n_partitions in [("text", 1), ("doc_id", 6)]
    ]
    assert (
        "partial_min_by"
        in deduped_dfs[1]._jdf.queryExecution().executedPlan().toString()
    )
    first, second = (
        collect_sorted_tuples(df, "doc_id", "text", "fetch") for df in deduped_dfs
    )
    assert first == second
    assert len(first) == N_ROWS - N_REPEATS + 1
