"""Test exact deduplication against SQL and a brute-force grouping by text."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, queries_sql
from riskloom.llm.block_naming import (
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_value_ids,
)
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
    collect_sorted_tuples,
)
from tests.support import assert_same_rows, settings


def brute_force_dedup(rows, normalise=bytes.lower):
    texts = [(doc_id, normalise((text or "").encode())) for doc_id, text in rows]
    for doc_id, text in texts:
        group = [other_id for other_id, other_text in texts if other_text == text]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(text)


def test_sample_matches_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pa.Table.from_pylist(read_sample_rows(sample_dir)))
        expected = pa.table(conn.sql(queries_sql.EXACT_DUPLICATE_GROUPS))
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    result = find_exact_duplicates(
        create_df(spark, make_edge_case_rows()), block_bytes=70_000
    )
    assert collect_sorted_tuples(result, "*") == sort_rows(
        brute_force_dedup(make_edge_case_rows())
    )


def test_distinguishes_texts_by_block_content_block_order_and_length(
    spark, as_if_large
):
    texts = [
        "",
        "ab",
        "abab",
        "ababa",
        "ababab",
        "abababab",
        "abcd",
        "cdab",
        "abcdab",
        "abcdaB",
        "abcdab\x00",
    ]
    rows = list(enumerate(texts * 2 + ["abcdab"] * 20))
    result = find_exact_duplicates(
        create_df(spark, rows), fold_case=False, block_bytes=2
    )
    assert collect_sorted_tuples(result, "*") == sort_rows(
        brute_force_dedup(rows, bytes)
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_value_ids_are_consistent_across_ranges_and_batches_despite_hash_collisions(
    spark, as_if_large, monkeypatch, colliding
):
    if colliding:
        original_xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F,
            "xxhash64",
            lambda name: (
                F.length(name) * 0 if name == "value" else original_xxhash64(name)
            ),
        )
    values_df = spark.range(300).selectExpr(
        "id", "binary(string(if(id % 3 = 0, id % 7, 9))) AS value"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 16}):
        value_ids_df = assign_value_ids(values_df)
    pairs = set(
        collect_sorted_tuples(value_ids_df.join(values_df, "id"), "value", "name")
    )
    assert len(pairs) == len({value_id for _, value_id in pairs}) == 8


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = create_df(
        spark,
        [
            (1, "Same"),
            (2, "same"),
            (2, "same"),
            (3, None),
            (4, ""),
            (None, "alone"),
            (1, "other"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        [(2, "same"), (4, ""), (None, "alone"), (1, "other")]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_df(spark, [])).count() == 0
