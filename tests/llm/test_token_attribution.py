"""Tests for token attribution, using character offsets from a second tokenizer library as the reference."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.token_attribution import (
    LINE_END,
    BoundaryRule,
    count_field_tokens,
    count_section_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_dicts,
    read_sample_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def offsets_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return (
        lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).offsets, int
        )
        .reshape(-1, 2)
        .T
    )


def assert_token_attribution(
    result_df, texts, get_offsets, rule=BoundaryRule.MIDDLE, tiling=True
):
    sections_by_doc = defaultdict(list)
    for row in collect_dicts(result_df.orderBy("section")):
        sections_by_doc[row["doc_id"]].append(row)
    assert sections_by_doc.keys() == texts.keys()
    for doc_id, rows in sections_by_doc.items():
        token_starts, token_ends = get_offsets(texts[doc_id] or "")
        anchors = {
            "FIRST": token_starts,
            "MIDDLE": (token_starts + token_ends - 1) // 2,
            "LAST": token_ends - 1,
        }[rule.name]
        for row in rows:
            section_start = row["char_start"]
            section_end = row["char_end"]
            overlap = np.minimum(token_ends, section_end) - np.maximum(
                token_starts, section_start
            )
            assert row["n_tokens"] == np.sum(
                (section_start <= anchors) & (anchors < section_end)
            )
            assert row["n_crossing"] == np.sum(
                (overlap > 0) & (overlap < token_ends - token_starts)
            )
            assert row["doc_tokens"] == len(token_starts)
        if tiling:
            section_ends = [row["char_end"] for row in rows]
            assert [row["char_start"] for row in rows] + [len(texts[doc_id] or "")] == [
                0,
                *section_ends,
            ]
            assert sum(row["n_tokens"] for row in rows) == len(token_starts)


def test_sentence_token_counts_on_sample_data(spark, sample_dir, offsets_of):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert_token_attribution(
        queries.sentence_token_counts(spark, sample_dir), texts, offsets_of
    )


def test_line_token_counts_on_edge_cases(spark, offsets_of):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "one\n\n\ntwo<|endoftext|>\n"]))
    assert_token_attribution(
        count_section_tokens(create_df(spark, texts.items()), LINE_END),
        texts,
        offsets_of,
    )


@pytest.mark.parametrize("rule", BoundaryRule)
def test_custom_spans_can_split_tokens_overlap_and_leave_gaps(spark, offsets_of, rule):
    texts = {1: "understanding international 🙂 naïve", 2: "ab", 3: None, 4: "no spans"}
    spans = "array((0, 3), (3, 4), (2, 19), (19, 29), (-5, 0), (9, 7), (30, 99), (null, null), null)"
    result_df = count_section_tokens(
        create_df(spark, texts.items()), F.expr(f"if(doc_id < 4, {spans}, null)"), rule
    )
    assert_token_attribution(result_df, texts, offsets_of, rule, tiling=False)
    assert collect_sorted_tuples(
        result_df.filter("doc_id = 4"), "char_start", "char_end"
    ) == [(0, 8)]


def test_boundary_rule_assigns_token_spanning_two_fields(spark):
    docs_df = create_df(
        spark,
        [(1, "Hello", None, "world")],
        "doc_id long, title string, note string, body string",
    )

    def count_by_field(rule):
        return dict(
            collect_sorted_tuples(
                count_field_tokens(docs_df, ["note", "title", "body"], " ", rule),
                "field",
                "n_tokens",
            )
        )

    assert count_by_field(BoundaryRule.FIRST) == {"note": 1, "title": 1, "body": 0}
    assert count_by_field(BoundaryRule.LAST) == {"note": 0, "title": 1, "body": 1}


def test_handles_millions_of_repeated_characters(spark):
    docs_df = create_df(spark, [(1, " " * 2_000_000 + "x"), (2, "a" * 2_000_000)])
    assert collect_sorted_tuples(
        count_section_tokens(docs_df), "doc_id", "n_tokens"
    ) == [(1, 2_000_000), (2, 500_000)]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    counts_df = count_section_tokens(
        create_df(spark, [(1, "Hello"), (1, "Hello"), (None, "Hello world")])
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (1, 1),
        (1, 1),
        (None, 2),
    ]
    assert collect_dicts(count_section_tokens(create_df(spark, []))) == []
