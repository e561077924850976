"""Test substring deduplication against a brute-force window lookup, and the BWT index against a naive suffix sort."""

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries, substring_dedup
from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.collection_bwt import build_index
from riskloom.llm.minimizers import split_into_excerpts
from riskloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    sha256,
    collect_sorted_tuples,
)


def brute_force_dedup(rows, window):
    texts = [
        (doc_id, float("-inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(texts, key=lambda text: text[1]):
        for start in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[start : start + window], rank)
    for doc_id, rank, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removed_mask[start : start + window] = True
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_mask.tolist().__getitem__
            )
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, window=50, **options):
    result = remove_repeated_passages(
        create_df(spark, rows), min_match_bytes=window, **options
    )
    assert collect_sorted_tuples(result, "*") == sort_rows(
        brute_force_dedup(rows, window)
    )


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=9),
        min_size=1,
        max_size=7,
    ),
    block=st.sampled_from([3, 8, 1000]),
)
def test_index_matches_naive_suffix_sort(tmp_path_factory, texts, block):
    texts = sorted(texts, key=len, reverse=True)
    matrix = np.array([text + [0] * (9 - len(text)) for text in texts], np.uint8)
    index_dir = tmp_path_factory.mktemp("index")
    index = build_index(matrix, np.array(list(map(len, texts))), str(index_dir), block)

    suffixes = sorted(
        (text[pos:], text_id, pos)
        for text_id, text in enumerate(texts)
        for pos in range(len(text) + 1)
    )
    assert index.transform.tolist() == [
        texts[text_id][pos - 1] if pos else 0 for _, text_id, pos in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert index.common.tolist() == [0, *lcp_lengths]
    for column, entries in index.suffix_entries():
        assert [suffixes[entry][1:] for entry in entries] == [
            (text_id, column) for text_id in range(len(entries))
        ]
    assert not list(index_dir.iterdir())


@pytest.mark.parametrize("window", [8, 50, 200])
def test_excerpts_cover_each_window_once_and_equal_windows_share_an_anchor(window):
    texts = [
        text.encode()
        for text in (
            "",
            generate_text(1, 6_000),
            "short",
            "x" * 70_000,
            generate_text(1, 900)[7:],
            "",
        )
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    excerpts = split_into_excerpts(np.frombuffer(data, np.uint8), offsets, window)
    anchors, starts = {}, []
    for _, start, count, anchor in zip(*excerpts):
        starts += range(start, start + count)
        assert all(
            anchors.setdefault(data[pos : pos + window], anchor) == anchor
            for pos in starts[-count:]
        )
    assert starts == [
        pos
        for text_start, text_end in zip(offsets, offsets[1:])
        for pos in range(text_start, text_end - window + 1)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)], 50
    )
    digests = [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in expected
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, sample_dir), "*"
    ) == sort_rows(digests)


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_rows())


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = generate_text(5, 40)[:50]
    texts = [
        f"A{passage}B{passage}",
        f"C{passage[:49]}D",
        passage[:25],
        passage[25:],
        f"E{passage}F",
    ]
    rows = enumerate(texts, start=1)
    result = remove_repeated_passages(create_df(spark, rows)).filter(
        "size(removed) > 0"
    )
    assert collect_sorted_tuples(result, "doc_id", "kept") == [(5, b"EF")]


@pytest.mark.parametrize(
    ("window", "crowded_anchor"), [(50, 1_000), (50, 3), (9, 10), (120, 1)]
)
def test_matches_brute_force_with_many_chunks_and_skewed_anchors(
    spark, as_if_large, window, crowded_anchor
):
    rng = random.Random(window)
    source_text = generate_text(6, 300, "de")
    fragments = [
        [
            source_text[(start := rng.randrange(2_000)) : start + rng.randrange(200)]
            for _ in range(3)
        ]
        for _ in range(60)
    ]
    rows = list(
        zip(
            rng.sample(range(1_000), 90),
            [
                *map("".join, fragments),
                *[source_text[:400]] * 28,
                "ab" * 200,
                "ba" * 90,
            ],
        )
    )
    assert_matches_brute_force(
        spark, rows, window, chunk_bytes=2_000, crowded_anchor=crowded_anchor
    )


def test_duplicate_rows_are_searched_once_and_all_returned(spark, monkeypatch):
    searched_row_counts = []
    original_cleaned = substring_dedup._cleaned

    def count_and_clean(texts, search):
        searched_row_counts.append(texts.count())
        return original_cleaned(texts, search)

    monkeypatch.setattr(substring_dedup, "_cleaned", count_and_clean)
    passage = generate_text(7, 20)
    rows = [
        (1, passage[:70]),
        *[(2, passage)] * 20_001,
        (3, passage[30:]),
        (None, None),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, chunk_bytes=2_000)
    assert searched_row_counts == [4]


def test_handles_empty_input_and_rejects_out_of_range_window(spark):
    assert_matches_brute_force(spark, [])
    with pytest.raises(ValueError, match="min_match_bytes"):
        remove_repeated_passages(create_df(spark, []), min_match_bytes=4)
