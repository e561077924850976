"""Tests for WordBpe encoding and decoding, using the tokenizers library on full texts as the reference."""

import os
import re

import pytest
from tokenizers import Tokenizer

from riskloom.llm import queries, vocabularies
from riskloom.llm.word_bpe import PLAIN_CHARACTERS, WordBpe
from riskloom.runtime import limits
from tests.llm.corpus import (
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_dicts,
    read_sample_rows,
    sha256,
    collect_sorted_tuples,
)
from tests.support import settings

EDGE_CASE_TEXTS = [
    "It's we'LL they've don't ''s !'d 'x 3.14 ½²",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ ﬁ Å",
    "é ́e  　wide​ 각 ﻿",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(vocabularies.read_file(None, vocabularies.WORD_BPE))


def encode_and_decode(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_library(spark, reference_tokenizer, rows):
    tokenizer = WordBpe()
    assert collect_sorted_tuples(
        tokenizer.decode(tokenizer.encode(create_df(spark, rows))), "*"
    ) == sort_rows(encode_and_decode(reference_tokenizer, rows))


def test_round_trip_matches_library_on_sample_data(spark, sample_dir, library):
    round_trips = encode_and_decode(
        library, [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    )
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in round_trips
    ]
    assert collect_sorted_tuples(
        queries.token_round_trip(spark, sample_dir), "*"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 20_000, 1 << 25],
    ids=["no word", "frequent words", "all words"],
)
def test_edge_cases_match_library_across_broadcast_limits(
    spark, library, as_if_large, broadcast_bytes
):
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}
    with settings(
        spark, {limits.BROADCAST_BYTES.setting: broadcast_bytes} | small_batch_conf
    ):
        assert_matches_library(
            spark, library, [*make_edge_case_rows(), *enumerate(EDGE_CASE_TEXTS)]
        )


def test_splitting_matches_library_for_all_plain_characters(spark, library):
    plain_chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(0x3000))))
    assert_matches_library(
        spark,
        library,
        [(ord(c), f"{c}a{c}{c}b {c}1{c}!{c}? '{c} {c}'s{c}") for c in plain_chars],
    )


def test_decode_skips_invalid_token_ids_and_preserves_other_columns(spark):
    rows = [(1, [49406, -1, 320, None, 10**6]), (2, []), (3, None)]
    decoded_df = WordBpe().decode(
        spark.createDataFrame(rows, "position int, id array<int>"), "id"
    )
    assert collect_sorted_tuples(decoded_df, "*") == [
        (*rows[0], "<|startoftext|> a</w>"),
        (*rows[1], ""),
        (*rows[2], ""),
    ]


def test_handles_empty_input(spark):
    assert collect_dicts(WordBpe().decode(WordBpe().encode(create_df(spark, [])))) == []


def test_rejects_tokenizers_with_spaces_in_tokens():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(
            os.path.join(
                os.environ[vocabularies.TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json"
            )
        )
