"""Test Order MinHash against a reference implementation that evaluates one permutation at a time."""

import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm.order_minhash import (
    OrderMinHash,
    as_hex,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    collect_sorted_tuples,
)


def spark_hash(*parts):
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value >> 32


def compute_minhash_tuples(text, family):
    words = text.encode().split()
    occurrences = Counter()
    indexed_hashes = []
    for position in range(max(len(words) - family.kmer_words, 0) + 1):
        kmer = spark_hash(*words[position : position + family.kmer_words])
        hash_value = spark_hash(
            struct.pack("<q", kmer),
            struct.pack("<i", occurrences[kmer]),
            struct.pack("<i", family.seed),
        )
        indexed_hashes.append((position, hash_value))
        occurrences[kmer] += 1
    for origin in family.origins:
        ranked = (
            sorted(indexed_hashes, key=lambda kmer: (kmer[1] - (origin >> 32)) % 2**32)
            * family.tuple_size
        )
        yield [hash_value for _, hash_value in sorted(ranked[: family.tuple_size])]


def compute_similarity_to_first(spark, texts, family=OrderMinHash(n_signatures=512)):
    fingerprints_df = fingerprint_documents(create_df(spark, enumerate(texts)), family)
    first_fingerprint = F.lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    return [
        similarity
        for _, similarity in collect_sorted_tuples(
            fingerprints_df,
            "doc_id",
            fingerprint_similarity(F.col("fingerprint"), first_fingerprint),
        )
    ]


@pytest.mark.parametrize("family", [OrderMinHash(), OrderMinHash(1, 3, 7, seed=5)])
def test_signatures_hash_minimal_kmers_in_text_order(spark, family):
    texts = [
        "",
        "one",
        "one two",
        "a b a b a b a c",
        "x " * 64,
        generate_text(1, 257),
        generate_text(2, 700, "de"),
    ]
    expected = [
        (doc_id, list(compute_minhash_tuples(text, family)))
        for doc_id, text in enumerate(texts)
    ]
    expected_df = spark.createDataFrame(
        expected, "doc_id long, kmers array<array<long>>"
    )
    actual_df = fingerprint_documents(create_df(spark, enumerate(texts)), family)
    assert collect_sorted_tuples(
        actual_df, "doc_id", "fingerprint"
    ) == collect_sorted_tuples(
        expected_df, "doc_id", F.expr("transform(kmers, k -> hash(k))")
    )


def test_similarity_decreases_with_more_edits(spark):
    words = generate_text(3, 2_000).split()
    replacement_words = generate_text(4, 2_000).split()
    similarities = compute_similarity_to_first(
        spark,
        [
            " ".join(words[:n_unchanged] + replacement_words[n_unchanged:])
            for n_unchanged in (2_000, 1_900, 1_000, 0)
        ],
    )
    assert (
        similarities[0] == 1
        and similarities[1] > 0.7
        and 0.05 < similarities[2] < 0.2
        and similarities[3] < 0.02
    )


def test_moved_and_repeated_passages_count_as_edits(spark):
    first = generate_text(5, 1_000)
    second = generate_text(6, 1_000)
    texts = [f"{first} {second}", f"{second} {first}", f"{first} {second} " * 2]
    _, moved_similarity, repeated_similarity = compute_similarity_to_first(spark, texts)
    assert 0.4 < moved_similarity < 0.6 and repeated_similarity < 0.35
    assert (
        compute_similarity_to_first(spark, texts, OrderMinHash(tuple_size=1))[1] > 0.97
    )


def test_text_without_spaces_is_compared_by_character(spark):
    cjk_text = "".join(chr(0x4E00 + i * 7 % 5_000) for i in range(1_000))
    assert (
        0.9
        < compute_similarity_to_first(
            spark, [cjk_text, cjk_text[:500] + cjk_text[510:]]
        )[1]
        < 1
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    fingerprints_df = fingerprint_documents(
        create_df(spark, make_edge_case_rows()).selectExpr("*", "'old' AS fingerprint")
    )
    assert "Python" not in fingerprints_df._jdf.queryExecution().toString()
    hex_rows = collect_sorted_tuples(
        fingerprints_df, "text", as_hex(F.col("fingerprint"))
    )
    hex_by_text = dict(hex_rows)
    assert len(hex_rows) == len(make_edge_case_rows()) and len(set(hex_rows)) == len(
        hex_by_text
    )
    assert hex_by_text[None] == hex_by_text[""] != hex_by_text["a"]
    assert {len(bytes.fromhex(hex_string)) for hex_string in hex_by_text.values()} == {
        4 * OrderMinHash().n_signatures
    }
    assert collect_dicts(fingerprint_documents(create_df(spark, []))) == []
