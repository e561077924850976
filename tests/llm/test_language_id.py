"""Test the lattice against brute-force segmentation, and the language models against held-out labels."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.language_id import (
    fit_language_models,
    identify_languages,
    filter_by_language_score,
)
from riskloom.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import (
    SYLLABLES,
    create_df,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
    read_sample_rows,
    collect_sorted_tuples,
    write_documents,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbab"]
WORDS = [b"a", b"abab", b"bbababa", b"bb"]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(90, None, "xx"), (91, generate_text(91, 80), None), (None, "", "en")]
    return fit_language_models(
        create_df(spark, rows, LABELLED_SCHEMA), documents_per_language=12
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    expected = [
        sum(
            probabilities[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word)
        )
        for word in WORDS
    ]
    log_likelihoods = Lattice(PieceTrie.of(PIECES), pa.array(WORDS)).log_likelihoods(
        np.log(probabilities)
    )
    np.testing.assert_allclose(np.exp(log_likelihoods), expected)


def test_expected_piece_counts_match_brute_force():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    expected = np.zeros(len(PIECES))
    for word in WORDS:
        total = sum(
            probabilities[segmentation].prod()
            for segmentation in enumerate_segmentations(word)
        )
        for segmentation in enumerate_segmentations(word):
            np.add.at(
                expected, segmentation, probabilities[segmentation].prod() / total
            )
    lattice = Lattice(PieceTrie.of(PIECES), pa.array(WORDS))
    posteriors = lattice.edge_posteriors(np.log(probabilities)[lattice.piece])
    np.testing.assert_allclose(np.bincount(lattice.piece, posteriors), expected)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_sample_rows(sample_dir)
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        row | {"lang": "leaked"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    predictions = collect_dicts(
        queries.language_predictions(spark, write_documents(tmp_path, masked_rows))
    )
    held_out = {
        row["doc_id"]: row["lang_pred"] for row in predictions if row["held_out"]
    }
    assert len(predictions) == len(rows) and held_out.keys() == true_labels.keys()
    assert "leaked" not in held_out.values()
    assert (
        np.mean([held_out[doc_id] == true_labels[doc_id] for doc_id in true_labels])
        > 0.97
    )


def test_handles_edge_case_rows(spark, models):
    predictions = collect_dicts(
        identify_languages(
            create_df(spark, make_edge_case_rows()).selectExpr("*", "'old' AS score"),
            models,
        )
    )
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_prediction_uses_full_text_and_ignores_case(spark, models):
    text = (
        generate_text(200, 2_000, "de") + " " + generate_text(201, 6_000, "es").upper()
    )
    assert collect_sorted_tuples(
        identify_languages(create_df(spark, [(1, text)]), models), "lang_pred"
    ) == [("es",)]


def test_filter_drops_only_unidentified_documents(spark, models):
    docs = create_df(
        spark,
        [
            (1, generate_text(300, 20)),
            (2, "404 500"),
            (3, None),
            (4, generate_text(301, 20, "de")),
        ],
    )
    filtered_df = filter_by_language_score(docs, models)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), (4,)]


def test_filter_drops_languages_unseen_in_training(spark, models):
    unseen_language_texts = [
        "日本語のテキスト、空白なし。" * 9,
        "Это предложение написано по-русски. " * 9,
    ]
    docs = create_df(
        spark,
        enumerate(
            [
                f"{generate_text(302, 200)} {unseen_language_texts[1][:35]}",
                "the",
                *unseen_language_texts,
            ]
        ),
    )
    english_biased_models = replace(models, log_priors=np.log([0.1, 0.8, 0.1]))
    assert collect_sorted_tuples(
        filter_by_language_score(docs, english_biased_models), "doc_id"
    ) == [(0,), (1,)]


def test_handles_empty_training_set_and_empty_input(spark, models):
    untrained_models = fit_language_models(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(create_df(spark, [(1, "words")]), untrained_models),
        "lang_pred",
    ) == [("und",)]
    assert collect_dicts(identify_languages(create_df(spark, []), models)) == []
