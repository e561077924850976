"""Language identification with segmentation-marginalised unigram models (after Kudo, 2018).

Each language has its own distribution over the pieces of a fixed, public subword vocabulary. The likelihood of a text
is summed over all segmentations using the forward algorithm. Pieces never cross word boundaries, so the sum
factorises by word and each distinct word is scored once per batch. The probabilities are fitted by
expectation-maximisation (EM) over a table of word counts.

An additional uniform model represents all languages not seen in training.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import vocabularies
from riskloom.llm.batches import (
    BroadcastValue,
    split_batches_by_bytes,
    slice_by_size,
    byte_lengths,
)
from riskloom.llm.columns import (
    to_positional_columns,
    named,
    restore_columns,
    text_or_empty,
)
from riskloom.llm.lattice import Lattice, PieceTrie
from riskloom.runtime import workspace

UNDETERMINED = "und"
MIN_SCORE = 0.65
MAX_LANGUAGES = 500

# Smoothing weight of the distribution pooled across all languages, so that no piece has zero probability.
POOLED_WEIGHT = 0.02

# Keep this prior small so that a single unusual word does not classify a short text as an unknown language.
UNKNOWN_LANGUAGE_PRIOR = 1e-9

_NEUTRAL_CHARACTERS = string.punctuation + string.digits
_TEXT_BYTES_PER_BATCH = 16 << 20
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models over a shared vocabulary. ``log_probabilities`` has shape ``(n_pieces, n_languages)``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie


def fit_language_models(
    labelled_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    vocabulary_path: str | None = None,
    documents_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModels:
    """Fit one model per language in ``labelled_df``, ignoring rows with a null language or text.

    Languages with more than ``documents_per_language`` documents are downsampled by hash to about that size; priors
    use the full counts. If there are no valid rows, the result contains no languages. Only languages x pieces values
    are collected to the driver. More than :data:`MAX_LANGUAGES` distinct labels raises ``ValueError``, since that
    suggests the wrong column was passed.
    """
    pieces = vocabularies.read_pieces(
        vocabulary_path, vocabularies.MULTILINGUAL_BYTE_BPE
    )
    valid_df = labelled_df.filter(
        named(language_col).isNotNull() & named(text_col).isNotNull()
    )
    examples_df = valid_df.select(
        named(language_col).cast("string").alias("label"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
        F.xxhash64(named(id_col), named(text_col)).alias("draw"),
    )
    counts_by_language = dict(
        sorted(examples_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(counts_by_language) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_col} has more than {MAX_LANGUAGES} distinct values"
        )
    counts = np.array(list(counts_by_language.values()), np.int64)
    uniform_log_probs = np.full((len(pieces), len(counts)), -np.log(len(pieces)))
    models = LanguageModels(
        list(counts_by_language),
        np.log(counts / max(counts.sum(), 1)),
        uniform_log_probs,
        PieceTrie.of(pieces),
    )
    if not counts_by_language:
        return models

    indexed_df = examples_df.withColumn(
        "language", F.array_position(F.lit(models.languages), F.col("label")) - 1
    )
    doc_count = F.get(F.lit(counts), F.col("language").cast("int"))
    sample_df = indexed_df.filter(
        F.pmod("draw", doc_count) < documents_per_language
    ).select("language", "text")
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "language long, word string, count long"
    )
    word_counts_df = workspace.materialize(
        partial_counts_df.groupBy("language", "word").agg(
            F.sum("count").alias("count")
        ),
        "words",
    )
    for _ in range(iterations):
        models = _run_em_step(word_counts_df, models)
    return models


def identify_languages(
    docs_df: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``familiarity`` columns.

    ``familiarity`` is the probability that the text is in a known language, and ``score`` is the probability of
    ``lang_pred`` given that it is.

    Predictions depend only on the full text, so identical texts get identical results; ties are broken by language
    name. Null texts and texts without letters get ``und`` with both probabilities set to 0, as do all texts if
    ``models`` has no languages. Case is ignored, as are leading and trailing digits and punctuation in each word.
    An empty input produces an empty output.
    """
    broadcast_models = BroadcastValue(docs_df.sparkSession, models)

    @F.arrow_udf("lang_pred string, score double, familiarity double")
    def classify_udf(texts: pa.Array) -> pa.Array:
        row_slices = slice_by_size(byte_lengths(texts), _TEXT_BYTES_PER_BATCH)
        return pa.concat_arrays(
            [
                _classify(texts[row_slice], broadcast_models.value)
                for row_slice in row_slices
            ]
        )

    predictions_df = docs_df.select(
        *to_positional_columns(docs_df),
        classify_udf(F.make_valid_utf8(text_or_empty(text_col))).alias("verdict"),
    )
    return predictions_df.select("*", "verdict.*").select(
        *restore_columns(docs_df, "lang_pred", "score", "familiarity")
    )


def filter_by_language_score(
    docs_df: DataFrame,
    models: LanguageModels,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the input rows, unchanged, that have an identified language and ``score * familiarity >= min_score``."""
    scored_df = identify_languages(
        docs_df.select(*to_positional_columns(docs_df), named(text_col).alias("text")),
        models,
    )
    meets_threshold = F.col("score") * F.col("familiarity") >= min_score
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & meets_threshold
    ).select(*restore_columns(docs_df))


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct normalised words, prefixed with a space, and each occurrence's text and word indices."""
    tokens = pc.ascii_split_whitespace(texts)
    raw_words = tokens.flatten().dictionary_encode()
    clean_words = pc.utf8_lower(
        pc.ascii_trim(raw_words.dictionary, _NEUTRAL_CHARACTERS)
    )
    encoded_words = pc.if_else(
        pc.equal(clean_words, ""), None, clean_words
    ).dictionary_encode()
    word_idx = encoded_words.indices.fill_null(-1).to_numpy()[
        raw_words.indices.to_numpy()
    ]
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
    )
    return (
        pc.binary_replace_slice(encoded_words.dictionary, 0, 0, " "),
        text_idx[word_idx >= 0],
        word_idx[word_idx >= 0],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        for language in batch["language"].unique():
            words, _, word_idx = _extract_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = np.bincount(word_idx)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(words)),
                    "word": words,
                    "count": counts,
                }
            )


def _run_em_step(word_counts_df: DataFrame, models: LanguageModels) -> LanguageModels:
    """Run one EM iteration: sum the expected piece counts over all words, then re-estimate the probabilities."""
    broadcast_models = BroadcastValue(word_counts_df.sparkSession, models)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_models = broadcast_models.value
        log_weights = current_models.log_probabilities.ravel()
        expected_counts = np.zeros_like(log_weights)
        for batch in split_batches_by_bytes(batches, "word", _LATTICE_CELLS):
            lattice = Lattice(current_models.trie, batch["word"])
            flat_idx = (
                lattice.piece * len(current_models.languages)
                + batch["language"].to_numpy()[lattice.word]
            )
            np.add.at(
                expected_counts,
                flat_idx,
                lattice.edge_posteriors(log_weights[flat_idx])
                * batch["count"].to_numpy()[lattice.word],
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    expected_counts = np.zeros_like(models.log_probabilities)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    pooled_counts = expected_counts.sum(axis=1, keepdims=True) + 1
    smoothed_probs = (1 - POOLED_WEIGHT) * expected_counts / np.maximum(
        expected_counts.sum(axis=0), 1
    ) + POOLED_WEIGHT * pooled_counts / pooled_counts.sum()
    return LanguageModels(
        models.languages,
        models.log_priors,
        np.log(smoothed_probs / smoothed_probs.sum(axis=0)),
        models.trie,
    )


def _classify(texts: pa.Array, models: LanguageModels) -> pa.StructArray:
    lang_pred = np.full(len(texts), UNDETERMINED, object)
    score, familiarity = np.zeros((2, len(texts)))
    if models.languages:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        log_joint = (
            np.append(models.log_priors, np.log(UNKNOWN_LANGUAGE_PRIOR))
            + _log_likelihoods(texts, models)[has_letters]
        )
        log_known = log_joint[:, :-1]
        log_unknown = log_joint[:, -1]
        log_known_total = np.logaddexp.reduce(log_known, axis=1)
        lang_pred[has_letters] = np.array(models.languages, object)[
            log_known.argmax(axis=1)
        ]
        score[has_letters] = 1 / np.exp(
            log_known - log_known.max(axis=1, keepdims=True)
        ).sum(axis=1)
        familiarity[has_letters] = np.exp(
            log_known_total - np.logaddexp(log_known_total, log_unknown)
        )
    fields = {
        "lang_pred": pa.array(lang_pred, pa.string()),
        "score": score,
        "familiarity": familiarity,
    }
    return pa.record_batch(fields).to_struct_array()


def _log_likelihoods(texts: pa.Array, models: LanguageModels) -> np.ndarray:
    """Return log-likelihoods of shape ``(n_texts, n_languages + 1)``. The last column is for unknown languages."""
    words, text_idx, word_idx = _extract_words(texts)
    n_pieces = len(models.log_probabilities)
    log_weights = np.column_stack(
        [models.log_probabilities, np.full(n_pieces, -np.log(n_pieces))]
    )
    word_scores = np.empty((log_weights.shape[1], len(words)), np.float32)
    for word_slice in slice_by_size(
        byte_lengths(words), _LATTICE_CELLS // len(word_scores)
    ):
        word_scores[:, word_slice] = (
            Lattice(models.trie, words[word_slice]).log_likelihoods(log_weights).T
        )
    return np.column_stack(
        [np.bincount(text_idx, scores[word_idx], len(texts)) for scores in word_scores]
    )
