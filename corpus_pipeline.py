"""Corpus pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

Every stage takes a session, the previous stage's output and the input directory. All stages but the last
preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import block_naming, language_id, mixing, queries, simhash, word_bpe
from riskloom.runtime import workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents, then drop null, letterless and low-confidence texts.

    If no document has a language label, no language can be identified and the result is empty.
    """
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_models(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id. Null text counts as empty."""
    return block_naming.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (three-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its word budget, dropping documents with no words.

    Repeated documents keep their id. The document that completes a source's budget is truncated to fit.
    """
    return mixing.mix(docs, queries.TRAINING_MIXTURE).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids, token count, and digests of the ids and the decoded text."""
    return (
        word_bpe.WordBpe()
        .round_trip(docs)
        .select("doc_id", *queries.token_digests(), "ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents under ``sf_dir``, writing each result to the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir), name)
    return docs
