"""Queries that run each corpus operator with its production parameters on a full table from an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    block_naming,
    html_extraction,
    language_id,
    mixing,
    sharding,
    simhash,
    substring_dedup,
    token_attribution,
    word_bpe,
)
from riskloom.llm.columns import text_or_empty
from riskloom.runtime import storage
from riskloom.sources.tables import get_table_file_name

LANGUAGE_FOLDS = 5
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
TRAINING_MIXTURE = mixing.Mixture(weights=(3, 1, 2), total_ratio=1.5, max_epochs=2)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(storage.join_path(data_dir, get_table_file_name(table)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (``held_out``) from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(0).alias("held_out")
    )
    models = language_id.fit_language_models(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per sentence. A token spanning two sentences is assigned by its midpoint."""
    return token_attribution.count_section_tokens(read_table(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and retained copy, ignoring ASCII case."""
    return block_naming.find_exact_duplicates(read_table(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum after a uniform shuffle into 24 shards.

    ``law`` records that shards are balanced by row count. ``grown_shard`` is null because adding a shard requires a
    full reshuffle.
    """
    text = text_or_empty("text")
    records_df = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shuffle_into_shards(records_df, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for the training mix (150% of the corpus, at most two epochs per source)."""
    plan_df = mixing.plan_mix(read_table(spark, data_dir), TRAINING_MIXTURE)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (three-word shingles) and connected component at Hamming distance <= 3."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's coverage by 50-byte substrings of earlier documents, and hash the remaining text."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count, with digests of the token ids and the decoded text."""
    return (
        word_bpe.WordBpe()
        .round_trip(read_table(spark, data_dir))
        .select("doc_id", *token_digests())
    )


def token_digests() -> list[Column]:
    """Return audit columns: the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
