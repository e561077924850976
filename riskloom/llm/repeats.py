"""Handle skew from rows with identical id and text, which content hashing cannot distribute across tasks.

These are usually failed downloads with a null id and no text, and can make up much of a table. They are deduplicated
before the shuffle, then replicated in bounded batches when the output needs one row per input row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    to_positional_columns,
    content_hash,
    document_key,
    restore_columns,
)

COPIES_AT_ONCE = 10_000


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs`` for each :func:`document_key` in the ``doc`` column of ``keys_df``.

    Ties between rows that differ only in other columns are broken by content hash, so reruns keep the same row.
    """
    selected_row = F.min_by(
        F.struct(*to_positional_columns(docs)), content_hash(docs)
    ).alias("row")
    deduplicated_df = docs.groupBy(document_key(id_col, text_col)).agg(selected_row)
    return (
        deduplicated_df.join(keys_df.select("doc"), "doc", "left_semi")
        .select("row.*")
        .select(*restore_columns(docs))
    )


def replicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Replicate each row ``copies`` times, repartitioning by ``key`` and batch to distribute the work across tasks."""
    batches_df = rows.withColumn(
        "to_come", F.explode(F.sequence("copies", F.lit(1), F.lit(-COPIES_AT_ONCE)))
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("to_come", F.lit(COPIES_AT_ONCE)))
    )
    return (
        batches_df.repartition(n_partitions, key, "to_come")
        .withColumn("copy", copy_index)
        .drop("copies", "to_come", "copy")
    )
