"""Detect near-duplicates using SimHash fingerprints (Charikar, 2002) of word shingles.

Documents with the same fingerprint are collapsed into one graph node. :mod:`riskloom.llm.pigeonring` finds the edges
between distinct fingerprints, and the connected components form the near-duplicate groups.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import document_key, text_or_empty
from riskloom.llm.components import connected_components
from riskloom.llm.pigeonring import find_spanning_edges
from riskloom.llm.repeats import select_documents_by_key
from riskloom.operators.lookup import join_many_to_one
from riskloom.runtime import workspace
from riskloom.runtime.measured import SizedTable

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a signed long. A bit is set if more than half of the XXH64 shingle hashes set it.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id reachable through edges with a Hamming distance of at most ``max_distance``.
    Null texts and texts with no words have fingerprint 0 and are matched normally. Null ids sort first, and duplicate
    rows get the same result. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints_df = _fingerprint_documents(docs, id_col, text_col, shingle_words)
    nodes_df = _cluster_fingerprints(fingerprints_df, max_distance)
    groups_df = nodes_df.groupBy("root").agg(
        F.min("doc")["id"].alias("first_id"), F.sum("copies").alias("members")
    )
    duplicate_groups = SizedTable.materialize(groups_df.filter("members > 1"), "groups")
    labeled_nodes_df = join_many_to_one(
        nodes_df.select("fingerprint", "root"),
        duplicate_groups,
        ["root"],
        "fingerprint",
        how="inner",
    )
    labels = SizedTable.materialize(labeled_nodes_df.drop("root"), "labels")
    return join_many_to_one(
        fingerprints_df, labels, ["fingerprint"], spread_by="serial"
    ).select(
        F.col("doc.id").alias(id_col),
        "fingerprint",
        F.nvl2("members", "first_id", "doc.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, preserving all columns."""
    nodes_df = _cluster_fingerprints(
        _fingerprint_documents(docs, id_col, text_col, shingle_words), max_distance
    )
    return select_documents_by_key(
        docs, nodes_df.groupBy("root").agg(F.min("doc").alias("doc")), id_col, text_col
    )


def _fingerprint_documents(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    """Materialize each row's ``doc``, ``fingerprint`` and ``serial``, a unique row id that is stable once written."""
    fingerprint = simhash(text_or_empty(text_col), shingle_words).alias("fingerprint")
    fingerprints_df = docs.select(document_key(id_col, text_col), fingerprint)
    return workspace.materialize(
        fingerprints_df.withColumn("serial", F.monotonically_increasing_id()),
        "fingerprints",
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the minimum ``doc``, row count (``copies``) and component ``root`` for each distinct ``fingerprint``."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies")
    )
    nodes_df = workspace.materialize(distinct_df, "distinct_fingerprints")
    roots_df = connected_components(
        find_spanning_edges(nodes_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return nodes_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = len(words) - shingle_size + 1
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
