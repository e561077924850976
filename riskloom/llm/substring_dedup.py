"""Remove substrings that occur in an earlier document, using sorted suffixes (based on Lee et al., 2022).

Building the Burrows-Wheeler transform column by column takes one pass per column, which suits many short texts.
Documents are therefore split into overlapping excerpts (:mod:`riskloom.llm.minimizers`), which are partitioned into
collections by anchor. Equal windows have equal anchors, so all duplicates of a window land in one collection, and
collections are indexed independently (:mod:`riskloom.llm.collection_bwt`). Adjacent suffixes in the index whose
common prefix covers a full window mark a duplicate.

Documents are shuffled once, into chunks of a few megabytes, and each chunk performs two lookups:

1. Find the anchors that occur in more than one document. Excerpts with any other anchor cannot match and are not indexed.
2. Find the windows of the remaining excerpts that occur in an earlier document.

Each chunk deduplicates its anchors and excerpts before sending requests. Excerpts with a hot anchor, one too frequent
for a single collection, are partitioned by window instead. Hashes are only used for routing; the index compares bytes.
Every stage is a pure function of its group of rows, so Spark can safely retry any task.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_groups,
)
from riskloom.llm.collection_bwt import MAX_TEXT_BYTES, build_index
from riskloom.llm.columns import named, text_or_empty
from riskloom.llm.minimizers import (
    MAX_EXCERPT_WINDOWS,
    MIN_WINDOW_BYTES,
    Excerpts,
    split_into_excerpts,
    mix64,
)
from riskloom.llm.repeats import replicate_rows
from riskloom.runtime import workspace

MIN_MATCH_BYTES = 50
CHUNK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 20_000

_CHUNKS_PER_COUNT_GROUP = 8
_CHUNKS_PER_COLLECTION = 2
_PRIVATE, _SHARED, _CROWDED = range(3)
_ID_RANGE = np.iinfo(np.int64)

_ROUTING_SCHEMA = "chunk long, address int"
_RESULT_SCHEMA = "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, copies long"


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_match_bytes: int = MIN_MATCH_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return one row per input row with its integer id, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_match_bytes`` that also occurs in a
    document with a smaller id. Matching uses the original input, and duplicates within a document are kept. Spans are
    maximal, end-exclusive byte ranges. They can split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and a null id sorts first. Rows with the same id are not deduplicated against each
    other, and a row whose duplicates would overflow a chunk is processed once. Other columns are ignored, and empty
    input returns no rows. ``chunk_bytes`` and ``crowded_anchor`` control task size and never affect the result.
    """
    max_window_bytes = MAX_TEXT_BYTES - MAX_EXCERPT_WINDOWS + 1
    if not MIN_WINDOW_BYTES <= min_match_bytes <= max_window_bytes:
        raise ValueError(
            f"min_match_bytes must be between {MIN_WINDOW_BYTES} and {max_window_bytes}"
        )
    texts = docs.select(
        named(id_col).cast("long").alias("id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    size_stats = _compute_size_stats(texts)
    has_hot_row = size_stats.most_repeated_bytes > chunk_bytes
    n_chunks = (
        math.ceil(
            (size_stats.distinct_bytes if has_hot_row else size_stats.total_bytes)
            / chunk_bytes
        )
        or 1
    )
    search = _Search(
        min_match_bytes,
        n_chunks,
        crowded_anchor,
        workspace.create_scratch_folder(docs.sparkSession),
    )
    if has_hot_row:
        distinct_df = texts.groupBy("id", "text").agg(F.count("*").alias("copies"))
        cleaned_df = replicate_rows(
            _cleaned(workspace.materialize(distinct_df, "distinct_rows"), search), "id"
        )
    else:
        cleaned_df = _cleaned(texts.withColumn("copies", F.lit(1).cast("long")), search)
    return cleaned_df.select(F.col("id").alias(id_col), "n_bytes", "removed", "kept")


def _compute_size_stats(texts: DataFrame) -> Row:
    """Return the size in bytes of all rows, of the distinct rows, and of the largest set of duplicates of one row."""
    row_bytes = F.octet_length("text").cast("long") + 8
    row_sizes_df = texts.groupBy(F.xxhash64("id", "text")).agg(
        F.sum(row_bytes).alias("in_all"), F.max(row_bytes).alias("once")
    )
    return row_sizes_df.selectExpr(
        "coalesce(sum(in_all), 0) AS total_bytes",
        "coalesce(sum(once), 0) AS distinct_bytes",
        "coalesce(max(in_all - once), 0) AS most_repeated_bytes",
    ).first()


def _cleaned(texts: DataFrame, search: "_Search") -> DataFrame:
    chunked_df = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("id", "text"), F.lit(search.n_chunks))
    )
    anchors_df = chunked_df.groupBy("chunk").applyInArrow(
        lambda rows: search.list_anchors(rows),
        f"{_ROUTING_SCHEMA}, tags array<int>, tallies array<int>",
    )
    anchor_status_df = _group_by_address(anchors_df).applyInArrow(
        lambda requests: search.judge_anchors(requests),
        f"{_ROUTING_SCHEMA}, answers array<byte>",
    )
    excerpts_df = (
        chunked_df.groupBy("chunk")
        .cogroup(anchor_status_df.groupBy("chunk"))
        .applyInArrow(
            lambda rows, responses: search.list_excerpts(rows, responses),
            f"{_ROUTING_SCHEMA}, excerpts binary, owners array<long>",
        )
    )
    duplicates_df = _group_by_address(excerpts_df).applyInArrow(
        lambda requests: search.find_repeats(requests),
        f"{_ROUTING_SCHEMA}, masks array<int>",
    )
    responses_df = anchor_status_df.unionByName(duplicates_df, allowMissingColumns=True)
    return (
        chunked_df.groupBy("chunk")
        .cogroup(responses_df.groupBy("chunk"))
        .applyInArrow(
            lambda rows, responses: search.cut(rows, responses), _RESULT_SCHEMA
        )
    )


def _group_by_address(requests_df: DataFrame) -> GroupedData:
    """Group requests by address. Groups are few and large, so they are partitioned round-robin rather than by hash."""
    n_partitions = int(
        requests_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return requests_df.repartitionById(n_partitions, "address").groupBy("address")


class _ExcerptRequests(NamedTuple):
    """A chunk's candidate duplicate excerpts and the distinct pieces to look up, sorted by address.

    A piece is either a whole excerpt or a single window of an excerpt with a hot anchor.
    """

    excerpts: Excerpts
    distinct_of_excerpt: np.ndarray
    owner_of_distinct: np.ndarray
    piece_distinct: np.ndarray
    piece_offset: np.ndarray
    piece_address: np.ndarray
    piece_rows: np.ndarray


class _Chunk:
    """The documents of one chunk, sorted so that every pass produces the same items in the same order."""

    def __init__(self, rows: pa.Table, window: int, n_chunks: int):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["id"].fill_null(_ID_RANGE.min).to_numpy()
        self.data, self.offsets = flatten_bytes(self.rows["text"].combine_chunks())
        self.excerpts = split_into_excerpts(self.data, self.offsets, window)
        self._window = window
        self._collections = math.ceil(n_chunks / _CHUNKS_PER_COLLECTION)
        # A key's high bits are the address of the task that counts the anchor; the low 32 bits identify it in that task.
        keys = (
            self.excerpts.anchor
            % np.uint64(math.ceil(n_chunks / _CHUNKS_PER_COUNT_GROUP) << 32)
        ).astype(np.int64)
        self.keys, self.key_of_excerpt = np.unique(keys, return_inverse=True)

    def questions(self, responses: pa.Table) -> _ExcerptRequests:
        status = _flatten_responses(responses, "answers")[self.key_of_excerpt]
        excerpts = Excerpts(*(field[status != _PRIVATE] for field in self.excerpts))
        codes, first_idx = _factorize_rows(
            self._padded(excerpts.start, excerpts.windows)
        )
        is_hot = status[status != _PRIVATE][first_idx] == _CROWDED
        n_windows = excerpts.windows[first_idx]
        n_pieces = np.where(is_hot, n_windows, 1)
        source_idx = np.repeat(np.arange(len(first_idx)), n_pieces)
        offset = positions_within_groups(n_pieces)
        rows = self._padded(
            excerpts.start[first_idx][source_idx] + offset,
            np.where(is_hot, 1, n_windows)[source_idx],
        )
        routing_key = excerpts.anchor[first_idx][source_idx]
        routing_key[is_hot[source_idx]] = _hash_rows(
            rows[is_hot[source_idx], : self._window]
        )
        address = (routing_key % np.uint64(self._collections)).astype(
            np.min_scalar_type(self._collections)
        )
        order = np.argsort(address, kind="stable")
        owners = _min_by_group(self.ids[excerpts.text], codes, len(first_idx))
        return _ExcerptRequests(
            excerpts,
            codes,
            owners,
            source_idx[order],
            offset[order],
            address[order],
            rows[order],
        )

    def envelopes(self, address: np.ndarray) -> tuple[dict[str, pa.Array], np.ndarray]:
        """Return the routing columns for one request per run of the sorted ``address``, and the run offsets."""
        addresses, counts = np.unique(address, return_counts=True)
        source_chunk = pa.repeat(self.rows["chunk"][0], len(addresses))
        return {
            "chunk": source_chunk,
            "address": pa.array(addresses, pa.int32()),
        }, lengths_to_offsets(counts)

    def _padded(self, start: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """Return a fixed-width row per excerpt: its bytes, zero padding, and its window count."""
        width = self._window + MAX_EXCERPT_WINDOWS
        rows = sliding_window_view(np.pad(self.data, (0, width)), width)[start]
        rows *= np.tri(MAX_EXCERPT_WINDOWS + 1, width, self._window - 2, np.uint8).take(
            n_windows, axis=0
        )
        rows[:, -1] = n_windows
        return rows


@dataclass(frozen=True)
class _Search:
    """The five search stages. Items are batched into one request per chunk and address; responses preserve their order."""

    window: int
    n_chunks: int
    crowded_anchor: int
    folder: str

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return each distinct anchor with its excerpt count, negated if it occurs in multiple documents."""
        chunk = _Chunk(rows, self.window, self.n_chunks)
        key_idx = chunk.key_of_excerpt
        text_idx = chunk.excerpts.text
        counts = np.bincount(key_idx).astype(np.int32)
        counts[
            key_idx[text_idx != _min_by_group(text_idx, key_idx, len(counts))[key_idx]]
        ] *= -1
        routing_cols, offsets = chunk.envelopes(chunk.keys >> 32)
        tags = chunk.keys.astype(np.int32)
        return pa.table(
            routing_cols
            | {
                "tags": _build_list_array(offsets, tags),
                "tallies": _build_list_array(offsets, counts),
            }
        )

    def judge_anchors(self, requests: pa.Table) -> pa.Table:
        """Classify each anchor as private to one document, shared, or hot (too frequent for one collection)."""
        anchor_idx = (
            _flatten_column(requests, "tags").dictionary_encode().indices.to_numpy()
        )
        counts = _flatten_column(requests, "tallies").to_numpy()
        status = np.where(np.bincount(anchor_idx) > 1, _SHARED, _PRIVATE).astype(
            np.int8
        )
        status[anchor_idx[counts < 0]] = _SHARED
        status[
            (status == _SHARED)
            & (np.bincount(anchor_idx, np.abs(counts)) > self.crowded_anchor)
        ] = _CROWDED
        return _build_response(requests, "tags", "answers", status[anchor_idx])

    def list_excerpts(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each distinct excerpt with a shared anchor and its owner: the chunk's first document containing it."""
        chunk = _Chunk(rows, self.window, self.n_chunks)
        requests = chunk.questions(responses)
        routing_cols, offsets = chunk.envelopes(requests.piece_address)
        excerpts = binary_array(
            requests.piece_rows.ravel(), offsets * requests.piece_rows.shape[1]
        )
        owners = _build_list_array(
            offsets, requests.owner_of_distinct[requests.piece_distinct]
        )
        return pa.table(routing_cols | {"excerpts": excerpts, "owners": owners})

    def find_repeats(self, requests: pa.Table) -> pa.Table:
        """Index one collection and return, per excerpt, a bitmask of the windows found in a document before its owner."""
        rows = flatten_bytes(requests["excerpts"].combine_chunks())[0].reshape(
            -1, self.window + MAX_EXCERPT_WINDOWS
        )
        owners = _flatten_column(requests, "owners").to_numpy()
        codes, first_idx = _factorize_rows(rows)
        earliest_owners = _find_earliest_owners(
            rows[first_idx],
            _min_by_group(owners, codes, len(first_idx)),
            self.window,
            self.folder,
        )
        masks = np.zeros(len(rows), np.int32)
        for column, first_seen in enumerate(earliest_owners):
            masks |= ((first_seen[codes] < owners) & (column < rows[:, -1])).astype(
                np.int32
            ) << column
        return _build_response(requests, "owners", "masks", masks)

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the duplicate windows from the chunk's documents."""
        chunk = _Chunk(rows, self.window, self.n_chunks)
        requests = chunk.questions(responses)
        excerpts = requests.excerpts
        codes = requests.distinct_of_excerpt
        masks = np.zeros(len(requests.owner_of_distinct), np.int64)
        np.add.at(
            masks,
            requests.piece_distinct,
            _flatten_responses(responses, "masks") << requests.piece_offset,
        )
        is_duplicate = chunk.ids[excerpts.text] > requests.owner_of_distinct[codes]
        masks = np.where(
            is_duplicate, (1 << excerpts.windows) - 1, masks[codes]
        ).astype("<u4")
        set_bits = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
        )
        return _remove_windows(
            chunk,
            excerpts.start[set_bits >> 5] + (set_bits & 31),
            excerpts.text[set_bits >> 5],
            self.window,
        )


def _find_earliest_owners(
    excerpts: np.ndarray, owners: np.ndarray, window: int, scratch_dir: str
) -> np.ndarray:
    """For each window offset in the distinct excerpts, return the smallest owner id of any excerpt with that window.

    An excerpt with a unique anchor can only match itself, so it is not indexed.
    """
    earliest_owners = np.tile(owners, (MAX_EXCERPT_WINDOWS, 1))
    anchors = split_into_excerpts(
        excerpts[:, :window].ravel(), window * np.arange(len(excerpts) + 1), window
    ).anchor
    _, anchor_idx, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    longest_first = np.argsort(excerpts[:, -1], kind="stable")[::-1]
    candidate_idx = longest_first[anchor_counts[anchor_idx[longest_first]] > 1]
    if not len(candidate_idx):
        return earliest_owners

    n_windows = excerpts[candidate_idx, -1].astype(np.int64)
    index = build_index(excerpts[candidate_idx], n_windows + window - 1, scratch_dir)
    window_id_by_entry = np.cumsum(index.common < window, dtype=np.int32)
    window_ids_by_column = {
        column: window_id_by_entry[entries[: np.count_nonzero(n_windows > column)]]
        for column, entries in index.suffix_entries()
        if column < n_windows[0]
    }
    first_seen = np.full(window_id_by_entry[-1] + 1, _ID_RANGE.max)
    for window_ids in window_ids_by_column.values():
        np.minimum.at(first_seen, window_ids, owners[candidate_idx[: len(window_ids)]])
    for column, window_ids in window_ids_by_column.items():
        earliest_owners[column, candidate_idx[: len(window_ids)]] = first_seen[
            window_ids
        ]
    return earliest_owners


def _remove_windows(
    chunk: _Chunk, start: np.ndarray, text: np.ndarray, window: int
) -> pa.Table:
    """Merge windows, which must be in text order, into spans and remove those spans from the documents."""
    is_span_start = (np.diff(start, prepend=0) > window) | (
        np.diff(text, prepend=-1) != 0
    )
    span_start = start[is_span_start]
    span_end = start[np.roll(is_span_start, -1)] + window
    text = text[is_span_start]
    run_lengths = np.diff(
        np.column_stack([span_start, span_end]).ravel(),
        prepend=0,
        append=len(chunk.data),
    )
    kept_bytes = chunk.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    span_offsets = np.searchsorted(text, np.arange(len(chunk.offsets)))
    spans = pa.StructArray.from_arrays(
        [span_start - chunk.offsets[text], span_end - chunk.offsets[text]],
        ["start", "end"],
    )
    return pa.table(
        {
            "id": chunk.rows["id"],
            "n_bytes": np.diff(chunk.offsets),
            "removed": _build_list_array(span_offsets, spans),
            "kept": binary_array(
                kept_bytes,
                chunk.offsets - lengths_to_offsets(span_end - span_start)[span_offsets],
            ),
            "copies": chunk.rows["copies"],
        }
    )


def _build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _flatten_column(table: pa.Table, column: str) -> pa.Array:
    return table[column].combine_chunks().flatten()


def _build_response(
    requests: pa.Table, request_col: str, response_col: str, values: np.ndarray
) -> pa.Table:
    offsets = lengths_to_offsets(
        requests[request_col].combine_chunks().value_lengths().to_numpy()
    )
    return requests.select(["chunk", "address"]).append_column(
        response_col, _build_list_array(offsets, values)
    )


def _flatten_responses(responses: pa.Table, response_col: str) -> np.ndarray:
    return _flatten_column(responses.sort_by("address"), response_col).to_numpy()


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows of a byte matrix. Return each row's code and the first row index for each code."""
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return codes, _min_by_group(np.arange(len(rows)), codes, len(encoded.dictionary))


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, _ID_RANGE.max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix64(hashes + column)
    return hashes
