"""BPE encoding and decoding via a lookup table of distinct words, for vocabularies with end-of-word markers.

Texts are split into words, each distinct word is encoded once, and the token ids are joined back by position.
Word frequencies are heavily skewed, so the join is split in two. The most frequent words, up to the broadcast limit,
use a map-side join. Only occurrences of the remaining words are shuffled, and none of those is a hot key.
Decoding joins the token ids to the broadcast vocabulary table, which has a fixed size.

The broadcast joins work on whole Arrow columns: a Spark row for every word and token costs several times as much.
"""

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from riskloom.llm import vocabularies
from riskloom.llm.batches import (
    BroadcastValue,
    split_batches_by_bytes,
    slice_by_size,
    lengths_to_offsets,
    positions_within_groups,
)
from riskloom.llm.columns import (
    to_positional_columns,
    document_key,
    named,
    restore_columns,
    text_or_empty,
)
from riskloom.runtime import limits, workspace

# Latin and Cyrillic letters, common punctuation and currency signs: NFC leaves them unchanged, and Arrow and the
# tokenizer agree on their classes and lowercase forms. Non-ASCII whitespace and the dotted capital I are excluded.
PLAIN_CHARACTERS = "!-~¡-įı-ɏЀ-ҁ‐-‧‰-⁞₠-₿"

# Preprocessing of the supported tokenizers: NFC-normalize, collapse whitespace, lowercase, and split with this pattern.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_TOKENIZER_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WORD_ROW_BYTES = "32 + octet_length(word) + 4 * size(ids)"
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class _Words(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` values, each occurrence's index (``number``), and per-text offsets."""

    distinct: pa.Array
    number: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, special_tokens: Sequence[str]) -> "_Words":
        """Split texts into words that encode the same in isolation as in context.

        The tokenizer always splits on ASCII whitespace. Segments of plain characters are also lowercased and split as
        the tokenizer would, which halves the word table; other segments are passed to the tokenizer unchanged.
        """
        split_texts = pc.ascii_split_whitespace(texts)
        segments = split_texts.flatten().dictionary_encode()
        is_passthrough = pc.match_substring_regex(
            segments.dictionary, f"[^{PLAIN_CHARACTERS}]"
        )
        for token in special_tokens:
            is_passthrough = pc.or_(
                is_passthrough, pc.match_substring(segments.dictionary, token)
            )
        lowercased = pc.if_else(
            is_passthrough, segments.dictionary, pc.utf8_lower(segments.dictionary)
        )
        to_split = pc.if_else(
            pc.or_(is_passthrough, pc.utf8_is_alpha(lowercased)), None, lowercased
        )
        delimited = pc.ascii_rtrim(
            pc.replace_substring_regex(to_split, _TOKENIZER_WORD_PATTERN, r"\0 "), " "
        )
        segment_words = pc.ascii_split_whitespace(pc.coalesce(delimited, lowercased))
        words = segment_words.flatten().dictionary_encode()
        word_idx = pa.ListArray.from_arrays(segment_words.offsets, words.indices).take(
            segments.indices
        )
        return cls(
            words.dictionary,
            word_idx.flatten().to_numpy(),
            word_idx.offsets.take(split_texts.offsets).to_numpy(),
        )

    def rows_in(self, word_table: pa.RecordBatch) -> np.ndarray:
        """Return the row index in ``word_table`` for each word occurrence, or -1 if the word is missing."""
        word_idx = (
            pc.index_in(word_table["word"], self.distinct).fill_null(-1).to_numpy()
        )
        row_idx = np.full(len(self.distinct), -1, np.int32)
        row_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        return row_idx[self.number]


class WordBpe:
    """BPE tokenizer loaded from a ``tokenizers`` file. Output matches that library's with no special tokens added."""

    def __init__(self, path: str | None = None):
        self._definition = vocabularies.read_file(path, vocabularies.WORD_BPE).decode()
        config = json.loads(self._definition)
        _require_word_level(config)
        self._special = [token["content"] for token in config["added_tokens"]]
        piece_to_id = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._pieces = pa.record_batch(
            {
                "id": pa.array(piece_to_id.values(), pa.int32()),
                "piece": list(piece_to_id),
            }
        )

    def word_table(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``."""
        definition_bc = BroadcastValue(docs.sparkSession, self._definition)
        special_tokens = self._special
        partial_counts_df = docs.select(_valid_text(text_col)).mapInArrow(
            lambda batches: _count_words(batches, special_tokens),
            "word string, count long",
        )
        counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        schema = "word string, count long, ids array<int>"
        return counts_df.mapInArrow(
            lambda batches: _encode_words(batches, definition_bc.value), schema
        )

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per input row with its id and ``ids``, the token ids of its full text.

        Null, empty or blank text has no tokens. Document ids may be null or duplicated, and duplicate rows are preserved.
        Other columns are ignored, and empty input returns no rows.
        """
        return self._encode(docs, id_col, text_col, pieces=None)

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add or replace the ``decoded`` column with each row's token pieces, joined by spaces.

        End-of-word markers and special tokens are kept. Unknown and null ids are skipped; no ids give an empty string.
        """
        pieces_bc = BroadcastValue(df.sparkSession, self._pieces)

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _join_pieces(ids[row_slice], pieces_bc.value)
                    for row_slice in _token_ranges(ids)
                ]
            )

        return df.select(
            *to_positional_columns(df), decode_ids(named(ids_col)).alias("decoded")
        ).select(*restore_columns(df, "decoded"))

    def round_trip(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Run :meth:`encode` followed by :meth:`decode`, using one Python worker per task instead of two."""
        return self._encode(
            docs, id_col, text_col, BroadcastValue(docs.sparkSession, self._pieces)
        )

    def _encode(
        self, docs: DataFrame, id_col: str, text_col: str, pieces: BroadcastValue | None
    ) -> DataFrame:
        texts_df = docs.select(document_key(id_col, text_col), _valid_text(text_col))
        special_tokens = self._special
        words_df = workspace.materialize_and_release(self.word_table(texts_df), "words")
        frequent_words, rare_words_df = _split_by_frequency(words_df)
        frequent_words_bc = BroadcastValue(docs.sparkSession, frequent_words)

        schema = StructType(
            [texts_df.schema["doc"], *StructType.fromDDL("position long, word string")]
        )
        unmatched_df = texts_df.mapInArrow(
            lambda batches: _find_rare_words(
                batches, frequent_words_bc.value, special_tokens
            ),
            schema,
        )
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))[
            "ids"
        ].alias("rare_ids")
        grouped_df = (
            unmatched_df.join(rare_words_df, "word")
            .repartition("doc")
            .groupBy("doc")
            .agg(ordered_ids)
        )
        rare_ids_df = workspace.materialize_and_release(grouped_df, "rare_ids")

        @F.arrow_udf("binary")
        def compress(values: pa.Array) -> pa.Array:
            compressor = zstandard.ZstdCompressor(level=1)
            return pa.array(
                [compressor.compress(value.as_buffer()) for value in values],
                pa.binary(),
            )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _assemble_token_ids(
                batches, frequent_words_bc.value, special_tokens
            ):
                yield (
                    batch.append_column(
                        "decoded", _join_pieces(batch["ids"], pieces.value)
                    )
                    if pieces
                    else batch
                )

        compressed_df = texts_df.select("doc", compress("text").alias("packed"))
        joined_df = compressed_df.join(rare_ids_df.hint("merge"), "doc", "left").select(
            "doc.id", "packed", "rare_ids"
        )
        result_schema = StructType.fromDDL(
            "ids array<int>, decoded string" if pieces else "ids array<int>"
        )
        return joined_df.mapInArrow(
            encode_partition, StructType([joined_df.schema["id"], *result_schema])
        ).withColumnRenamed("id", id_col)


def _require_word_level(config: dict) -> None:
    normalizers = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    split_patterns = [
        step.get("pattern")
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if (
        normalizers != _NORMALIZERS
        or split_patterns[:1] != [{"Regex": _TOKENIZER_WORD_PATTERN}]
        or config["decoder"]
    ):
        raise ValueError(
            "only lower-casing BPE tokenizers with word ends and no decoder are supported"
        )


def _valid_text(text_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_col)).alias("text")


def _split_by_frequency(words_df: DataFrame) -> tuple[pa.RecordBatch, DataFrame]:
    """The most frequent words, measured to fit the broadcast limit together, and all the others."""
    tiered_df = words_df.withColumn("tier", F.floor(8 * F.log2("count")))
    tier_sizes = sorted(
        tiered_df.groupBy("tier").agg(F.sum(F.expr(_WORD_ROW_BYTES))).collect(),
        reverse=True,
    )
    exceeds_limit = np.cumsum(
        [size for _, size in tier_sizes]
    ) > limits.BROADCAST_BYTES.of(words_df.sparkSession)
    is_frequent = F.col("tier") > (
        tier_sizes[exceeds_limit.argmax()].tier if exceeds_limit.any() else -1
    )
    frequent_words = tiered_df.filter(is_frequent).select("word", "ids").toArrow()
    columns = {
        "word": frequent_words["word"].combine_chunks(),
        "ids": frequent_words["ids"].combine_chunks().cast(_TOKEN_IDS_TYPE),
    }
    return pa.record_batch(columns), tiered_df.filter(~is_frequent).select(
        "word", "ids"
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], special_tokens: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        words = _Words.of(batch["text"], special_tokens)
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.number)}
        )


def _encode_words(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the cache: words are distinct, and each task's tokenizer would leak its cache in the reused worker.
    tokenizer.model._resize_cache(0)
    for batch in batches:
        ids = [
            tokenizer.encode(word, add_special_tokens=False).ids
            for word in batch["word"].to_pylist()
        ]
        yield batch.append_column("ids", pa.array(ids, _TOKEN_IDS_TYPE))


def _find_rare_words(
    batches: Iterator[pa.RecordBatch],
    frequent_words: pa.RecordBatch,
    special_tokens: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences of words missing from the broadcast table, numbered within each document."""
    for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        words = _Words.of(batch["text"], special_tokens)
        unmatched_idx = np.flatnonzero(words.rows_in(frequent_words) < 0)
        counts = np.diff(np.searchsorted(unmatched_idx, words.offsets))
        doc_keys = batch["doc"].take(np.repeat(np.arange(len(batch)), counts))
        rare_words = words.distinct.take(words.number[unmatched_idx])
        yield pa.record_batch(
            {
                "doc": doc_keys,
                "position": positions_within_groups(counts),
                "word": rare_words,
            }
        )


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch],
    frequent_words: pa.RecordBatch,
    special_tokens: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Assemble token ids in word order from the broadcast table, falling back to the document's next ``rare_ids`` entry."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        frames = batch["packed"].to_pylist()
        for row_slice in slice_by_size(
            np.array(list(map(zstandard.frame_content_size, frames))),
            _TEXT_BYTES_PER_BATCH,
        ):
            words = _Words.of(
                pa.array(map(decompressor.decompress, frames[row_slice]), pa.string()),
                special_tokens,
            )
            row_idx = words.rows_in(frequent_words)
            rare_ids = batch["rare_ids"][row_slice].flatten().cast(_TOKEN_IDS_TYPE)
            row_idx[row_idx < 0] = len(frequent_words) + np.arange(len(rare_ids))
            ids = pa.concat_arrays([frequent_words["ids"], rare_ids]).take(row_idx)
            ids_by_doc = pa.ListArray.from_arrays(
                ids.offsets.take(words.offsets), ids.values
            )
            encoded = pa.record_batch({"id": batch["id"][row_slice], "ids": ids_by_doc})
            yield from (
                encoded[output_slice] for output_slice in _token_ranges(ids_by_doc)
            )
            pa.default_memory_pool().release_unused()


def _token_ranges(ids: pa.ListArray) -> Iterator[slice]:
    return slice_by_size(ids.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_BATCH)


def _join_pieces(ids: pa.ListArray, pieces: pa.RecordBatch) -> pa.Array:
    row_idx = pc.index_in(ids.flatten(), pieces["id"])
    cumulative_matches = lengths_to_offsets(
        row_idx.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = cumulative_matches[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ].astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces["piece"].take(row_idx.drop_null())),
        " ",
    )
