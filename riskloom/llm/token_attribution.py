"""Count tokens per section or field using token offset mapping.

Encoding the parts of a document separately gives counts that do not add up to the model's input, because tokens
can cross section boundaries. Instead, each document is encoded once, every token is mapped to its character span, and
the spans are matched to sections with an interval join. Both sides are sorted and belong to one document, so the join
is a binary search within the task and needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm import vocabularies
from riskloom.llm.batches import (
    BroadcastValue,
    split_batches_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_groups,
)
from riskloom.llm.columns import named, text_or_empty

SENTENCE_END = re.compile(r"(?:[.!?]\s|\n)\s*")
LINE_END = re.compile(r"\n")

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_COUNTS_SCHEMA = "section long, char_start long, char_end long, n_tokens long, n_crossing long, doc_tokens long"
_TEXT_BYTES_PER_BATCH = 1 << 20


class BoundaryRule(Enum):
    """Which character of a token determines the section it is assigned to."""

    FIRST = 0.0
    MIDDLE = 0.5
    LAST = 1.0

    def anchors(self, first_char: np.ndarray, last_char: np.ndarray) -> np.ndarray:
        """Return the character offset that determines each token's section. Midpoints are rounded down."""
        return first_char + ((last_char - first_char) * self.value).astype(np.int64)


def count_section_tokens(
    docs: DataFrame,
    sections: re.Pattern | Column = SENTENCE_END,
    rule: BoundaryRule = BoundaryRule.MIDDLE,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Return one row per section with the id, ``section``, ``char_start``, ``char_end`` and three token counts.

    ``sections`` is either a pattern, where a new section starts after each match, or an array column of end-exclusive
    (start, end) structs in code points. ``n_tokens`` counts the tokens that ``rule`` assigns to the section,
    ``n_crossing`` those that partially overlap it, and ``doc_tokens`` those of the whole text. If the sections partition
    the text, their ``n_tokens`` sum to ``doc_tokens``. Special tokens are treated as ordinary text.

    Explicit spans may overlap or leave gaps; they are clipped to the text, and null bounds default to its start and end.
    A row without spans gets one covering the whole text. Null or empty text yields one empty section. Rows are processed
    independently, even with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    text = F.make_valid_utf8(text_or_empty(text_col))
    return _attribute_tokens(
        docs, text, sections, rule, id_col, vocabulary_path
    ).withColumnRenamed("id", id_col)


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: BoundaryRule = BoundaryRule.MIDDLE,
    id_col: str = "doc_id",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Like :func:`count_section_tokens`, for columns concatenated into one text; ``field`` names each section.

    A separator counts towards the preceding field, and null fields are treated as empty.
    """
    field_texts = [F.make_valid_utf8(text_or_empty(field)) for field in fields]
    offsets = [F.lit(0)]
    for field_text in field_texts:
        offsets.append(offsets[-1] + F.length(field_text) + len(separator))
    spans = F.array(
        *(
            F.struct(start.alias("start"), end.alias("end"))
            for start, end in zip(offsets, offsets[1:])
        )
    )
    counts_df = _attribute_tokens(
        records,
        F.concat_ws(separator, *field_texts),
        spans,
        rule,
        id_col,
        vocabulary_path,
    )
    field = F.get(F.lit(list(fields)), F.col("section").cast("int"))
    return counts_df.withColumn("field", field).withColumnRenamed("id", id_col)


def _attribute_tokens(
    docs: DataFrame,
    text: Column,
    sections: re.Pattern | Column,
    rule: BoundaryRule,
    id_col: str,
    vocabulary_path: str | None,
) -> DataFrame:
    vocabulary_bc = BroadcastValue(
        docs.sparkSession,
        vocabularies.read_pieces(vocabulary_path, vocabularies.BYTE_BPE),
    )
    boundary = sections if isinstance(sections, re.Pattern) else None
    spans = F.lit(None) if boundary else sections
    input_df = docs.select(
        named(id_col).alias("id"),
        text.alias("text"),
        spans.cast(_SPANS_TYPE).alias("spans"),
    )

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = _Tokenizer(vocabulary_bc.value)
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            yield _attribute_batch(batch, tokenizer, boundary, rule)

    return input_df.mapInArrow(
        attribute_partition,
        StructType([input_df.schema["id"], *StructType.fromDDL(_COUNTS_SCHEMA)]),
    )


class _Tokenizer:
    """Byte-level BPE tokenizer. Tokens cover each byte exactly once, so offsets can be derived from their lengths."""

    def __init__(self, pieces: list[bytes]):
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        split_pattern = vocabularies.BYTE_BPE_SPLIT
        self._encoding = tiktoken.Encoding(
            "sections", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._piece_bytes = np.array([len(piece) for piece in pieces])

    def token_bytes(self, text: str) -> np.ndarray:
        return self._piece_bytes[
            self._encoding.encode_to_numpy(text, disallowed_special=())
        ]


def _attribute_batch(
    batch: pa.RecordBatch,
    tokenizer: _Tokenizer,
    boundary: re.Pattern | None,
    rule: BoundaryRule,
) -> pa.RecordBatch:
    """Join tokens to sections using offsets into the batch's concatenated texts."""
    texts = batch["text"].to_pylist()
    token_bytes = [tokenizer.token_bytes(text) for text in texts]
    data, _ = flatten_bytes(batch["text"])
    byte_to_char = np.cumsum(data & 0xC0 != 0x80) - 1
    token_offsets = lengths_to_offsets(np.concatenate(token_bytes))
    first_char = byte_to_char[token_offsets[:-1]]
    last_char = byte_to_char[token_offsets[1:] - 1]

    text_lengths = np.array([len(text) for text in texts])
    n_sections, start, end = (
        _split_sections(boundary, texts)
        if boundary
        else _clip_spans(batch["spans"], text_lengths)
    )
    row_idx = np.repeat(np.arange(len(texts)), n_sections)
    abs_start, abs_end = lengths_to_offsets(text_lengths)[row_idx] + (start, end)

    anchors = rule.anchors(first_char, last_char)
    n_overlapping = np.where(
        abs_end > abs_start,
        np.searchsorted(first_char, abs_end) - np.searchsorted(last_char, abs_start),
        0,
    )
    n_contained = np.maximum(
        np.searchsorted(last_char, abs_end) - np.searchsorted(first_char, abs_start), 0
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(row_idx),
            "section": positions_within_groups(n_sections),
            "char_start": start,
            "char_end": end,
            "n_tokens": np.searchsorted(anchors, abs_end)
            - np.searchsorted(anchors, abs_start),
            "n_crossing": n_overlapping - n_contained,
            "doc_tokens": np.array([len(tokens) for tokens in token_bytes])[row_idx],
        }
    )


def _split_sections(
    boundary: re.Pattern, texts: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the section count per text and the flattened start and end offsets of all sections."""
    counts, starts, ends = [], [], []
    for text in texts:
        split_offsets = [
            offset
            for offset in map(re.Match.end, boundary.finditer(text))
            if 0 < offset < len(text)
        ]
        counts.append(len(split_offsets) + 1)
        starts += [0, *split_offsets]
        ends += [*split_offsets, len(text)]
    return np.array(counts), np.array(starts), np.array(ends)


def _clip_spans(
    spans: pa.Array, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clip explicit spans to the text lengths and return the section counts, start offsets and end offsets."""
    n_spans = spans.value_lengths().fill_null(0).to_numpy()
    counts = np.maximum(n_spans, 1)
    max_end = np.repeat(text_lengths, counts)
    is_explicit = np.repeat(n_spans > 0, counts)
    span_start, span_end = spans.flatten().flatten()
    start = np.zeros_like(max_end)
    end = max_end.copy()
    start[is_explicit] = span_start.fill_null(0).to_numpy()
    end[is_explicit] = span_end.fill_null(text_lengths.max()).to_numpy()
    start = np.clip(start, 0, max_end)
    return counts, start, np.clip(end, start, max_end)
