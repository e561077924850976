"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a collection of short texts.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (2012). Columns are processed from last to first. Each pass inserts one symbol per text,
adding that text's next longer suffix to the sorted suffixes. The BWT and LCP array are stored in a file
that each pass reads sequentially while writing the next one, holding only one block in memory.
"""

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from riskloom.llm.batches import lengths_to_offsets

MAX_TEXT_BYTES = 254
BLOCK_SUFFIXES = 1 << 17

_RECORD_DTYPE = np.dtype([("symbol", np.uint8), ("common", np.uint8)])
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class SuffixIndex:
    """BWT and LCP arrays in sorted suffix order. Each text has a unique end marker that sorts before all bytes.

    Attributes:
        lengths: The length of each text, in descending order.
        transform: The BWT: the byte preceding each suffix, or 0 for a full-text suffix.
        common: The LCP array: the length of the prefix each suffix shares with the previous one.
        whole_texts: The rank of each text's full-text suffix.
    """

    lengths: np.ndarray
    transform: np.ndarray
    common: np.ndarray
    whole_texts: np.ndarray

    def suffix_entries(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each column, last to first, with the ranks of the suffixes that start there, in text order."""
        extensible = np.delete(
            np.arange(len(self.transform), dtype=np.int32), self.whole_texts
        )
        lf_mapping = np.zeros(len(self.transform), np.int32)
        by_symbol = extensible[np.argsort(self.transform[extensible], kind="stable")]
        lf_mapping[by_symbol] = np.arange(
            len(self.lengths), len(self.transform), dtype=np.int32
        )
        ranks = np.arange(len(self.lengths))
        for column in reversed(range(self.lengths[0])):
            n_active = np.count_nonzero(self.lengths > column)
            ranks[:n_active] = lf_mapping[ranks[:n_active]]
            yield column, ranks[:n_active].copy()


class _Insertion(NamedTuple):
    """The suffix insertions and LCP updates for one pass, sorted by position in the output file."""

    positions: np.ndarray
    texts: np.ndarray
    common_positions: np.ndarray
    common: np.ndarray


def build_index(
    texts: np.ndarray,
    lengths: np.ndarray,
    scratch_dir: str,
    block_size: int = BLOCK_SUFFIXES,
) -> SuffixIndex:
    """Build a suffix index over the rows of a byte matrix, which must be sorted by descending length.

    Files go to a unique subdirectory of ``scratch_dir`` that is deleted afterwards, so task retries start clean.
    """
    fs, base_dir = FileSystem.from_uri(scratch_dir)
    temp_dir = posixpath.join(base_dir, uuid.uuid4().hex)
    fs.create_dir(temp_dir)
    try:
        columns = np.ascontiguousarray(texts.T)
        scan, n_records, previous_path = _Scan(), 0, None
        for column in reversed(range(lengths[0] + 1)):
            insertion = scan.next_insertion(np.count_nonzero(lengths >= column))
            symbols = columns[column - 1] if column else np.zeros(len(texts), np.uint8)
            n_records += len(insertion.texts)
            path = posixpath.join(temp_dir, f"column-{column}")
            source = (
                fs.open_input_stream(previous_path)
                if previous_path
                else pa.BufferReader(b"")
            )
            with source, fs.open_output_stream(path) as sink:
                scan = _merge(source, sink, insertion, symbols, n_records, block_size)
            if previous_path:
                fs.delete_file(previous_path)
            previous_path = path
        with fs.open_input_stream(previous_path) as source:
            records = np.frombuffer(source.read(), _RECORD_DTYPE)
    finally:
        fs.delete_dir(temp_dir)
    return SuffixIndex(
        lengths,
        records["symbol"],
        records["common"],
        insertion.positions[np.argsort(insertion.texts)],
    )


def _merge(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    insertion: _Insertion,
    symbols: np.ndarray,
    n_records: int,
    block_size: int,
) -> "_Scan":
    """Stream records from ``source`` to ``sink``, applying ``insertion`` and scanning each block for the next pass."""
    scan = _Scan()
    for start in range(0, n_records, block_size):
        stop = min(start + block_size, n_records)
        insert_slice = slice(*np.searchsorted(insertion.positions, (start, stop)))
        update_slice = slice(
            *np.searchsorted(insertion.common_positions, (start, stop))
        )
        new_positions = insertion.positions[insert_slice] - start
        text_ids = insertion.texts[insert_slice]
        is_existing = np.ones(stop - start, bool)
        is_existing[new_positions] = False
        records = np.zeros(stop - start, _RECORD_DTYPE)
        existing_bytes = source.read(
            (stop - start - len(new_positions)) * _RECORD_DTYPE.itemsize
        )
        records.view(np.uint16)[is_existing] = np.frombuffer(existing_bytes, np.uint16)
        records["symbol"][new_positions] = symbols[text_ids]
        records["common"][insertion.common_positions[update_slice] - start] = (
            insertion.common[update_slice]
        )
        sink.write(records.tobytes())
        scan.add_block(
            records["symbol"].copy(),
            _RangeMinima(records["common"]),
            ~is_existing,
            text_ids,
        )
    return scan


class _Scan:
    """Computes the next pass's insert positions and LCP updates from a sequential scan of one file's blocks.

    Suffixes preceded by the same symbol keep their order when it is prepended, so positions follow from symbol
    counts (LF mapping). The new LCP of two such neighbours is one plus the minimum LCP between them.
    """

    def __init__(self) -> None:
        self._texts = 0
        self._seen = np.zeros(_ALPHABET_SIZE, np.int64)
        self._shortest_since = np.full(_ALPHABET_SIZE, -1, np.int16)
        empty_chunk = (
            np.empty(0, np.uint8),
            np.empty(0, np.int64),
            np.empty(0, np.int16),
        )
        self._insertions = [empty_chunk]
        self._prefixes = [empty_chunk]

    def add_block(
        self,
        symbols: np.ndarray,
        lcp_minima: "_RangeMinima",
        is_new: np.ndarray,
        text_ids: np.ndarray,
    ) -> None:
        """Process the next block. ``text_ids`` identifies the text of each newly inserted suffix."""
        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(
            symbols, np.arange(_ALPHABET_SIZE, dtype=np.uint8), sorter=order
        )
        counts = np.diff(bucket_starts, append=len(symbols))
        present_symbols = np.flatnonzero(counts)
        rank_offsets = self._seen - bucket_starts

        is_new_sorted = is_new.take(order)
        insert_idx = np.flatnonzero(is_new_sorted)
        text_id_at = np.empty(len(symbols), np.int32)
        text_id_at[is_new] = text_ids
        symbol = symbols[order[insert_idx]]
        self._insertions.append(
            (
                symbol,
                insert_idx + rank_offsets.take(symbol),
                text_id_at[order[insert_idx]],
            )
        )

        # A symbol's first occurrence may follow a new one in an earlier block, so always recompute its LCP.
        needs_update = is_new_sorted | np.append(False, is_new_sorted[:-1])
        needs_update[bucket_starts[present_symbols]] = True
        update_idx = np.flatnonzero(needs_update)
        first_idx = np.searchsorted(update_idx, bucket_starts[present_symbols])
        low = order[update_idx - 1] + 1
        high = order[update_idx]
        low[first_idx] = 0
        min_lcp = lcp_minima.between(low, high).astype(np.int16)
        min_lcp[first_idx] = np.minimum(
            min_lcp[first_idx], self._shortest_since[present_symbols]
        )
        symbol = symbols[high]
        self._prefixes.append(
            (symbol, update_idx + rank_offsets.take(symbol), min_lcp + 1)
        )

        tail_starts = np.zeros(_ALPHABET_SIZE, np.int64)
        tail_starts[present_symbols] = (
            order[(bucket_starts + counts)[present_symbols] - 1] + 1
        )
        tail_min_lcp = lcp_minima.between(
            tail_starts, np.full(_ALPHABET_SIZE, len(symbols))
        )
        self._shortest_since = np.where(
            counts > 0, tail_min_lcp, np.minimum(tail_min_lcp, self._shortest_since)
        )
        self._seen += counts
        self._texts += len(text_ids)

    def next_insertion(self, n_texts: int) -> _Insertion:
        """Build the next pass's insertion for ``n_texts`` active texts, adding end markers for newly active ones."""
        bucket_starts = n_texts + lengths_to_offsets(self._seen)

        def sort_by_position(
            chunks: list[tuple[np.ndarray, ...]],
        ) -> tuple[np.ndarray, np.ndarray]:
            symbol, rank, value = map(np.concatenate, zip(*chunks))
            order = np.argsort(symbol, kind="stable")
            return (bucket_starts.take(symbol) + rank)[order], value[order]

        end_markers = np.arange(self._texts, n_texts)
        positions, text_ids = sort_by_position(self._insertions)
        return _Insertion(
            np.append(end_markers, positions),
            np.append(end_markers, text_ids),
            *sort_by_position(self._prefixes),
        )


class _RangeMinima:
    """Sparse table for range minimum queries over a block padded with one trailing neutral value."""

    def __init__(self, values: np.ndarray):
        self._size = len(values) + 1
        self._spans = np.empty((self._size.bit_length(), self._size), np.uint8)
        self._spans[0] = np.append(values, np.uint8(MAX_TEXT_BYTES))
        for level in range(1, len(self._spans)):
            half = 1 << (level - 1)
            previous_row = self._spans[level - 1]
            np.minimum(
                previous_row[:-half],
                previous_row[half:],
                out=self._spans[level, :-half],
            )

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range from ``low`` to ``high``."""
        level = np.log2((high - low + 1).astype(np.float32)).astype(np.int64)
        row_offset = level * self._size
        return np.minimum(
            self._spans.take(row_offset + low),
            self._spans.take(row_offset + high + 1 - (1 << level)),
        )
