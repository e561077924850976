"""Split texts into short, overlapping excerpts so that identical windows always share the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its substrings of about half the
window length. Adjacent windows usually share an anchor, and an excerpt is a run of consecutive windows that do.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.batches import positions_within_groups

MIN_WINDOW_BYTES = 8
MAX_EXCERPT_WINDOWS = 31

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_TILE_WINDOWS = 1 << 15


class Excerpts(NamedTuple):
    """Parallel arrays of each excerpt's text index, global byte offset, window count and anchor, in text order."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    product = values * _GOLDEN_RATIO
    return product ^ (product >> np.uint64(32))


def split_into_excerpts(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> Excerpts:
    """Assign each window of ``window_bytes`` bytes to exactly one excerpt, skipping any that cross a text boundary."""
    tile_run_starts = [np.empty(0, np.int64)]
    tile_minima = [np.empty(0, np.uint64)]
    for tile_start in range(0, len(data) - window_bytes + 1, _TILE_WINDOWS):
        minima = _window_minima(
            data[tile_start : tile_start + _TILE_WINDOWS + window_bytes - 1],
            window_bytes,
        )
        change_idx = np.flatnonzero(
            np.append(
                tile_start == 0 or minima[0] != tile_minima[-1][-1],
                minima[1:] != minima[:-1],
            )
        )
        if len(change_idx):
            tile_run_starts.append(tile_start + change_idx)
            tile_minima.append(minima[change_idx])
    run_starts = np.concatenate(tile_run_starts)
    run_anchors = mix64(mix64(np.concatenate(tile_minima)))

    first_window = offsets[:-1]
    stop_window = offsets[1:] - window_bytes + 1
    first_run = np.searchsorted(run_starts, first_window, side="right") - 1
    n_runs = np.where(
        stop_window > first_window,
        np.searchsorted(run_starts, stop_window) - first_run,
        0,
    )
    text_idx = np.repeat(np.arange(len(first_window)), n_runs)
    run_idx = first_run[text_idx] + positions_within_groups(n_runs)
    segment_starts = np.maximum(run_starts[run_idx], first_window[text_idx])
    segment_lengths = (
        np.minimum(np.append(run_starts, len(data))[run_idx + 1], stop_window[text_idx])
        - segment_starts
    )

    # Split runs longer than MAX_EXCERPT_WINDOWS, which only occur in periodic text.
    n_excerpts = -(-segment_lengths // MAX_EXCERPT_WINDOWS)
    segment_idx = np.repeat(np.arange(len(run_idx)), n_excerpts)
    excerpt_offsets = positions_within_groups(n_excerpts) * MAX_EXCERPT_WINDOWS
    n_windows = np.minimum(
        segment_lengths[segment_idx] - excerpt_offsets, MAX_EXCERPT_WINDOWS
    )
    return Excerpts(
        text_idx[segment_idx],
        segment_starts[segment_idx] + excerpt_offsets,
        n_windows,
        run_anchors[run_idx[segment_idx]],
    )


def _window_minima(data: np.ndarray, window_bytes: int) -> np.ndarray:
    word_hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    anchor_bytes = 8 * max(1, window_bytes // 16)
    n_substrings = len(data) - anchor_bytes + 1
    minima = np.zeros(n_substrings, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        minima += word_hashes[offset : offset + n_substrings]
        minima *= _GOLDEN_RATIO
    current_span = 1
    target_span = window_bytes - anchor_bytes + 1
    while current_span < target_span:
        step = min(current_span, target_span - current_span)
        minima = np.minimum(minima[:-step], minima[step:])
        current_span += step
    return minima
