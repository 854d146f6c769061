"""Winnowing: select the n-gram with the minimum hash in each sliding window as that window's anchor.

See Schleimer, Wilkerson and Aiken (2003). The selection depends only on the window's content, so identical windows
select the same n-gram at the same offset. Consecutive windows usually share an anchor, and those that do form a
segment. Every window belongs to exactly one segment, and can only repeat in segments with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from tillstream.llm import ragged
from tillstream.llm.hashing import CHUNK_SYMBOLS, ngram_hashes

_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Each segment's sequence index, start, length, anchor start and anchor hash. Starts are sequence-relative."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray


def find_segments(
    symbols: np.ndarray, lengths: np.ndarray, window_size: int, ngram_size: int
) -> Segments:
    """Split the sequences concatenated in `symbols` into segments. Sequences shorter than one window produce none."""
    offsets = ragged.lengths_to_offsets(lengths)
    window_counts = (lengths - window_size + 1).clip(min=0)
    is_window_start = np.repeat(
        np.tile([True, False], len(lengths)),
        np.ravel([window_counts, lengths - window_counts], "F"),
    )
    chunk_results = [np.empty((3, 0), np.int64)]
    prev_anchor_position = -1
    last_window_start = len(symbols) - window_size
    for chunk_start in range(0, last_window_start + 1, CHUNK_SYMBOLS):
        hashes = ngram_hashes(
            symbols[chunk_start : chunk_start + CHUNK_SYMBOLS + window_size - 1],
            ngram_size,
        )
        min_indices = _sliding_argmin(hashes, window_size - ngram_size + 1)
        anchor_positions = np.where(
            is_window_start[chunk_start : chunk_start + len(min_indices)],
            min_indices + chunk_start,
            -1,
        )
        boundaries = np.flatnonzero(
            np.diff(anchor_positions, prepend=prev_anchor_position)
        )
        chunk_results.append(
            np.stack(
                [
                    boundaries + chunk_start,
                    anchor_positions[boundaries],
                    hashes[min_indices[boundaries]].view(np.int64),
                ]
            )
        )
        prev_anchor_position = anchor_positions[-1]

    starts, anchor_starts, anchor_hashes = np.hstack(chunk_results)
    segment_lengths = np.diff(starts, append=last_window_start + 1) + window_size - 1
    is_valid = anchor_starts >= 0
    sequence_indices = np.searchsorted(offsets, starts[is_valid], "right") - 1
    sequence_starts = offsets[sequence_indices]
    return Segments(
        sequence_indices,
        starts[is_valid] - sequence_starts,
        segment_lengths[is_valid],
        anchor_starts[is_valid] - sequence_starts,
        anchor_hashes[is_valid],
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, comparing high bits. Ties go to the first."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _POSITION_MASK).view(np.int64)
