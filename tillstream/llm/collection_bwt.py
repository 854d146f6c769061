"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) construction for string collections.

See Bauer, Cox and Rosone (2013); Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP Construction for Very Large
Collections of Strings" (2016). Each suffix processed so far is a row in sorted order. A row stores the symbol
preceding its suffix and its LCP with the previous row. Each pass consumes one more symbol of every string, from
right to left, and inserts a row for each extended suffix. Between passes the rows are spilled to a file, which
the next pass reads sequentially and rewrites.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem

from tillstream.llm import ragged

# Sentinel preceding a suffix that has not been extended. This byte never occurs in UTF-8.
NO_SYMBOL = 0xFF


class RowFiles:
    """Two alternating spill files that store the rows between passes."""

    def __init__(self, filesystem: FileSystem, directory: str):
        self._system = filesystem
        self._paths = [f"{directory}/even", f"{directory}/odd"]

    @classmethod
    @contextmanager
    def under(cls, parent_uri: str) -> Iterator["RowFiles"]:
        """Yield spill files in a unique directory, deleted on exit, so task retries never see earlier attempts' files."""
        filesystem, parent_dir = FileSystem.from_uri(parent_uri)
        temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
        filesystem.create_dir(temp_dir)
        try:
            yield cls(filesystem, temp_dir)
        finally:
            filesystem.delete_dir(temp_dir)

    def write(self, symbols: np.ndarray, lcp: np.ndarray) -> None:
        self._paths.reverse()
        with self._system.open_output_stream(self._paths[0]) as stream:
            stream.write(symbols)
            stream.write(lcp)

    def take(self, lcp_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        with self._system.open_input_stream(self._paths[0]) as stream:
            content = stream.read()
        self._system.delete_file(self._paths[0])
        n_rows = len(content) // (1 + lcp_dtype.itemsize)
        return np.frombuffer(content, np.uint8, n_rows), np.frombuffer(
            content, lcp_dtype, offset=n_rows
        )


@dataclass(frozen=True)
class CollectionBwt:
    """The BWT (`symbols`) and LCP array (`shared`), plus each string's length and the row of its longest suffix."""

    symbols: np.ndarray
    shared: np.ndarray
    lengths: np.ndarray
    first_rows: np.ndarray

    @classmethod
    def build(
        cls, strings: list[bytes], max_lcp: int, spill_files: RowFiles
    ) -> "CollectionBwt":
        """Build the BWT with LCP values capped at `max_lcp`. A string becomes active once its last column is reached."""
        lengths = ragged.sequence_lengths(strings)
        sentinel = bytes([NO_SYMBOL])
        content = np.frombuffer(sentinel + sentinel.join(strings), np.uint8)
        offsets = ragged.lengths_to_offsets(lengths + 1)
        lcp_dtype = np.min_scalar_type(max_lcp + 1)
        # IDs of the active strings and the rows of their longest suffixes, both ordered by row.
        active_ids = np.empty(0, np.int64)
        rows = np.empty(0, np.int64)
        spill_files.write(np.empty(0, np.uint8), np.empty(0, lcp_dtype))
        for column in range(lengths.max(initial=0), -1, -1):
            symbols, lcp = spill_files.take(lcp_dtype)
            order, ranks, prev_lcp, next_lcp = _extend_suffixes(symbols, lcp, rows)
            # Empty suffixes sort first and have an LCP of 0. Their relative order is arbitrary.
            new_ids = np.flatnonzero(lengths == column)
            active_ids = np.concatenate([new_ids, active_ids[order]])
            extended_rows = len(active_ids) + ranks
            rows = np.concatenate([np.arange(len(new_ids)), extended_rows])

            is_existing = np.ones(len(symbols) + len(rows), bool)
            is_existing[rows] = False
            new_symbols = np.empty(len(is_existing), np.uint8)
            new_lcp = np.zeros(len(is_existing) + 1, lcp_dtype)
            new_symbols[is_existing], new_lcp[:-1][is_existing] = symbols, lcp
            new_symbols[rows] = content[offsets[active_ids] + column]
            new_lcp[extended_rows + 1], new_lcp[extended_rows] = next_lcp.clip(
                max=max_lcp
            ), prev_lcp.clip(max=max_lcp)
            spill_files.write(new_symbols, new_lcp[:-1])
        return cls(*spill_files.take(lcp_dtype), lengths, rows[np.argsort(active_ids)])

    def longest_repeats(self, min_length: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix of at least `min_length`, compute the length of its longest prefix that occurs elsewhere.

        Returns the lengths, ordered by string and then by start position, and the number of values per string.
        """
        repeat_by_row = np.maximum(self.shared, np.append(self.shared[1:], 0))
        inverse_lf = np.argsort(self.symbols, kind="stable")
        counts = (self.lengths - min_length + 1).clip(min=0)
        offsets = ragged.lengths_to_offsets(counts)
        repeats = np.empty(offsets[-1], self.shared.dtype)
        string_ids = np.arange(len(counts))
        rows = self.first_rows
        for column in range(counts.max(initial=0)):
            is_active = counts[string_ids] > column
            string_ids = string_ids[is_active]
            rows = rows[is_active]
            repeats[offsets[string_ids] + column] = repeat_by_row[rows]
            rows = inverse_lf[rows - len(counts)]
        return repeats, counts


def _extend_suffixes(
    symbols: np.ndarray, lcp: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend the suffixes at `rows`, which must be in ascending order, by their preceding symbols.

    Returns their new sort order and, in that order, their ranks among all non-empty suffixes and their LCPs with
    the previous and next rows. Those neighbours are extensions of the nearest rows with the same symbol.
    """
    rows_by_symbol = np.argsort(symbols, kind="stable")
    is_extended = np.zeros(len(symbols), bool)
    is_extended[rows] = True
    ranks = np.flatnonzero(is_extended.take(rows_by_symbol, mode="clip"))
    order = np.argsort(symbols[rows], kind="stable")
    # Order pairs by descending row, with each row's successor pair before its predecessor pair.
    start_ranks = np.empty((len(rows), 2), np.int64)
    start_ranks[~order] = ranks[:, None] - [0, 1]
    pairs = (
        rows_by_symbol.take(start_ranks.ravel() + offset, mode="clip")
        for offset in (0, 1)
    )
    next_lcp, prev_lcp = (
        _lcp_after_extension(symbols, lcp, *pairs).reshape(-1, 2).take(~order, axis=0).T
    )
    return order, ranks, prev_lcp, next_lcp


def _lcp_after_extension(
    symbols: np.ndarray, lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return each row pair's LCP after extension: 0 if the symbols differ, else 1 plus the range minimum of `lcp`.

    Pairs should be in descending order, so the gaps between their ranges are empty and add no work for `reduceat`.
    """
    matching_pairs = np.flatnonzero(
        (start_rows < end_rows) & (symbols[start_rows] == symbols[end_rows])
    )
    bounds = (
        np.column_stack([start_rows[matching_pairs], end_rows[matching_pairs]]).ravel()
        + 1
    )
    lengths = np.zeros(len(start_rows), lcp.dtype)
    lengths[matching_pairs] = (
        np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds)[::2] + 1
    )
    return lengths
