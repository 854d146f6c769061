"""Block-max inverted index with WAND search vectorized across queries.

See Broder et al. (2003) and Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks
are ranges of entry IDs shared by all terms, so each can be searched independently. A segment is one term's postings
in one block. The threshold is fixed: every entry scoring at or above it is returned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillstream.llm import ragged

# Queries are whole passages, so with larger blocks the summed maxima would reach the threshold too often to prune.
BLOCK_ENTRIES = 4

# Terms spanning more blocks than this may use their global maximum as a bound, up to this fraction of the threshold.
_LONG_POSTING_LIST_LENGTH = 64
_LONG_POSTING_LIST_FRACTION = 0.25

_CELLS_PER_CHUNK = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockMaxIndex:
    n_blocks: int
    terms: np.ndarray
    term_maxima: np.ndarray
    term_segments: np.ndarray
    segment_keys: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    segment_postings: np.ndarray
    posting_keys: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from (term, entry ID, score contribution) postings. Requires at least one posting."""
        n_blocks = int(entry_ids.max()) // BLOCK_ENTRIES + 1
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        keys = term_ids * n_blocks * BLOCK_ENTRIES + entry_ids
        keys, impacts = np.sort(keys), impacts[np.argsort(keys)]
        segment_starts, _ = ragged.runs(keys // BLOCK_ENTRIES)
        segment_keys = keys[segment_starts] // BLOCK_ENTRIES
        maxima = np.maximum.reduceat(impacts, segment_starts)
        term_starts, _ = ragged.runs(segment_keys // n_blocks)
        return cls(
            n_blocks=n_blocks,
            terms=vocabulary,
            term_maxima=np.maximum.reduceat(maxima, term_starts),
            term_segments=np.append(term_starts, len(maxima)),
            segment_keys=segment_keys,
            segment_blocks=segment_keys % n_blocks,
            segment_maxima=maxima,
            segment_postings=np.append(segment_starts, len(keys)),
            posting_keys=keys,
            impacts=impacts,
        )

    def search(
        self, query_lengths: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) scoring at least `threshold`, which must be positive.

        Query i consists of the next `query_lengths[i]` values of `term_ids`, which are distinct vocabulary indices.
        """
        offsets = ragged.lengths_to_offsets(query_lengths)
        cells_per_query = (
            np.diff(
                ragged.lengths_to_offsets(np.diff(self.term_segments)[term_ids])[
                    offsets
                ]
            )
            + self.n_blocks
        )
        for chunk in ragged.chunk_slices(cells_per_query, _CELLS_PER_CHUNK):
            chunk_term_ids = term_ids[offsets[chunk.start] : offsets[chunk.stop]]
            query_indices, blocks = self._live_blocks(
                query_lengths[chunk], chunk_term_ids, threshold - _ROUNDING_TOLERANCE
            )
            query_indices += chunk.start
            candidate_ids = ragged.segment_ids(query_lengths[query_indices])
            lookup_keys = (
                term_ids[
                    ragged.concat_ranges(
                        offsets[query_indices], query_lengths[query_indices]
                    )
                ]
                * self.n_blocks
                + blocks[candidate_ids]
            )
            segments = ragged.lookup_sorted(self.segment_keys, lookup_keys)
            for candidate_id, position, score in self._wand(
                candidate_ids[segments >= 0], segments[segments >= 0], threshold
            ):
                yield int(query_indices[candidate_id]), int(
                    blocks[candidate_id] * BLOCK_ENTRIES + position
                ), float(score)

    def score(self, term_ids: np.ndarray, entry_id: int) -> float:
        """Score one entry against one query, with no threshold. `term_ids` are distinct vocabulary indices."""
        postings = ragged.lookup_sorted(
            self.posting_keys, term_ids * self.n_blocks * BLOCK_ENTRIES + entry_id
        )
        return float(self.impacts[postings[postings >= 0]].sum())

    def _live_blocks(
        self, query_lengths: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) candidates whose upper bound reaches the threshold. Other blocks are never read."""
        query_indices = ragged.segment_ids(query_lengths)
        n_segments = np.diff(self.term_segments)[term_ids]
        frequent_indices = np.flatnonzero(n_segments > _LONG_POSTING_LIST_LENGTH)
        frequent_indices = frequent_indices[
            np.lexsort((-n_segments[frequent_indices], query_indices[frequent_indices]))
        ]
        frequent_indices = frequent_indices[
            _grouped_cumsum(
                self.term_maxima[term_ids[frequent_indices]],
                query_indices[frequent_indices],
            )
            < _LONG_POSTING_LIST_FRACTION * threshold
        ]
        frequent_term_bounds = np.bincount(
            query_indices[frequent_indices],
            self.term_maxima[term_ids[frequent_indices]],
            len(query_lengths),
        )
        n_segments[frequent_indices] = 0

        segments = ragged.concat_ranges(self.term_segments[term_ids], n_segments)
        cell_indices = (
            np.repeat(query_indices * self.n_blocks, n_segments)
            + self.segment_blocks[segments]
        )
        block_bounds = np.bincount(
            cell_indices,
            self.segment_maxima[segments],
            len(query_lengths) * self.n_blocks,
        )
        return np.nonzero(
            block_bounds.reshape(len(query_lengths), -1) + frequent_term_bounds[:, None]
            >= threshold
        )

    def _wand(
        self, candidate_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Run WAND on all (query, block) candidates at once, yielding (candidate ID, position in block, score).

        Each segment has one cursor. The pivot is the first entry at which the cumulative maxima of the cursors reach
        the threshold. It is scored if no cursor is behind it; otherwise the lagging cursors advance to it.
        """
        cursors = self.segment_postings[segments]
        while len(cursors):
            positions = self.posting_keys[cursors] % BLOCK_ENTRIES
            order = np.argsort(candidate_ids * BLOCK_ENTRIES + positions, kind="stable")
            segments = segments[order]
            cursors = cursors[order]
            positions = positions[order]
            run_starts, run_lengths = ragged.runs(candidate_ids)
            meets_threshold = (
                _grouped_cumsum(self.segment_maxima[segments], candidate_ids)
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, positions, BLOCK_ENTRIES), run_starts
            )
            is_aligned = positions[run_starts] == pivots
            scores = np.add.reduceat(
                self.impacts[cursors] * (positions == np.repeat(pivots, run_lengths)),
                run_starts,
            )
            is_match = is_aligned & (scores >= threshold)
            yield from zip(
                candidate_ids[run_starts[is_match]], pivots[is_match], scores[is_match]
            )

            target_keys = self.segment_keys[segments] * BLOCK_ENTRIES + np.repeat(
                pivots + is_aligned, run_lengths
            )
            cursors = np.maximum(
                cursors, np.searchsorted(self.posting_keys, target_keys)
            )
            is_active = cursors < self.segment_postings[segments + 1]
            candidate_ids = candidate_ids[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]


def _grouped_cumsum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    run_starts, run_lengths = ragged.runs(groups)
    totals = np.cumsum(values)
    return totals - np.repeat(totals[run_starts] - values[run_starts], run_lengths)
