"""Tokenize text into terms: case-insensitive runs of letters and digits."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillstream.llm import ragged
from tillstream.llm.hashing import span_hashes

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on or our she so than that the their there they this to was we were when which who will with
    would you your
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit
    nach nicht noch oder sich sie sind um und von war wie wir wird zu zum zur
    à au aux avec ce cette d dans de du elle en est et il ils je l la le les mais ne nous ou par pas plus pour qu que
    qui sa se ses son sont sur un une vous
    al como con del el este esta fue ha las lo los más muy para pero por si sin sobre su sus una y ya
    """.split())


@dataclass(frozen=True)
class Terms:
    """The terms of a batch of texts. `points` holds the concatenated code points, with a newline after each text."""

    points: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Terms":
        points = code_points("\n".join([*texts, ""]))
        folded = _case_folding_table().take(points)
        starts, ends = ragged.find_true_runs(folded != 0)
        text_offsets = ragged.lengths_to_offsets(ragged.sequence_lengths(texts) + 1)
        term_counts = np.diff(np.searchsorted(starts, text_offsets))
        return cls(
            points,
            folded,
            text_offsets[:-1],
            starts,
            ends,
            span_hashes(folded, starts, ends),
            term_counts,
        )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to zero."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = points.view("U1")
    folded = points.copy()
    uppercase_points = np.flatnonzero(np.strings.isupper(characters))
    folded[uppercase_points] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase_points
    ]
    return folded * np.strings.isalnum(characters)
