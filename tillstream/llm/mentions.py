"""Build the token graph used for PII labelling: its nodes, features and edges.

Capitalized words and numbers are nodes. Within a pattern match, the words of an email's local part and the last
digits of a number are fixed-label nodes, which propagate that evidence to similar tokens elsewhere in the text.

A plain word is lowercase or written in a caseless script. It is a node if it follows a name cue or matches another
node in the same text case-insensitively. Other plain words are omitted, as no feature or edge distinguishes them.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm import data_patterns, ragged
from tillstream.llm.data_patterns import Span
from tillstream.llm.hashing import mix_bits, span_hashes
from tillstream.llm.skip_chain import SkipChainCrf, TokenGraph
from tillstream.llm.terms import STOP_WORDS, Terms, code_points

LABELS = ("other", *data_patterns.KINDS, "name")
OTHER, EMAIL, _, CARD, PHONE, NAME = range(len(LABELS))
CHAIN_EDGE, SKIP_EDGE = range(2)

# Cue words that precede PII, by class: titles, greetings, naming words, phone words and card words.
CUE_WORDS = (
    "mr mrs ms dr prof herr frau monsieur madame mme señor señora sr sra",
    "dear hello hi regards sincerely hallo liebe lieber bonjour hola estimado estimada",
    "name named signed heiße heißt appelle llamo",
    "phone telephone tel mobile fax call telefon téléphone teléfono",
    "card visa mastercard karte kreditkarte carte tarjeta",
)
# Words that appear in greetings and email local parts but are not personal names.
ROLE_WORDS = """admin colleagues contact customer everyone friends help info madam mail office sales sir support team
    world"""

_NO_CUE, _TITLE, _GREETING, _NAMING = range(4)
_NON_NAME_CLASS = len(CUE_WORDS) + 1
_CUE_REACH = 3
_NAME_WORDS = 3
_TAIL_DIGITS = 4
_LINKED_LETTERS = 3
_CAPITALIZED, _NUMBER, _PLAIN = range(3)

# Bin edges for the total digit count of a run of numbers.
_DIGIT_COUNT_BINS = (5, 7, 9, 13, 20)

# Dimensions of each categorical feature: token shape, run shape and the cue preceding the run.
_FEATURE_SHAPES = ((3, 2), (3, len(_DIGIT_COUNT_BINS) + 1), (3, len(CUE_WORDS) + 1, 2))
_FEATURE_OFFSETS = ragged.lengths_to_offsets(
    np.array([np.prod(shape) for shape in _FEATURE_SHAPES])
)


def build_untrained_crf() -> SkipChainCrf:
    """Build a zero-weight CRF whose edges can reward matching labels and name-email pairs."""
    name_email_pairing = np.zeros((len(LABELS), len(LABELS)))
    name_email_pairing[NAME, EMAIL] = name_email_pairing[EMAIL, NAME] = 1
    pairings = np.stack([np.eye(len(LABELS)), name_email_pairing])
    return SkipChainCrf(
        np.zeros((_FEATURE_OFFSETS[-1], len(LABELS))),
        np.zeros((2, len(pairings))),
        pairings,
    )


@dataclass(frozen=True)
class Mentions:
    """Token graph for a batch, with each node's term index, text index, fixed label and run continuation flag."""

    terms: Terms
    graph: TokenGraph
    tokens: np.ndarray
    texts: np.ndarray
    fixed: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, texts: list[str], pattern_spans: list[list[Span]]) -> "Mentions":
        terms = Terms.of(texts)
        tokens, fixed_labels, shapes = _select_nodes(terms, texts, pattern_spans)
        is_number = shapes == _NUMBER
        is_plain = shapes == _PLAIN
        text_ids = np.searchsorted(terms.text_starts, terms.starts[tokens], "right") - 1
        is_continuation = _continues_run(terms, tokens, fixed_labels == OTHER, shapes)
        # Adjacent plain words are not necessarily related, so each is labelled on its own evidence.
        is_chained = is_continuation & ~is_plain
        run_starts = np.flatnonzero(~is_chained)
        run_ids = np.cumsum(~is_chained) - 1

        cues, is_adjacent = (
            per_run[run_ids] for per_run in _cues_before(terms, tokens[run_starts])
        )
        cues *= is_number | (np.arange(len(tokens)) - run_starts[run_ids] < _NAME_WORDS)
        digit_bins = np.digitize(
            np.bincount(run_ids, (terms.ends - terms.starts)[tokens]), _DIGIT_COUNT_BINS
        )
        run_size = np.where(
            is_number,
            digit_bins[run_ids],
            np.bincount(run_ids).clip(max=_NAME_WORDS + 1)[run_ids],
        )
        is_all_caps = np.strings.isupper(
            terms.points[terms.starts[tokens] + 1].view("U1")
        )
        observed = (
            (shapes, is_all_caps),
            (shapes, run_size),
            (shapes, cues, is_adjacent),
        )
        features = (
            np.column_stack(list(map(np.ravel_multi_index, observed, _FEATURE_SHAPES)))
            + _FEATURE_OFFSETS[:-1]
        )

        evidence = (
            4 * (fixed_labels != OTHER)
            + 2 * (cues != _NO_CUE)
            + (~is_plain & (fixed_labels == OTHER))
        )
        hubs, group_sizes = _find_hub_nodes(
            terms, tokens, text_ids, is_number, evidence
        )
        # Normalize shape features so that a repeated word counts once. Each cue is independent evidence.
        values = np.column_stack([1 / group_sizes, 1 / group_sizes, cues != _NO_CUE])
        chain_targets = np.flatnonzero(is_chained)
        skip_targets = np.flatnonzero(hubs != np.arange(len(hubs)))
        graph = TokenGraph(
            features=features,
            values=values,
            allowed=_allowed_labels(fixed_labels, is_number),
            sources=np.concatenate([chain_targets - 1, hubs[skip_targets]]),
            targets=np.concatenate([chain_targets, skip_targets]),
            edge_types=np.repeat(
                [CHAIN_EDGE, SKIP_EDGE], [len(chain_targets), len(skip_targets)]
            ),
        )
        return cls(terms, graph, tokens, text_ids, fixed_labels, is_continuation)

    def labels_of(self, spans: list[list[Span]]) -> np.ndarray:
        """Convert annotated spans to node labels, using the fixed label where the annotated one is not allowed."""
        labels = _term_labels(self.terms, spans)[self.tokens]
        return np.where(
            self.graph.allowed[np.arange(len(labels)), labels], labels, self.fixed
        )

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert node `labels` to spans for each text, excluding those already matched by patterns."""
        spans: list[list[Span]] = [[] for _ in self.terms.counts]
        run_starts, run_lengths = ragged.runs(
            np.cumsum(~self.continues) * len(LABELS) + labels
        )
        is_new = labels[run_starts] != self.fixed[run_starts]
        for first, last in zip(
            run_starts[is_new], (run_starts + run_lengths - 1)[is_new]
        ):
            offset = self.terms.text_starts[self.texts[first]]
            start = self.terms.starts[self.tokens[first]]
            end = self.terms.ends[self.tokens[last]]
            spans[self.texts[first]].append(
                Span(LABELS[labels[first]], int(start - offset), int(end - offset))
            )
        return spans


def _select_nodes(
    terms: Terms, texts: list[str], pattern_spans: list[list[Span]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term indices of the nodes, their fixed labels (OTHER if unconstrained) and their shapes."""
    first_chars, last_chars = (
        terms.points[positions].view("U1")
        for positions in (terms.starts, terms.ends - 1)
    )
    is_number = np.strings.isdecimal(first_chars) & np.strings.isdecimal(last_chars)
    labels = _term_labels(terms, pattern_spans)
    subspans = [
        [_identifying_subspan(text, span) for span in spans if span.kind != "ip"]
        for text, spans in zip(texts, pattern_spans)
    ]
    classes = _word_classes(terms.hashes)
    is_candidate = (labels == OTHER) & (classes == _NO_CUE)
    is_plain = ~is_number & ~np.strings.isupper(first_chars)
    is_node = (is_candidate & ~is_plain) | (
        (_term_labels(terms, subspans) != OTHER) & (classes == _NO_CUE)
    )
    cued_tokens = _after_name_cues(terms, classes)
    is_node[cued_tokens] |= is_candidate[cued_tokens]

    is_linkable = ~is_number & (terms.ends - terms.starts >= _LINKED_LETTERS)
    keys = terms.hashes + np.repeat(
        mix_bits(np.arange(len(texts), dtype=np.uint64)), terms.counts
    )
    remaining = np.flatnonzero(is_candidate & is_linkable & ~is_node)
    is_node[remaining] = pc.is_in(
        keys[remaining], pa.array(keys[is_node & is_linkable])
    ).to_numpy(zero_copy_only=False)
    tokens = np.flatnonzero(is_node)
    return (
        tokens,
        labels[tokens],
        np.select(
            [is_number[tokens], is_plain[tokens]], [_NUMBER, _PLAIN], _CAPITALIZED
        ),
    )


def _after_name_cues(terms: Terms, classes: np.ndarray) -> np.ndarray:
    """Return the indices of terms that follow a title, greeting or naming cue."""
    name_cues = (_TITLE, _GREETING, _NAMING)
    candidates = np.unique(
        np.flatnonzero(np.isin(classes, name_cues))[:, None]
        + np.arange(1, _CUE_REACH + 1)
    )
    candidates = candidates[candidates < len(classes)]
    return candidates[np.isin(_cues_before(terms, candidates)[0], name_cues)]


def _identifying_subspan(text: str, span: Span) -> Span:
    """Narrow a span to the part that may identify it elsewhere: an email's local part or a number's last group."""
    return (
        span._replace(end=text.index("@", span.start))
        if span.kind == "email"
        else span._replace(start=span.end - 1)
    )


def _term_labels(terms: Terms, spans: list[list[Span]]) -> np.ndarray:
    labels = np.full(len(terms.starts), OTHER, np.int8)
    for offset, text_spans in zip(terms.text_starts, spans):
        for kind, start, end in text_spans:
            overlap = slice(
                terms.ends.searchsorted(offset + start, "right"),
                terms.starts.searchsorted(offset + end),
            )
            labels[overlap] = LABELS.index(kind)
    return labels


def _allowed_labels(fixed_labels: np.ndarray, is_number: np.ndarray) -> np.ndarray:
    allowed = np.eye(len(LABELS), dtype=bool)[fixed_labels]
    allowed[:, NAME] = (fixed_labels == OTHER) & ~is_number
    allowed[:, [CARD, PHONE]] |= ((fixed_labels == OTHER) & is_number)[:, None]
    return allowed


def _continues_run(
    terms: Terms, tokens: np.ndarray, is_unlabelled: np.ndarray, shapes: np.ndarray
) -> np.ndarray:
    """Return whether each node continues the previous node's run, as in "Ann Lee" or "555-0100"."""
    is_number_gap = _gap_consists_of(terms, tokens, " -.()/")
    is_name_gap = _gap_consists_of(terms, tokens, " -'’")
    is_continuation = np.where(shapes == _NUMBER, is_number_gap, is_name_gap)
    is_continuation[:1] = False
    is_continuation[1:] &= (
        (np.diff(tokens) == 1)
        & is_unlabelled[1:]
        & is_unlabelled[:-1]
        & (shapes[1:] == shapes[:-1])
    )
    return is_continuation


def _gap_consists_of(terms: Terms, tokens: np.ndarray, separators: str) -> np.ndarray:
    """Return whether the gap between each token and the previous one is one or two characters from `separators`."""
    first = terms.ends[tokens - 1]
    last = terms.starts[tokens] - 1
    allowed = code_points(separators)
    return (
        (tokens > 0)
        & (last - first < 2)
        & np.isin(terms.points[np.stack([first, last])], allowed).all(axis=0)
    )


def _cues_before(terms: Terms, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of the nearest cue shortly before each token in its sentence, and whether it is adjacent."""
    cues = np.zeros(len(tokens), np.int64)
    is_adjacent = np.zeros(len(tokens), bool)
    pending = np.arange(len(tokens))
    for distance in range(_CUE_REACH):
        current_tokens = tokens[pending] - distance
        classes = _word_classes(terms.hashes[current_tokens - 1])
        in_sentence = _gap_consists_of(terms, current_tokens, " ,:#(")
        is_cue = (classes != _NO_CUE) & (classes != _NON_NAME_CLASS) & in_sentence
        is_cue |= (classes == _TITLE) & _gap_consists_of(terms, current_tokens, " .")
        cues[pending[is_cue]], is_adjacent[pending[is_cue]] = (
            classes[is_cue],
            distance == 0,
        )
        pending = pending[in_sentence & ~is_cue]
    return cues, is_adjacent


def _find_hub_nodes(
    terms: Terms,
    tokens: np.ndarray,
    text_ids: np.ndarray,
    is_number: np.ndarray,
    evidence: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's hub (the similar node in its text with the strongest evidence) and its group size.

    Words are grouped case-insensitively, and numbers by their trailing digits. Linking each node to a single hub
    instead of linking all pairs keeps the edge count linear in the text length.
    """
    starts = terms.starts[tokens]
    ends = terms.ends[tokens]
    keys = terms.hashes[tokens]
    is_linkable = ends - starts >= np.where(is_number, _TAIL_DIGITS, _LINKED_LETTERS)
    number_ends = ends[is_number & is_linkable]
    keys[is_number & is_linkable] = span_hashes(
        terms.folded, number_ends - _TAIL_DIGITS, number_ends
    )
    keys[~is_linkable] = tokens[~is_linkable]
    group_ids = np.unique(keys, return_inverse=True)[1] * len(terms.counts) + text_ids
    order = np.lexsort((-evidence, group_ids))
    group_starts, sizes = ragged.runs(group_ids[order])
    hubs = np.empty_like(order)
    group_sizes = np.empty_like(order)
    hubs[order], group_sizes[order] = np.repeat(order[group_starts], sizes), np.repeat(
        sizes, sizes
    )
    return hubs, group_sizes


def _word_classes(hashes: np.ndarray) -> np.ndarray:
    lexicon_hashes, classes = _lexicon()
    return classes[
        pc.index_in(hashes, pa.array(lexicon_hashes)).fill_null(-1).to_numpy()
    ]


@cache
def _lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their classes, with the class for unknown words appended."""
    terms = Terms.of([*CUE_WORDS, " ".join([ROLE_WORDS, *STOP_WORDS])])
    order = np.argsort(terms.hashes, kind="stable")
    return terms.hashes[order], np.append(
        ragged.segment_ids(terms.counts)[order] + 1, _NO_CUE
    )
