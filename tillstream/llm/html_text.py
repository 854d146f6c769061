"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first pass classifies
each block independently by length, stop word density and link density. The second pass assigns undecided blocks
the label of their nearest good or bad neighbours.

Semantic markup is also used. Blocks inside elements marked as menus, adverts or similar boilerplate are bad, and a
heading that matches the page title is good. The boundaries of a marked article count as good neighbours for the
undecided blocks inside it, while page boundaries count as bad. Blocks outside the article follow the usual rules.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from itertools import accumulate, groupby

from pyspark.sql import Column

from tillstream.functions import ColumnOrName
from tillstream.llm.runtime import decode_texts, map_texts
from tillstream.llm.terms import STOP_WORDS

# Tag categories: block boundaries, void elements, non-prose elements, boilerplate containers and headings.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)

# Names such as "has-sidebar" or "tag-social" describe an element's state or topic rather than its role.
_STATE_NAME = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,}")
_WORD = re.compile(r"\w+")

# Sentence-ending punctuation in the Latin, Chinese, Devanagari and Arabic scripts.
_SENTENCE_ENDS = tuple(".!?。！？।؟")

# Content landmark levels, from least to most specific.
_UNMARKED, _MAIN, _ARTICLE = range(3)


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in characters; densities are fractions of a block's characters or words."""

    short_length: int = 70
    long_length: int = 140
    max_link_density: float = 0.4
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def main_text(html: ColumnOrName, rules: BlockRules = BlockRules()) -> Column:
    """Extract a page's content blocks in order, one per line, with entities decoded and whitespace collapsed.

    Returns an empty string for null or empty pages and pages without main content. Malformed markup is parsed
    leniently, and pages are never truncated. The result is independent of other rows and columns.
    """
    return map_texts(
        html,
        lambda pages: [extract(page, rules) for page in decode_texts(pages)],
        "string",
    )


def extract(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = _BlockParser.blocks_of(html)
    # Some sites wrap the entire page, including the article, in a form or an element with a boilerplate name.
    wrapper_depth = min((block.place.furniture for block in blocks), default=0)
    landmarks: dict[int, list[int]] = {}
    for i, block in enumerate(blocks):
        if block.place.marking and block.place.furniture == wrapper_depth:
            landmarks.setdefault(block.place.marking, []).append(i)
    allowed_depth = wrapper_depth if landmarks else 0
    labels = [
        (
            BlockLabel.BAD
            if block.place.furniture > allowed_depth
            else _classify_block(block, rules)
        )
        for block in blocks
    ]
    for level, indices in landmarks.items():
        # Short text in the main element but outside the article, such as "Back to top", is not standalone content.
        length = sum(
            len(blocks[i].text) for i in indices if labels[i] is not BlockLabel.BAD
        )
        if level == max(landmarks) or length >= rules.short_length:
            landmark_mask = _classify_by_context(
                [blocks[i] for i in indices],
                [labels[i] for i in indices],
                BlockLabel.GOOD,
            )
            for i, keep in zip(indices, landmark_mask):
                labels[i] = BlockLabel.GOOD if keep else BlockLabel.BAD
    keep_mask = _classify_by_context(blocks, labels, BlockLabel.BAD)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    UNCLEAR = auto()


@dataclass(frozen=True)
class _Place:
    """Context that a text node inherits from its ancestors. `furniture` is the number of boilerplate ancestors."""

    is_silent: bool = False
    furniture: int = 0
    is_link: bool = False
    is_heading: bool = False
    marking: int = _UNMARKED

    def inside(self, tag: str, attributes: dict[str, str | None]) -> "_Place":
        if (
            tag in ("html", "body")
            or tag in ("p", "li", "div", "span")
            and not attributes
        ):
            return self
        attribute_text = _STATE_NAME.sub(
            "", " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        )
        names = {part.lower() for part in _NAME_PART.findall(attribute_text)}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_page_header = (tag == "header" or "header" in names) and not self.marking
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or is_page_header
            or bool(names & BOILERPLATE_NAMES)
        )
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_main = tag == "main" or attributes.get("role") == "main"
        return _Place(
            is_silent=self.is_silent or tag in IGNORED_TAGS or is_hidden,
            furniture=self.furniture + is_boilerplate,
            is_link=self.is_link or (tag == "a" and "href" in attributes),
            is_heading=self.is_heading or tag in HEADING_TAGS,
            marking=max(self.marking, _ARTICLE * is_article, _MAIN * is_main),
        )


@dataclass(frozen=True)
class _Block:
    """A text block. `shared_depth` is the number of ancestors it shares with the previous block."""

    text: str
    link_density: float
    place: _Place
    shared_depth: int
    is_headline: bool


def _classify_block(block: _Block, rules: BlockRules) -> BlockLabel:
    if block.link_density > rules.max_link_density and not (
        block.place.is_heading and block.place.marking
    ):
        return BlockLabel.BAD
    if block.is_headline:
        return BlockLabel.GOOD
    if len(block.text) < rules.short_length:
        return BlockLabel.UNCLEAR
    words = _WORD.findall(block.text.lower())
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return BlockLabel.GOOD
    if stop_density >= rules.low_stop_density:
        return BlockLabel.NEAR_GOOD
    # A sentence or landmark block with few stop words is likely another language, a table or code, not a tag cloud.
    return (
        BlockLabel.UNCLEAR
        if block.place.marking or block.text.endswith(_SENTENCE_ENDS)
        else BlockLabel.BAD
    )


def _classify_by_context(
    blocks: list[_Block], labels: list[BlockLabel], boundary_label: BlockLabel
) -> list[bool]:
    """Return a mask of the blocks to keep. Undecided blocks take their neighbours' label when both agree.

    Between a good and a bad neighbour, a block takes the label of the one closer in the DOM tree. On a tie, the
    content extends to its outermost near-good block, or starts at a heading. Inside a landmark, where
    `boundary_label` is good, one good neighbour is sufficient.
    """
    inner_depths = [block.shared_depth for block in blocks[1:]]
    boundary_depth = min(inner_depths, default=0)
    shared_depths = [boundary_depth, *inner_depths, boundary_depth]
    keep_mask: list[bool] = []
    for is_decided, group in groupby(
        labels, lambda label: label in (BlockLabel.GOOD, BlockLabel.BAD)
    ):
        run = range(len(keep_mask), len(keep_mask) + len(list(group)))
        if is_decided:
            keep_mask += [labels[i] is BlockLabel.GOOD for i in run]
            continue
        good_before = (
            labels[run.start - 1] if run.start else boundary_label
        ) is BlockLabel.GOOD
        good_after = (
            labels[run.stop] if run.stop < len(labels) else boundary_label
        ) is BlockLabel.GOOD
        if good_before == good_after:
            keep_mask += [good_before] * len(run)
            continue
        candidates = [
            i
            for i in run
            if labels[i] is BlockLabel.NEAR_GOOD
            or (good_after and blocks[i].place.is_heading)
        ]
        first = run.start if good_before else min(candidates, default=run.stop)
        last = run.stop if good_after else max(candidates, default=-1)
        for i, (prev_depth, next_depth) in zip(
            run, _neighbour_shared_depths(shared_depths[run.start : run.stop + 1])
        ):
            is_good = (
                first <= i <= last
                if prev_depth == next_depth
                else (prev_depth > next_depth) == good_before
            )
            keep_mask.append(is_good or boundary_label is BlockLabel.GOOD)
    return keep_mask


def _neighbour_shared_depths(shared_depths: list[int]) -> Iterator[tuple[int, int]]:
    """Return the depths that each block in a run shares with the blocks just before and just after the run."""
    return zip(
        accumulate(shared_depths[:-1], min),
        reversed(list(accumulate(shared_depths[:0:-1], min))),
    )


class _BlockParser(HTMLParser):
    """Split a page into text blocks. End tags also close any open descendants; unmatched end tags are ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._blocks: list[_Block] = []
        self._open = [("", _Place())]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Place]] = []
        self._after_line_break = False
        self._title = ""
        self._least_depth = 0
        self._shared_depth: int | None = None

    @classmethod
    def blocks_of(cls, html: str) -> list[_Block]:
        parser = cls()
        # HTMLParser may reject marked sections and overlong references, which browsers read as comments and U+FFFD.
        parser.feed(_OVERLONG_CHAR_REFERENCE.sub("&#0", html).replace("<![", "<! ["))
        parser.close()
        parser._end_block()
        return parser._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
            if tag in ("li", "dd", "dt", "td", "th") and self._open[-1][0] == tag:
                self._close(tag)
        elif tag == "a":
            self._close(tag)
        elif tag == "br":
            if self._after_line_break:
                self._end_block()
            self.handle_data(" ")
            self._after_line_break = True
        if tag not in VOID_TAGS:
            self._open.append((tag, self._open[-1][1].inside(tag, dict(attrs))))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        tag, context = self._open[-1]
        if tag == "title" and not self._title:
            self._title = " ".join(data.split())
        if context.is_silent:
            return
        self._pieces.append((data, context))
        if data.strip():
            if self._shared_depth is None:
                self._shared_depth = self._least_depth
            self._least_depth, self._after_line_break = len(self._open), False

    def _close(self, tag: str) -> None:
        remaining = self._open_counts[tag] - 1
        while 0 <= remaining < self._open_counts[tag]:
            self._open_counts[self._open.pop()[0]] -= 1
        self._least_depth = min(self._least_depth, len(self._open))

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        shared_depth, self._shared_depth = self._shared_depth, None
        if shared_depth is None:
            return
        min_boilerplate_depth = min(
            context.furniture for data, context in fragments if data.strip()
        )
        fragments = [
            (data, context)
            for data, context in fragments
            if context.furniture <= min_boilerplate_depth
        ]
        text = " ".join("".join(data for data, _ in fragments).split())
        link_length = sum(
            len(" ".join(data.split()))
            for data, context in fragments
            if context.is_link
        )
        context = next(context for data, context in fragments if data.strip())
        # Titles often include the site name, which may also be a heading, so a headline must cover most of the title.
        is_headline = (
            context.is_heading
            and 2 * len(text) > len(self._title)
            and text in self._title
        )
        self._blocks.append(
            _Block(text, link_length / len(text), context, shared_depth, is_headline)
        )
