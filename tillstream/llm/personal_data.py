"""Detect and redact personal data (PII) using patterns and a skip-chain conditional random field (CRF).

Matches from `data_patterns` are always accepted. The CRF adds names, and numbers that no pattern matches. Strong
evidence from a mention such as "Dr. Okafor" or "okafor@example.org" propagates along skip edges, so a bare "Okafor"
elsewhere in the text gets the same label.
"""

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import ColumnOrName
from tillstream.llm.data_patterns import Span, find_pattern_spans
from tillstream.llm.mentions import LABELS, Mentions, build_untrained_crf
from tillstream.llm.runtime import decode_texts, map_texts
from tillstream.llm.skip_chain import SkipChainCrf

# Maximum number of annotated texts used to fit a model.
SAMPLE_ROWS = 2_000

# Training texts for the default model, one per line, with spans as [kind:text]. All people and numbers are fictional.
SEED_TEXTS = """\
Dear [name:Alice Brown], thank you for writing. Tomorrow [name:Alice] will get a reply from Lisbon.
Mr. [name:Okafor] opened the meeting. Minutes were taken. Later [name:Okafor] left, and [name:OKAFOR] is on the list.
Dr. [name:Mei Lin Tan] saw the results. Results vary, [name:Tan] said. Results will be published in March.
Frau [name:Vogel] kommt aus Hamburg. Hamburg liegt im Norden, sagt [name:Vogel].
Madame [name:Claire Petit] habite à Lyon. [name:Claire Petit] aime Lyon.
Hola [name:Marta], nos vemos en Sevilla. Gracias por todo, [name:Marta].
Hello [name:Tom], greetings from New York. New York is cold in January.
Hello from Oslo and hi to Central Station. Mrs. [name:HOLM] of Northern Rail agrees.
My name is [name:Jonas Weber] and I work at General Motors. Ask for [name:Jonas].
Ich heiße [name:Petra Klein]. Je m'appelle [name:Luc]. Signed by [name:Ivan Novak] in Prague.
Write to sara.quinn@example.org today. [name:Sara Quinn] answers on Monday.
[name:Diego] moved to Chile. Chile suits him: diego77@example.com is his address.
[name:Nadia] has the keys. Reach her at nadia@example.net. Nobody but [name:Nadia] has them.
Mrs. [name:Ferreira] runs the shop. For spare parts, try [name:ferreira] first.
Hi [name:Anton], the parcel came. Parcel post is slow, as [name:anton] knows.
Notes go to lena.roth@example.net, since [name:lena roth] keeps the notes.
Hello again, the file name changed twice. Say hi before leaving.
Phone: [phone:020 7946 0018]. Keep [phone:7946-0018] at hand in 2024.
Call me on [phone:555-0142] or fax [phone:030 5550199]. Room 12 is on floor 3.
Call 2 friends by 2025. The phone costs 499 euros, and mobile sales rose by 12000.
The office has +1 (202) 555-0175, so dial [phone:555-0175] from Boston.
Use +44 20 7946 0321 or just [phone:0321] inside the building.
Card [card:4000 1234 5678 9011] was refused. We charged 250 to card number [card:5500123456789012].
Paid with 4111 1111 1111 1111 on Friday. The receipt shows [card:1111] only.
The card costs 15 euros, and a visa takes 30 days or 1500 in fees.
Order 8830012745519283 shipped with 1200 units. Serial 55501234567 dates from 1999-12-31.
Version 3.12.1 came out in 2023. By 2023 it had 1400000 users and ISBN 978-3-16-148410-1.
Licensed under the Apache License. See the General Public License and the MIT License.
Water boils. Water freezes. Prices rose in Spain. Spain exports oranges. Nothing happened.
NASA and UNESCO met at the World Trade Center. Weather was fine. Sales Report Summary Table follows.
"""

_ANNOTATION = re.compile(r"\[(\w+):(.*?)\]")
_SPANS_TYPE = "array<struct<kind string, start int, end int, by_pattern boolean>>"


def pii_spans(text: ColumnOrName, model: SkipChainCrf | None = None) -> Column:
    """Return all PII spans in a text, each with `kind`, `start`, `end` (code points, exclusive) and `by_pattern`.

    Spans are sorted by kind (email, ip, card, phone, name), then start. Pattern matches are always kept and may
    overlap across kinds. Null and empty texts have no spans. The result is independent of other rows and columns.
    """
    model = model or default_model()
    return map_texts(
        text, lambda texts: find_spans(decode_texts(texts), model), _SPANS_TYPE
    )


def redact(docs_df: DataFrame, model: SkipChainCrf | None = None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as <EMAIL>, keeping all rows and columns.

    Overlapping spans are merged. Texts without PII, including null and empty ones, are unchanged. If present,
    `n_chars` is recomputed for modified texts. Rows are processed independently, including duplicates.
    """
    model = model or default_model()

    def redact_batch(raw_texts: list[bytes]) -> list[bytes]:
        texts = decode_texts(raw_texts)
        detections = zip(raw_texts, texts, find_spans(texts, model))
        return [
            _redact_spans(text, spans).encode() if spans else raw_text
            for raw_text, text, spans in detections
        ]

    redacted_text = F.when(
        F.col("text").isNotNull(),
        map_texts("text", redact_batch, "binary").cast("string"),
    )
    updated_cols = {"text": redacted_text}
    if "n_chars" in docs_df.columns:
        length = F.length(redacted_text).cast(docs_df.schema["n_chars"].dataType)
        updated_cols["n_chars"] = F.when(
            redacted_text != F.col("text"), length
        ).otherwise(F.col("n_chars"))
    return docs_df.withColumns(updated_cols)


def find_spans(
    texts: list[str], model: SkipChainCrf
) -> list[list[tuple[str, int, int, bool]]]:
    pattern_spans = [find_pattern_spans(text) for text in texts]
    mentions = Mentions.of(texts, pattern_spans)
    inferred_spans = mentions.spans_of(model.labels(mentions.graph))
    return list(map(_combine_and_sort_spans, pattern_spans, inferred_spans))


@cache
def default_model() -> SkipChainCrf:
    return _fit_crf([])


def fit(annotated_df: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SkipChainCrf:
    """Fit a CRF on the seed texts plus a hash-based sample of up to `sample_rows` rows of `text` and `spans`."""
    sample_df = (
        annotated_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text", "spans"))
        .limit(sample_rows)
    )
    return _fit_crf(
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample_df.collect()
    )


def parse_annotated(line: str) -> tuple[str, list[Span]]:
    """Parse a line with [kind:text] annotations into its plain text and spans."""
    text, *parts = _ANNOTATION.split(line)
    spans = []
    for kind, mention, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append(Span(kind, len(text), len(text) + len(mention)))
        text += mention + trailing_text
    return text, spans


def _fit_crf(examples: Iterable[tuple[str, list[Span]]]) -> SkipChainCrf:
    texts, spans = map(
        list, zip(*map(parse_annotated, SEED_TEXTS.splitlines()), *examples)
    )
    mentions = Mentions.of(texts, [find_pattern_spans(text) for text in texts])
    return build_untrained_crf().fitted(mentions.graph, mentions.labels_of(spans))


def _combine_and_sort_spans(
    certain: list[Span], inferred: list[Span]
) -> list[tuple[str, int, int, bool]]:
    flagged_spans = [(*span, True) for span in certain] + [
        (*span, False) for span in inferred
    ]
    return sorted(flagged_spans, key=lambda span: (LABELS.index(span[0]), span[1]))


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
