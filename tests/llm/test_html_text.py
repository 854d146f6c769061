import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tillstream.llm.html_text import extract, main_text

LONG_PARAGRAPH = (
    "The river rose in the night, and by the morning it had covered the lower road to the mill. "
    * 2
    + "It fell."
)
MEDIUM_PARAGRAPH = "Most of the people in the valley had left their houses before the water came to them."
KEYWORDS = "cheap flights hotel deals rental cars city breaks cruises travel insurance airport parking"
LINKS = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'


def to_html_paragraphs(*texts):
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "blocks, kept",
    [
        (
            [LINKS, LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH, LINKS],
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        (
            [LONG_PARAGRAPH, LINKS, "Short.", LINKS, LONG_PARAGRAPH],
            [LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (["Log in", LONG_PARAGRAPH, "Print this page"], [LONG_PARAGRAPH]),
        (
            [LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH, "Back to top", LINKS],
            [LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH],
        ),
        ([LINKS, MEDIUM_PARAGRAPH, LINKS, LONG_PARAGRAPH], [LONG_PARAGRAPH]),
        (
            [LINKS, "Monday", "<h1>Flood</h1>", "Short.", LONG_PARAGRAPH],
            ["Flood", "Short.", LONG_PARAGRAPH],
        ),
        ([LONG_PARAGRAPH, KEYWORDS, LONG_PARAGRAPH], [LONG_PARAGRAPH, LONG_PARAGRAPH]),
        ([LINKS, "Short."], []),
    ],
)
def test_classifies_ambiguous_blocks_by_neighbours_when_page_has_no_landmarks(
    blocks, kept
):
    assert extract(to_html_paragraphs(*blocks)) == "\n".join(kept)


def test_classifies_ambiguous_blocks_by_neighbour_in_same_element():
    story = to_html_paragraphs("By a witness", LONG_PARAGRAPH, "It is over.")
    teaser = to_html_paragraphs(MEDIUM_PARAGRAPH, LINKS)
    page = f"<body>{LINKS}<p>Log in<div>{story}</div><div>{teaser}</div></body>"
    assert extract(page) == f"By a witness\n{LONG_PARAGRAPH}\nIt is over."


@pytest.mark.parametrize(
    "heading, kept",
    [
        ("Flood closes the road", "Flood closes the road\nIt fell."),
        ("Valley News", ""),
        ("Other", ""),
    ],
)
def test_keeps_short_article_when_heading_matches_most_of_title(heading, kept):
    page = f"<title>Flood closes the road | Valley News</title>{LINKS}<div><h1>{heading}</h1><p>It fell.</div><p>Top"
    assert extract(page) == kept


def test_keeps_prose_in_language_without_known_stop_words():
    finnish = "Joki nousi yöllä, ja aamuun mennessä vesi oli peittänyt myllylle johtavan tien kokonaan."
    assert (
        extract(to_html_paragraphs(LONG_PARAGRAPH, finnish, LONG_PARAGRAPH, KEYWORDS))
        == f"{LONG_PARAGRAPH}\n{finnish}\n{LONG_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{LONG_PARAGRAPH}</p></{tag}>"
            for tag in ("nav", "aside", "footer", "form", "noscript", "template")
        ),
        *(
            f'<div class="{name}"><p>{LONG_PARAGRAPH}</div>'
            for name in ("ad", "x cookie-notice", "readerComments", "side_ads")
        ),
        f'<section id="comments"><article><p>{LONG_PARAGRAPH}</article></section>',
        f'<div role="complementary">{LONG_PARAGRAPH}</div><p hidden>{LONG_PARAGRAPH}<p style="display: none">{LONG_PARAGRAPH}</p>',
        f'<script>var a = "</p><p>{LONG_PARAGRAPH}";</script><style>p {{}}</style><!-- {LONG_PARAGRAPH} --><![if x]><![odd[ y ]]>',
    ],
)
@pytest.mark.parametrize("frame", ["{}", "<article>{}</article>"])
def test_removes_boilerplate_elements_even_when_they_contain_prose(furniture, frame):
    assert (
        extract(
            frame.format(to_html_paragraphs(LONG_PARAGRAPH, furniture, LONG_PARAGRAPH))
        )
        == f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"
    )


def test_keeps_short_and_keyword_blocks_inside_article_and_only_prose_outside():
    article = to_html_paragraphs(
        '<header><h1><a href="/1">Flood</a></h1></header>', KEYWORDS, LINKS, "End."
    )
    page = f'<title>T</title><body class="has-sidebar"><header>Site</header><article>{article}</article><p>{LONG_PARAGRAPH}'
    assert extract(page) == f"Flood\n{KEYWORDS}\nEnd.\n{LONG_PARAGRAPH}"
    for boilerplate in (
        "Print this page",
        KEYWORDS,
        LINKS + MEDIUM_PARAGRAPH,
        f"<footer>{LONG_PARAGRAPH}</footer>",
    ):
        assert (
            extract(page.replace(LONG_PARAGRAPH, boilerplate))
            == f"Flood\n{KEYWORDS}\nEnd."
        )


@pytest.mark.parametrize(
    "frame", ["<main>{}</main>{}", "<main>{}{}</main>", "<div>{}</div>{}"]
)
def test_keeps_main_content_next_to_teaser_article(frame):
    story = ["By a witness", LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH, "It is over."]
    page = (
        LINKS
        + frame.format(
            to_html_paragraphs(*story), '<article class="card">Also today</article>'
        )
        + LINKS
    )
    assert extract(page).splitlines() == [*story, "Also today"]


@pytest.mark.parametrize("body", [LONG_PARAGRAPH, "It fell."])
def test_keeps_headline_and_lead_directly_before_article(body):
    page = to_html_paragraphs(
        LINKS,
        "Log in",
        "<h1>Flood</h1>",
        MEDIUM_PARAGRAPH,
        f"<article>{body}</article>",
        "Back to top",
    )
    assert extract(page).splitlines() == ["Flood", MEDIUM_PARAGRAPH, body]


def test_removes_short_blocks_around_article_in_main_element():
    assert (
        extract(
            f"<main><p>Log in<article>{LONG_PARAGRAPH}</article><p>Back to top</main>"
        )
        == LONG_PARAGRAPH
    )


@pytest.mark.parametrize(
    "wrapper",
    ['<form id="page">{}</form>', '<div class="content-sidebar-wrap">{}</div>'],
)
def test_page_wrapper_is_not_classified_as_boilerplate(wrapper):
    assert (
        extract(
            wrapper.format(
                f"<nav>Menu</nav><article>{LONG_PARAGRAPH}<aside>{MEDIUM_PARAGRAPH}</aside></article>"
            )
        )
        == LONG_PARAGRAPH
    )


def test_handles_entities_inline_markup_line_breaks_and_unclosed_tags():
    page = "<article><p><b>A&amp;amp;B &lt;i&gt;\n caf<i>&eacute;</i>&#33;<br>next<br> <br>new<p>open<li>x&nbsp;y<li>z"
    assert extract(page) == "A&amp;B <i> café! next\nnew\nopen\nx y\nz"


@settings(deadline=None)
@given(st.lists(st.text()))
def test_arbitrary_article_text_round_trips(texts):
    page = f"{LINKS}<article>{''.join(f'<p>{html.escape(text)}' for text in texts)}</article><footer>End</footer>"
    assert extract(page) == "\n".join(
        " ".join(text.split()) for text in texts if text.strip()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-=\"' a",
                "<p",
                "</p>",
                "<a href",
                "<nav>",
                "<![",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract("<article>" + "".join(fragments)), str)


def test_main_text_handles_empty_large_and_duplicate_pages_with_conflicting_columns(
    spark,
):
    pages = [
        None,
        "",
        to_html_paragraphs(LONG_PARAGRAPH),
        to_html_paragraphs(LONG_PARAGRAPH),
        "<div>" * 20_000 + to_html_paragraphs(*[LONG_PARAGRAPH] * 5000),
    ]
    rows = sorted(
        with_conflicting_columns(create_documents_df(spark, pages))
        .select("doc_id", main_text("text"))
        .collect()
    )
    assert [text for _, text in rows] == [
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n".join([LONG_PARAGRAPH] * 5000),
    ]
    assert create_documents_df(spark, []).select(main_text("text")).collect() == []
