"""Tests for main text extraction. The pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhawk.llm.main_text import (
    Label,
    extract_main_text,
    propagate_labels,
    extract_page_text,
)
from tallyhawk.llm.queries import page_texts
from tests.helpers import assert_same_rows, read_table, values
from tests.llm.texts import table, add_conflicting_columns

FIRST_PARAGRAPH = " ".join(
    ["The river rose in the night, and by morning it was at the door of the mill."] * 3
)
SECOND_PARAGRAPH = " ".join(
    ["It is not the first time that this has happened to the people of the valley."] * 3
)
KEYWORDS = (
    "weather flood rain storm forecast radar warnings rivers levels maps alerts updates"
)
LINKS = '<a href="/a">Home</a> | <a href="/b">World news</a> | <a href="/c">Sport</a>'


def test_falls_back_to_block_heuristics_without_markup_hints():
    blocks = [
        LINKS,
        "Log in",
        KEYWORDS,
        "<h1>Flood</h1>",
        FIRST_PARAGRAPH,
        "No one was hurt.",
        SECOND_PARAGRAPH,
        "Print",
        LINKS,
        "© Mill",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        "No one was hurt.",
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("first_pass", "edge", "final"),
    [
        ("CSSC", None, "CCCC"),
        ("CSB", None, "CBB"),
        ("BLSC", None, "BCCC"),
        ("BLLB", None, "BBBB"),
        ("BL", None, "BB"),
        ("BL", Label.CONTENT, "BC"),
        ("SS", None, "BB"),
    ],
)
def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours(
    first_pass, edge, final
):
    label_by_initial = {label.name[0]: label for label in Label}
    labels = propagate_labels(
        [label_by_initial[initial] for initial in first_pass], edge
    )
    assert "".join(label.name[0] for label in labels) == final


@pytest.mark.parametrize(
    "wrapper", ["article", "main", 'div class="post-content has-sidebar"', "div"]
)
def test_removes_prose_like_boilerplate_around_article(wrapper):
    page = f"""<html><head><title>{FIRST_PARAGRAPH}</title><style>p {{}}</style></head><body class="sidebar">
        <header><p>{FIRST_PARAGRAPH}</header><div id="cookieNotice">{FIRST_PARAGRAPH}</div>
        <{wrapper}><h1 id="comments">Flood</h1><p>{FIRST_PARAGRAPH}<script>var end = "</p>";</script>
        <div class="ad-slot">{SECOND_PARAGRAPH}</div><aside>{SECOND_PARAGRAPH}</aside><p hidden>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <form><p>{FIRST_PARAGRAPH}</p><button>Send</button></form>
        <section class="comments"><article>{FIRST_PARAGRAPH}</article></section></{wrapper.split()[0]}>
        <div role="complementary">{SECOND_PARAGRAPH}</div><footer>{SECOND_PARAGRAPH}"""
    assert extract_page_text(page).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_article_keeps_short_blocks_lists_and_tables_but_drops_link_blocks():
    page = f"""<form><article><header><h1><a href="/self">Tides</a></h1></header><p>High.<ul><li>one<li>two</ul>
        <table><tr><td>{KEYWORDS}<td>3 m</table><p>{LINKS}</p></article></form>"""
    assert extract_page_text(page).split("\n") == [
        "Tides",
        "High.",
        "one",
        "two",
        KEYWORDS,
        "3 m",
    ]


def test_detects_comments_by_heading_and_ignores_sidebar_layout_class():
    assert (
        extract_page_text(
            f'<div class="sidebar-left"><main><p>{FIRST_PARAGRAPH}<h2>12 Comments</h2><p>{SECOND_PARAGRAPH}'
        )
        == FIRST_PARAGRAPH
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<article><p> a &amp;lt;\n\t<b>b</b>c&nbsp;&#233;&#x1F600; <!-- no -->&lt;p&gt;<br>d<br> <br>e<![odd]>"
    assert extract_page_text(page) == "a &lt; bc é😀 <p> d\ne"


MARKUP_FRAGMENTS = [
    *'<>/&#;![]-=" x\n',
    "p",
    "li",
    "article",
    "script",
    "class",
    "9" * 5000,
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_handles_malformed_markup(page):
    assert all(
        line == " ".join(line.split()) for line in extract_page_text(page).split("\n")
    )


def test_extracts_articles_from_sample_pages(spark, samples):
    expected = []
    for page in read_table(samples / "sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, str(samples / "sf0.1")).collect(), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    deeply_nested, oversized_entity = (
        "<div><b>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 2000,
        f"<article>a&#{'9' * 5000};b",
    )
    rows = [
        (1, "u", None),
        (2, None, ""),
        *[(3, "u", LINKS)] * 2,
        (4, "u", oversized_entity),
        (None, "u", deeply_nested),
    ]
    extracted_df = extract_main_text(
        add_conflicting_columns(table(spark, "pages", rows))
    )
    expected_texts = ["", "", "", "", "a\ufffdb", "\n".join([FIRST_PARAGRAPH] * 2000)]
    assert values(extracted_df) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(table(spark, "pages", [])).isEmpty()
