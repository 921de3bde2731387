"""All HTML pages in this module are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperlake.llm import queries
from paperlake.llm.html_extraction import DEFAULT_RULES, extract_main_text
from tests.comparison import values
from tests.llm.helpers import make_df, read_table_rows

main_text = DEFAULT_RULES.main_text

FIRST, SECOND, OTHER = (
    f"The {subject} of the valley was measured in the spring, and it is now clear that the older maps were wrong "
    "about it, which is why the council has asked for a new look at all of the land by the river."
    for subject in ("depth", "width", "soil")
)
MENU = (
    "<div><a href=/>Home</a> <a href=/news>News</a> | <a href=/about>About us</a></div>"
)
MARKUP_PIECES = [
    *"<>/='\" &;!-",
    *"a p li td br h1 header main form script <!-- <![ &#".split(),
]
TAG_CLOUD = (
    "<div>" + "valley river maps council spring depth width soil " * 5 + "</div>"
)


def test_query_extracts_article_from_each_page(spark, export_dir):
    expected = []
    for row in read_table_rows(export_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", row["html"] or "", re.DOTALL)
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("<p>|</h1>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert values(
        queries.page_articles(spark, export_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_classifies_blocks_by_density_and_neighbors_without_semantic_markup():
    page = f"""<div>Site name</div>{MENU}<div>Short between bad</div>{TAG_CLOUD}
        <div><h2>Title</h2><p>{FIRST}<p>Short between good.<p>{SECOND}<p>Short at the end.</div>
        <div>Print</div>{MENU}<div>&copy; Somebody</div>"""
    assert main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Short between good.",
        SECOND,
        "Short at the end.",
    ]


def test_keeps_borderline_text_only_next_to_main_content():
    borderline = "It was a part of the plan that they had made for the rest of the year and the next."
    assert (
        main_text(f"{MENU}<div>{borderline}</div><div>{FIRST}</div>{MENU}")
        == f"{borderline}\n\n{FIRST}"
    )
    assert main_text(f"<div>{borderline}</div>{MENU}<div>{FIRST}</div>") == FIRST
    assert (
        main_text(f"<div>{borderline}</div><h1>Title</h1><div>{FIRST}</div>")
        == f"Title\n\n{FIRST}"
    )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{OTHER}</p></{tag}>"
            for tag in "nav aside footer header form script style noscript".split()
        ),
        *(
            f"<div class='box {name}'>{OTHER}</div>"
            for name in "ad cookie-notice siteFooter sidebar_left".split()
        ),
        f"<section id=comments><h3>Comments</h3><article><p>{OTHER}</p></article></section>",
        f"<div role=navigation>{OTHER}</div><div hidden>{OTHER}</div><p style='display: none'>{OTHER}</p>",
        f"<!-- <p>{OTHER}</p> --><ul><li><a href=/one>{OTHER}</a><li><a href=/two>{OTHER}</a></ul>",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_that_resembles_prose(furniture, wrapper):
    page = f"{furniture}<{wrapper}><p>{FIRST}</p>{furniture}<p>{SECOND}</p></{wrapper}>{furniture}"
    assert main_text(page) == f"{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><p>a&amp;b &lt;p&gt; &#233;\n\t x<b>y</b>z<br>w<br> <br>v",
            "a&b <p> é xyz w\n\nv",
        ),
        (
            "<ARTICLE><P title='a > b'>1 < 2<script>'</p>'</SCRIPT> ok <button>Share</button><p cut='off",
            "1 < 2 ok",
        ),
        (
            f"<div>{OTHER}</div><article><header><h1>Title</h1>Sign in</header><p>Yes.</p></article>",
            "Title\n\nYes.",
        ),
        (
            f"<body class=sidebar><form><div class=sidebar-layout><main>{FIRST}</main></div></form>",
            FIRST,
        ),
        (
            f"<article>Teaser</article>{MENU}<div class='post tag-ads'>{FIRST}</div>",
            FIRST,
        ),
        (f"<ul><li class=ad>Buy<li>{FIRST}</ul></span></div>", FIRST),
        (
            "<main><div class=entry-header><h1>Title</h1>By somebody</div><p>Yes.",
            "Title\n\nYes.",
        ),
        ("just words", "just words"),
        (f"<title>Title</title>{MENU}", ""),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_PIECES)).map("".join))
def test_normalizes_block_whitespace_for_any_input(page):
    assert all(
        block == " ".join(block.split()) for block in main_text(page).split("\n\n")
    )


@pytest.mark.parametrize(
    "repeated", ["<div>", "<a ", "<b x='", "</i>", "<!--", "<script>", "<b><p>x"]
)
def test_parses_pathological_pages_in_linear_time(repeated):
    assert main_text(f"<p>{FIRST}</p>{repeated * 50_000}").startswith(FIRST)


def test_handles_edge_case_rows(spark):
    long_page = "".join(f"<p>{i} {FIRST}" for i in range(5000))
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, FIRST, "old"),
        (2, FIRST, "old"),
        (3, long_page, "old"),
    ]
    pages_df = make_df(spark, rows, "page_id long, html string, text string")
    long_text = "\n\n".join(f"{i} {FIRST}" for i in range(5000))
    expected = [(None, ""), (1, ""), (2, FIRST), (2, FIRST), (3, long_text)]
    assert values(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
