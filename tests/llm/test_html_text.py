"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from catalake.llm.html_text import extract_main_text, extract_page_text
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
OTHER = generate_text(3, 25)
LINKS = "".join(
    f'<li><a href="/{seed}">{generate_text(seed, 6)}</a>' for seed in range(9)
)


def test_extracts_text_dense_region_without_semantic_markup():
    page = f"""<div><ul>{LINKS}</ul></div><div>Sign in today</div>
        <div><h1>Title</h1><p>{FIRST}</p><p>Short.</p><p><a href="/x">A link</a></p><p>{SECOND}</p></div>
        <div><h3>More</h3><p>{OTHER}</p></div><div>Imprint</div>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nShort.\nA link\n{SECOND}"


def test_keeps_second_text_dense_region_of_similar_length():
    page = f"<div><p>{FIRST}</p></div><div>Buy now</div><div><p>{SECOND}</p></div>"
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"
    assert (
        extract_page_text(f"<div>{FIRST}</div><div>Short.</div><div>{SECOND}</div>")
        == f"{FIRST}\nShort.\n{SECOND}"
    )


def test_keeps_main_article_with_links_and_drops_teasers():
    link_text = "\n".join(generate_text(seed, 6) for seed in range(9))
    page = f"<article><p>{FIRST}<ul>{LINKS}</ul><p>End.</article><article><p>{OTHER}</article>"
    assert extract_page_text(page) == f"{FIRST}\n{link_text}\nEnd."


def test_removes_boilerplate_regardless_of_length():
    long_text = generate_text(4, 500)
    page = f"""<head><title>Site</title><style>p {{}}</style><script>let a = "</p><p>{long_text}";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice"><p>{long_text}</div>
        <main><article><header><h1><a href="/">Title</a></h1></header><p>{FIRST}<div class="ad-slot">{long_text}</div>
        <!-- <p>{long_text}</p> --><form><label>Mail<input></label></form><div><div><p>End.</div></div>
        <p hidden>{long_text}<p style="display: none">{long_text}</p></article>
        <section class="comments"><article><p>{long_text}</p></article></section></main>
        <aside>{long_text}</aside><div><p>{long_text}</p></div><footer>{long_text}</footer>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nEnd."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p>d<br>e</p>", "a b c\nd\ne"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9; &copy;</p>", "<b> &amp; éé ©"),
        ("<P>un<B>bro</b>ken <img alt='a > b'>1 < 2</i>", "unbroken 1 < 2"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<article><p><b>open<br><p>more</article><footer>gone", "open\nmore"),
        ("<p>cut <a href='/x", "cut"),
        ("<p>a</p><script>never closed <p>b", "a"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("no markup", "no markup"),
        (f"<nav>{FIRST}</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_handles_block_elements_entities_and_malformed_html(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&\n",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<article>",
                "<!--",
                "<a href>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


@pytest.mark.parametrize("start", ["<div>", "<a b='", "<!--", "<", "</b>", "<script "])
def test_parses_pathological_pages_in_linear_time(start):
    assert extract_page_text("<p>text</p>" + start * 50_000).startswith("text")


def test_handles_edge_case_rows(spark):
    long_text = generate_text(5, 200_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀 x"),
        (3, "u", f"<p>{long_text}"),
        (3, "u", f"<p>{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, text string, html string")
    )
    actual = collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    )
    assert actual == [
        (None, "😀 x", 3),
        (1, "", 0),
        (2, "", 0),
        (3, long_text, len(long_text)),
        (3, long_text, len(long_text)),
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0
