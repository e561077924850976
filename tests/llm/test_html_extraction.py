"""Test main text extraction on the sample dataset and on synthetic pages with other layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_extraction import extract_main_text, parse_main_text
from tests.llm.corpus import (
    create_df,
    sort_rows,
    generate_text,
    collect_dicts,
    read_sample_rows,
    collect_sorted_tuples,
)

ONE, TWO, THREE, NOISE = (
    " ".join(generate_text(seed, 70).split()) for seed in range(4)
)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{number}">{NOISE[:60]}</a></li>' for number in range(30)
)
HTML_FRAGMENTS = "<p>|</p>|<div>|</div>|<li>|<td>|<a href>|</a>|<br>|<h1>|</h2>|<nav>|<svg>|<article>|<|&|x".split(
    "|"
)

LAYOUTS = {
    "unnamed containers": f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><p>{NOISE[:70]}</p></div>",
    "a table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>{NOISE[:40]}</table>",
    "longer comments": f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{f"<p>{NOISE}</p>" * 20}</div>',
    "comments as articles": f"<article>{ARTICLE_HTML}<section><article><p>{NOISE}</p></article></section></article>",
    "furniture inside": (
        f'<article><p>{ONE}</p><div class="ad-slot">{NOISE}</div><aside><p>{NOISE}</p></aside><p>{TWO}</p>'
        f"<form><label>{NOISE}</label></form><div><ul>{LINKS_HTML}</ul></div><p hidden>{NOISE}</p><p>{THREE}</p>"
        f'<p style="display: none">{NOISE}</p><footer>{NOISE}</footer></article>'
    ),
    "split by an advert": f'<div><p>{ONE}</p><p>{TWO}</p></div><div class="ads">{NOISE}</div><div><p>{THREE}</p></div>',
    "sections": "<div>"
    + "".join(
        f"<section><div><p>{text}</p></div></section>" for text in (ONE, TWO, THREE)
    ),
    "divisions as paragraphs": f"<div><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div></div><ul>{LINKS_HTML}</ul>",
    "line breaks as paragraphs": f"<div>{ONE}<br><br>{TWO}<br/> <br/>{THREE}</div><div>{NOISE[:20]}</div>",
    "a list and a quotation": f"<div><p>{ONE}<blockquote>{TWO}</blockquote><ul><li>{THREE}</ul></div>",
    "a misleading wrapper": f'<div class="has-sidebar"><main>{ARTICLE_HTML}</main><div class="sidebar">{NOISE}</div></div>',
    "a form around the page": f'<form><div class="cookie-notice">{NOISE}</div><article>{ARTICLE_HTML}</article></form>',
    "a site header": f"<header><h1>Site</h1><p>{NOISE}</p></header><div>{ARTICLE_HTML}</div><footer><p>{NOISE}</p></footer>",
    "a wrapper with a property": f'<div class="with-sidebar"><div>{ARTICLE_HTML}</div><div id="sidebar">{NOISE}</div></div>',
    "a wrapper named for both": f'<div class="content-sidebar"><div>{ARTICLE_HTML}</div><div id="sidebar">{NOISE}</div></div>',
    "a post that allows comments": f'<article class="post has-comments comments-open">{ARTICLE_HTML}</article>',
    "a post with topics": f'<div class="post category-social tag-cookies">{ARTICLE_HTML}</div>',
    "comments with a title": f'<div>{ARTICLE_HTML}</div><div id="comments"><h1>Yours</h1>{f"<p>{NOISE}</p>" * 9}</div>',
    "a sidebar with a title": f'<div>{ARTICLE_HTML}</div><div class="sidebar"><h1>About</h1><p>{NOISE}<p>{NOISE}</div>',
    "a dialog with a title": f'<article>{ARTICLE_HTML}<div role="dialog"><h1>Join</h1><p>{NOISE}</p></div></article>',
    "a list of comments": f'<div>{ARTICLE_HTML}</div><ol class="commentlist">{f"<li><p>{NOISE}" * 20}</ol>',
    "counted comments": f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3>{f'<p>{NOISE}</p>' * 12}</div>",
    "a teaser": f'<article>{ARTICLE_HTML}</article><article><h2><a href="/x">Next</a></h2><p>{NOISE[:100]}</p></article>',
    "a longer notice": f'<div class="cookie-text">{f"<p>{NOISE}</p>" * 9}</div><article>{ARTICLE_HTML}</article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    page = (
        f"<html><head><title>Title</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert parse_main_text(page) == f"{ONE}\n\n{TWO}\n\n{THREE}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp; b &lt;p&gt; &#233;&#x41; &copy &am</p>", "a & b <p> éA © &am"),
        ("<p> one\n\ttwo&nbsp;<b>th</b>ree<br>four </p>", "one two three four"),
        (
            '<script>x = "</p><p>no"</script><style>p {}</style><!-- <p>no --><p>yes',
            "yes",
        ),
        (
            "<article><header><h1>Title</h1></header><p><b>open<p>next</i></span>",
            "Title\n\nopen\n\nnext",
        ),
        (
            '<p>See <a href="/x">this long and detailed report</a>.</p>',
            "See this long and detailed report.",
        ),
        ("plain text", "plain text"),
        (f"<p>a&#{'9' * 5_000};b", "a\ufffdb"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("<![oddity]><p>after", "after"),
        (
            '<article><h2 id="related-work">Others</h2><h2 class="section-header">Ours</h2>',
            "Others\n\nOurs",
        ),
        (
            '<div><div class="post-header"><h1>Title</h1></div><p>Text.</p></div>',
            "Title\n\nText.",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ('<p>cut off <a href="/x', "cut off"),
        ("<p>shown<!-- never <b>closed</b>", "shown"),
        ("<p>1 < 2 <", "1 < 2 <"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:25],
)
def test_parses_markup_like_a_browser(page, text):
    assert parse_main_text(page) == text


@pytest.mark.parametrize(
    ("opening", "nested", "repeated"),
    [
        ("", "", "<a "),
        ("", "", "<!-- >"),
        ("<h1><div>", "<b>", "</h2>"),
        ("<li><ul>", "<div>", "<li></li>"),
    ],
)
def test_parses_pathological_markup_within_time_limit(opening, nested, repeated):
    # Synthetic, deliberately malformed pages. Scanning backward or forward at every tag would take minutes.
    start_time = time.process_time()
    assert (
        parse_main_text("<p>x</p>" + opening + nested * 30_000 + repeated * 30_000)
        == "x"
    )
    assert time.process_time() - start_time < 10


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = parse_main_text(" ".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_extracts_articles_from_sample(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.page_texts(spark, sample_dir), "*"
    ) == sort_rows(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (None, "<p>x"),
        (3, f"<p>{ONE}" * 3_000),
    ]
    extracted_df = extract_main_text(create_df(spark, rows), html_col="text")
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (None, "x"),
        (3, "\n\n".join([ONE] * 3_000)),
    ]
    assert collect_sorted_tuples(extracted_df, "doc_id", "text") == sort_rows(expected)
    assert collect_dicts(extract_main_text(create_df(spark, []), html_col="text")) == []
