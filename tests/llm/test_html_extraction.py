"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan

HEAD = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>a='</p>'</script></head>"
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1>"
        "<p>By somebody</p></header>{body}<aside>{blurb}</aside></article>"
        "<section id='comments'>{comments}</section></main><footer><p>{blurb}</p></footer>"
    ),
    "named": (
        "<div class='cookieNotice'><p>{blurb}</p></div><div id='top-menu'>{links}</div>"
        "<div class='wrap has-sidebar'><div class='post'><h1>{title}</h1><div class='entry'>{body}"
        "<div class='ad ad300x250'>{blurb}</div></div></div><div class='sidebar'>{blurb}</div>"
        "<div class='comment-list'>{comments}</div></div><div class='site_footer'>{blurb}</div>"
    ),
    "nameless": (
        "<div class='x1'>{links}</div><div class='x2'><div class='x3'><h1>{title}</h1>{body}</div>"
        "<div class='x4'><h3>More</h3>{links}<p>{blurb}</p></div></div>"
        "<div class='x5'>{blurb}</div>"
    ),
    "table": (
        "<table><tr><td colspan=2>{links}<tr><td>{links}<td><h1>{title}</h1>{body}<td>{blurb}"
        "<tr><td>(c) Site</table>"
    ),
    "form around all": (
        "<form><div class='nav'>{links}</div><div class='content-sidebar-wrap'><div>"
        "<h1>{title}</h1>{body}</div><div class='sidebar'><p>{blurb}</p></div></div></form>"
    ),
    "captioned": (
        "{links}<div class='x1'><h1>{title}</h1><div><span>Advertisement</span><p>{blurb}</p></div>"
        "{body}</div><div class='x2'><h3>4 Comments</h3>{comments}</div>"
    ),
    "comments inside": (
        "{links}<article class='post comments-open'><h2>{title}</h2>{body}"
        "<div aria-label='Advertisement'><p>{blurb}</p></div><section>{comments}</section>"
        "<div itemprop='comment'><p>{blurb}</p></div></article>"
    ),
    "custom elements": (
        "<app-root>{links}<div><p>{blurb}</p></div><x-page><article><h1>{title}</h1>{body}"
        "<aside><x-card><p>{blurb}</p></x-card></aside><form><label><p>{blurb}</p></label></form>"
        "</article><div class='comments'><font>{comments}</div></x-page></app-root>"
    ),
    "named after its sidebar": (
        "<div class='page sidebar-left'><div class='sidebar'><div class='sidebar-inner'>{links}"
        "<p>{blurb}</p></div></div><div class='x1'><h2>{title}</h2>{body}</div></div>"
    ),
    "main deep in a form": (
        "<form>{links}<div><div><main><h2>{title}</h2>{body}</main></div></div></form>"
    ),
    "signed": "{links}<div><h1>{title}</h1>{body}</div><div>{signed_comments}</div>",
    "flat": "<div>Site</div>{links}<h1>{title}</h1>{body}{links}<div>(c) Site</div>",
}

COMMENT_TEMPLATES = (
    "<div><b>Somebody</b> says:<p>{}</p></div>",
    "<div><p>{}</p><a href='#answer'>Reply</a></div>",
    "<div><div>Nobody, 3 days ago</div><p>{}</p></div>",
)


def generate_sentence(rng, min_words, max_words):
    return " ".join(prose(rng.random(), rng.randint(min_words, max_words)).split())


def page(layout, seed):
    """Generate an HTML page and return it with the expected article text."""
    rng = random.Random(seed)
    title = generate_sentence(rng, 2, 8)
    blocks = [
        generate_sentence(rng, 40, 90),
        *(generate_sentence(rng, 1, 120) for _ in range(seed % 9 + 1)),
    ]
    blocks[1] += " <&> é"
    rng.shuffle(blocks)

    def render_paragraph(block):
        words = html.escape(block).split()
        if len(words) > 5:
            words[2:4] = f"<em>{words[2]}</em>", f"<a href='/x'>{words[3]}</a>\n "
        return f"<p>{' '.join(words)}{rng.choice(['</p>', ''])}\n"

    links = "".join(
        f"<li><a href='/{i}'>{generate_sentence(rng, 1, 6)}</a>" for i in range(6)
    )
    source = LAYOUTS[layout].format(
        title=title,
        body="".join(map(render_paragraph, blocks)),
        links=f"<ul>{links}</ul>",
        blurb=generate_sentence(rng, 5, 18),
        comments="".join(
            f"<article><p>{generate_sentence(rng, 5, 200)}</p></article>"
            for _ in range(4)
        ),
        signed_comments="".join(
            template.format(generate_sentence(rng, 200, 600))
            for template in COMMENT_TEMPLATES
        ),
    )
    return f"{HEAD}<body>{source}", "\n\n".join([title, *blocks])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    for seed in range(60):
        source, article = page(layout, seed)
        assert main_text(source) == article, seed


LONG_PARAGRAPH = "Many plain words make this paragraph long enough to be an article"


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("no markup &amp; more", "no markup & more"),
        ("﻿<p>a&nbsp;\t b<br>c<b>d</b>e&#x1F600;&#xD800;&eacute", "a b cde😀�é"),
        (
            f"<div>{LONG_PARAGRAPH}<br> <br>{LONG_PARAGRAPH}</div>",
            f"{LONG_PARAGRAPH}\n\n{LONG_PARAGRAPH}",
        ),
        (
            "<nav><a href=/>Home</a></nav><footer><p>All rights reserved</p></footer>",
            "",
        ),
        ("<ul><li><a href=/a>One link</a><li><a href=/b>Another</a></ul>", ""),
        (
            "<p>a<span class=ad>Buy</span><i hidden>x</i><button>Go</button> b<!-- c -->",
            "a b",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            f"<article><p>{LONG_PARAGRAPH}<h2 id=cookies>Cookies</h2><ul><li>x<li>y</ul>"
            "<p><a href=/>Source</a><form><p>Write to us</form></article>",
            f"{LONG_PARAGRAPH}\n\nCookies\n\nx\n\ny\n\nSource",
        ),
        (
            f"<section><p>{LONG_PARAGRAPH * 9}<p>{LONG_PARAGRAPH}</section><section><h2>Two</h2><p>{LONG_PARAGRAPH}</section>",
            f"{LONG_PARAGRAPH * 9}\n\n{LONG_PARAGRAPH}\n\nTwo\n\n{LONG_PARAGRAPH}",
        ),
        ("<article>first</article><article>other</article>", "first"),
        # Intentionally malformed HTML.
        ("</div></p><p>a < b</i><![bad]><![ x]> c<a href='/cut", "a < b c"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};<script>never closed", "A�"),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
    ],
    ids=range(13),
)
def test_markup_edge_cases(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize(
    ("source", "heading"),
    [
        ("<section><h2>Comments</h2><p>{}</section>", "Comments"),
        ("<section><h2>Advertisements</h2><p>{}</section>", "Advertisements"),
        ("<section><h2>Responses</h2><ul><li>{}</ul></section>", "Responses"),
        ("<table><tr><th>Comments<td>{}</table>", "Comments"),
    ],
)
def test_keeps_article_sections_with_boilerplate_like_headings(source, heading):
    assert (
        main_text(f"<article><p>{LONG_PARAGRAPH}{source.format(LONG_PARAGRAPH)}")
        == f"{LONG_PARAGRAPH}\n\n{heading}\n\n{LONG_PARAGRAPH}"
    )


def test_blockquotes_are_not_classified_as_user_comments():
    quote = (
        f"<div>Somebody wrote:<blockquote><p>{LONG_PARAGRAPH}</p></blockquote></div>"
    )
    blocks = [LONG_PARAGRAPH, *["Somebody wrote:", LONG_PARAGRAPH] * 2]
    assert main_text(f"<article><p>{LONG_PARAGRAPH}</p>{quote * 2}") == "\n\n".join(
        blocks
    )


def test_prefers_short_article_over_long_sidebar():
    sidebar = f"<div class='sidebar-left'><div class='sidebar-box'><p>{LONG_PARAGRAPH * 9}</div></div>"
    assert main_text(f"{sidebar}<div><p>{LONG_PARAGRAPH}</div>") == LONG_PARAGRAPH


def test_keeps_article_nested_in_wrapper_article():
    assert (
        main_text(f"<article><h1>Title</h1><article><p>{LONG_PARAGRAPH}")
        == f"Title\n\n{LONG_PARAGRAPH}"
    )


FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<article>|</article>|<nav>|<li>|<td>|<tr>|<h1>|</h1>|<br>|<a href=x>"
    "|</a>|<script>|</script>|<svg>|<p/>|<hr>|<!--|-->|<![|<!|<?|</|<|&#|&| |word|some more words"
).split("|")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(source):
    text = main_text(source)
    assert text == "\n\n".join(
        " ".join(block.split()) for block in text.split("\n\n") if block
    )


def test_smoothing_applies_normalized_gaussian_kernel():
    smoothed = smooth(np.eye(9)[4], sigma=1)
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed[3] / smoothed[4] == pytest.approx(np.exp(-0.5))


def test_threshold_is_half_the_upper_cluster_centroid():
    assert cluster_threshold(np.array([0.2, 4, 0, 5, 1, 6])) == 2.5


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(prose(1, 400_000).split())
    text_by_html = {
        None: "",
        "": "",
        "<p>One</p>": "One",
        f"<p>{long_text}<p>End": f"{long_text}\n\nEnd",
    }
    rows = [(None, source) for source in text_by_html] * 2
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    )
    result_df = extract_main_text(pages.withColumn("TEXT", F.lit("mine")))
    assert_rows(
        result_df.select("page_id", "text", "`a.b`"),
        [(i, text_by_html[s], "mine") for i, s in rows],
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert extract_main_text(pages.limit(0)).count() == 0
