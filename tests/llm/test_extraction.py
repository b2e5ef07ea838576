"""Tests for main-text extraction from synthetic HTML layouts and the sample pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockstrata.llm.corpus import read_table
from stockstrata.llm.extraction import extract_main_text, main_text, main_text_report
from tests.llm import samples

A, B, C, NOISE = (
    f"{word} comes first, then a clause, then another one, and so the sentence runs on to its end."
    for word in ("Alpha", "Beta", "Gamma", "Noise")
)
LINKS = "<ul>" + f"<li><a href='/x'>{NOISE}</a>" * 6 + "</ul>"
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer><p>{NOISE}</p></footer>",
    "unnamed boxes": f"<div>{LINKS}</div><div><div>{BODY}</div><div><p>{NOISE}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Noise<tr><td>{NOISE}</table>",
    "longer comments": f"<div>{BODY}</div><div id=userComments>{f'<p>{NOISE}' * 20}</div>",
    "unnamed comments": f"<div>{BODY}</div><div>{f'<div><b>Jo</b><p>{NOISE}</div>' * 5}</div>",
    "boxes as paragraphs": f"<div class=a>{NOISE}</div><div class=b><div>{A}</div><div>{B}</div>"
    f"<div>{C}</div></div><div class=c>{NOISE}</div><div id=sitefooter>{f'<p>{NOISE}' * 9}</div>",
    "split by an advert": f"<div class=part><p>{A}<p>{B}</div><div class=ad-slot><p>{NOISE}</div>"
    f"<div class=part><p>{C}</div>",
    "sections": f"<article><section><p>{A}<p>{B}</section><div><div><p>{C}</div></div></article>",
    "lead beside the body": f"<p>{A}</p><div><p>{B}<p>{C}</div><p><a href=/>More</a>",
    "furniture inside": f"<article><p>{A}<div class='share-bar'>{NOISE}</div><p>{B}<form><p>{NOISE}"
    f"<input></form><p>{C}<span class=ad>Noise</span><div>{LINKS}</div></article>",
    "line breaks": f"<div>{A.replace(' ', '<br>', 1)}<br><br>{B}<BR/> <br>{C}</div>"
    f"<div>{NOISE}</div>",
    "hidden": f"<div><p>{A}<p hidden>{NOISE}<p>{B}<p style='display: none'>{NOISE}<p>{C}</div>",
    "layout named after its sidebar": f"<div class=content-sidebar-wrap><main>{BODY}</main>"
    f"<div class=sidebar><p>{NOISE}</div></div>",
    "form around the page": f"<form><div>{LINKS}</div><main>{BODY}</main></form>",
    "form around an untitled page": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "untitled layout named after its sidebar": f"<div class=layout-sidebar><div>{BODY}</div>"
    f"<div class=sidebar><p>{NOISE}</div></div>",
    "post named after its topic": f"<article class='post social-media'>{BODY}</article>"
    f"<footer><p>{NOISE}</footer>",
    "post open to comments": f"<div class='text comments-open'>{BODY}</div>"
    f"<div class=comments>{f'<p>{NOISE}' * 9}</div>",
    "parts in alike wrappers": f"<div class=row><div><p>{A}<p>{B}<p>{C}</div><div>Noise</div></div>"
    f"<div class=row><div><p>{NOISE}</div></div>",
    "quotation beside the body": f"<div><p>{A}<p>{B}</div><blockquote>{C}</blockquote>",
    "list beside the body": f"<div><p>{A}<p>{B}</div><ul><li>{C}</ul>"
    f"<ol><li><b>Jo</b><p>{NOISE}</ol>",
    "unquoted address": f"<article><p>{A}<div class=ad data-to=//a.example/><p>{NOISE}</div><p>{B}"
    f"</p><script src=//b.example/>noise()</script><div class='ad'/><p>{C}</article>",
    "advert label": f"<article><p>{A}<div>ADVERTISEMENT</div><p>{B}<p>{C}</article>",
    "unclosed tags": f"<head><title>Noise</title><div title='a>b'><p><b>{A}<br><p><i>{B}</b><p>{C}",
    "scripts": f"<script>x='</p><p>{NOISE}'</script><!-- <p>{NOISE} --><![if x]><div>{BODY}"
    f"<style>p{{}}</style><svg><text>Noise</text></svg></div><!-- {NOISE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"{A}\n\n{B}\n\n{C}"


def test_preserves_and_normalizes_article_blocks():
    page = (
        "<article><header><h1 id=search-tips>Fish &amp;\n chips</h1>Noise</header>"
        "<p> 1 &lt; 2 < 3, caf&#xe9;<b>s</b>&nbsp;"
        "<a href=/>too</a>.<ul><li>One<li>Two</ul><pre>a\n\tb</pre><p>Ok</article>"
    )
    assert (
        main_text(page)
        == "Fish & chips\n\n1 < 2 < 3, cafés too.\n\nOne\n\nTwo\n\na b\n\nOk"
    )


def test_preserves_styled_spans_in_sentences_and_code_blocks():
    page = (
        "<article><p>The <span class=search-hit>mill</span> <span class=ad>Noise</span> burnt."
        " <a class=share href=/>Noise</a><pre><span class=comment># one</span> x = 1</pre>"
    )
    assert main_text(page) == "The mill burnt.\n\n# one x = 1"


def test_merges_article_split_across_matching_containers():
    container = f"<div class=part><div>{BODY}</div><div>Noise</div></div>"
    assert main_text(
        f"{container}<div class=ad>{NOISE}</div>{container}"
    ) == "\n\n".join([A, B, C] * 2)


@pytest.mark.parametrize(
    "page",
    [
        f"<form><p>{NOISE}<input></form>",
        f"<div class=comments><article class=comment-content>{BODY}</article></div>",
        f"<div class=sidebar><div class=sidebar-box>{BODY}</div></div>",
    ],
)
def test_missing_article_does_not_fall_back_to_boilerplate(page):
    assert main_text(page) == ""


def test_boilerplate_only_page_returns_empty_text():
    assert main_text(f"<nav>{LINKS}</nav><div class=cookie-notice>{NOISE}</div>") == ""
    assert main_text(LINKS) == ""


@pytest.mark.parametrize(
    "filler", ["<div>", "<b>", "</i>", "<p>", "<", "<a <a ", "&#1", "9"]
)
def test_parses_large_malformed_pages(filler):
    assert main_text(f"<article>{BODY}</article>&#" + filler * 20_000).startswith(A)


@given(st.lists(st.sampled_from([*re.findall("<[^<>]*>", str(LAYOUTS)), A, " ", "<"])))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_returns_all_edge_case_rows(spark):
    rows = [
        (None, BODY),
        (1, None),
        (2, ""),
        (3, "bare"),
        (3, "bare"),
        (4, BODY * 5000),
    ]
    pages = samples.with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    result = extract_main_text(pages.withColumn("text", pages.page_id)).collect()
    samples.assert_clashing_columns_preserved(result)
    expected = [
        "\n\n".join([A, B, C]),
        "",
        "",
        "bare",
        "bare",
        "\n\n".join([A, B, C] * 5000),
    ]
    assert [(row.text, row.n_chars) for row in result] == [
        (text, len(text)) for text in expected
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_report_extracts_article_from_each_sample_page(spark, sample_landing):
    text_by_page = {
        row.page_id: row.text
        for row in main_text_report(spark, sample_landing).collect()
    }
    for page in read_table(spark, sample_landing, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert text_by_page[page.page_id] == "\n\n".join(filter(None, blocks))
