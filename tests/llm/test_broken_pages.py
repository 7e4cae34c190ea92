"""Pages with broken or extreme markup, all made up for the tests."""

from __future__ import annotations

import time

import pytest

from tallyspark.llm.page_text import page_blocks, tokens

texts = lambda page: [said for said, _ in page_blocks(page)[0]]


@pytest.mark.parametrize(
    "part",
    ["<a ", "<b>", "<div>", "<div>x", "<p><b>x", "</script", "<script></script ", "<!--", '<a " > " ', "<a '", "<li><ul>", "<", "<p><button><b>", "<td>x"],
)
def test_a_large_broken_page_takes_seconds(part):
    began = time.monotonic()
    page_blocks("<p>start</p>" + part * (1_000_000 // len(part)))
    page_blocks("<p><button>" + part * (500_000 // len(part)) + "<h1>x</h1>" * 20_000 + ">")
    assert time.monotonic() - began < 20


def test_odd_markup_keeps_its_text():
    assert texts("<p>1 < 2 and 3 > 2 &amp; <unclosed") == ["1 < 2 and 3 > 2 & <unclosed"]
    assert texts('<p title="a > b">in</p><p title=\'>\'>quotes</p><p title="open>cut</p>') == ["in", "quotes", "cut"]
    assert texts("<p>a<!-- no -->b<script>if (a </b) {}</script >c<STYLE>p{}</style>d<?php ?>e<!x>f") == ["abcdef"]
    assert texts("<scripted>kept</scripted><script>gone") == ["kept"]
    assert list(tokens("<A href=x/>")) == [("", False, "a", " href=x/")]


def test_text_below_the_greatest_depth_stays():
    page = "<div>" * 2000 + "<p>deep</p>" + "</div>" * 2000 + "<p>after</p>"
    blocks = page_blocks(page)[0]
    assert [said for said, _ in blocks] == ["deep", "after"]
    assert len(blocks[0][1]) <= 512 and len(blocks[1][1]) == 1
