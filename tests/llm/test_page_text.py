"""Main text of web pages, on pages made up for the tests."""

import random
import time

import numpy as np
import pytest

from marketstream.llm import page_text

PAGE = "page_id long, url string, html string, host string, covered int"  # the last two clash with working names


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], PAGE)
    return {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}


def test_marked_articles(spark):
    """Copied articles stay whole; named parts go even where they are unique; elements may stay open."""
    parts = (
        "<!DOCTYPE html><html><head><title>T</title><style>p {}</style><script>'</p><article>'</script></head><body class='has-sidebar'>"
        "<header><h1>Site</h1></header><nav><ul><li><a href='/'>Home</a><li>News {n}</ul></nav><div class='ad'>Buy {n}</div><!-- <p>no</p> --><article>"
        "<header><h1>A &amp;amp; B</h1></header><p>One<b> two</b>\n three<br>four<p><i>Five &lt;6&gt;&nbsp; <div id='cookie-notice'>Cookies {n}</div><p>sev<wbr>en"
        "<span class='share'>Share <span>it</span> {n}</span><form>Name <input name='a'></form><section class='comments'><p>Nice {n}!</section><table><tr><td>8<td>9</table>"
        "</article><aside>More {n}</aside><footer>&copy; {n}"
    )
    want = "A &amp; B\nOne two three four\nFive <6>\nseven\n8 9"
    rows = [(i, "https://A.org/x" if i < 9 else None, parts.replace("{n}", str(i))) for i in range(12)] + [(20, "https://a.org/", None), (21, "u", ""), (22, None, "  plain \n text")]
    assert texts(spark, rows) == {**{i: want for i in range(12)}, 20: "", 21: "", 22: "plain text"}
    assert texts(spark, []) == {}


@pytest.mark.parametrize("part", [1_000_000, 600])
def test_repeated_runs_of_a_host_are_boilerplate(spark, monkeypatch, part):
    """Pages without any telling names: what several of them have around their main element goes."""
    monkeypatch.setattr(page_text, "PART_TOKENS", part)
    rng = random.Random(4)
    words = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    around = "<div class=x1><ul><li>Start<li>Books<li>Music<li>About us</ul></div>", "<div class=x3><p>All rights reserved by the owners of this site and its friends</p></div>"
    own = [(words(60), words(30)) for _ in range(40)]
    own += own[:3]  # copies of whole articles
    pages = [(i, f"http://b.org/{i}", f"{around[0]}<div class=x2><p>{a}<p>{b}</div><div>note {i} stays</div>{around[1]}") for i, (a, b) in enumerate(own)]
    assert texts(spark, pages) == {i: f"{a}\n{b}\nnote {i} stays" for i, (a, b) in enumerate(own)}
    elsewhere = texts(spark, [(1, "http://c.org/", pages[0][2]), (2, "http://d.org/", pages[0][2])])
    assert "Books" in elsewhere[1] and "rights" in elsewhere[2]


@pytest.mark.parametrize("part", [1_000_000, 600])
def test_runs_of_only_two_pages(spark, monkeypatch, part):
    """A run goes from both pages that have it, however many pages and words the host has besides."""
    monkeypatch.setattr(page_text, "PART_TOKENS", part)
    notice = lambda i: " ".join(f"n{i // 2}x{k}" for k in range(12))
    pages = [(i, "http://b.org/", f"<article>story {i}</article><div>{notice(i)}</div><div>{' '.join(f'p{i}x{k}' for k in range(60))}</div>") for i in range(40)]
    assert texts(spark, pages) == {i: f"story {i}\n{' '.join(f'p{i}x{k}' for k in range(60))}" for i in range(40)}


def test_suffix_ranks():
    tokens = np.random.default_rng(1).integers(0, 3, 400)
    for length in (1, 5, 8):
        rank = page_text.suffix_ranks(tokens, length)
        own = [tuple(tokens[i : i + length]) for i in range(len(tokens))]
        assert [sorted(set(own)).index(x) for x in own] == rank.tolist()


@pytest.mark.parametrize("piece", ["<a", "<a '", '<a "', "<!--", "<p>", "<li>", "<b class=ad>", "<div>", "<ul><li>", "<script", "</p>", "<td><h1>", "&amp"])
def test_unclosed_markup_takes_linear_time(piece):
    begin = time.monotonic()
    page_text.blocks(piece * 200_000)
    assert time.monotonic() - begin < 10
