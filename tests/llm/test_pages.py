"""URL rules against plain regular expressions; article extraction on held-out layouts."""

from __future__ import annotations

import random
import re
import time
from itertools import product

import numpy as np
import pytest

from vitrine.llm import html_extraction, url_filter
from vitrine.llm.dom_blocks import leaf_blocks
from vitrine.llm.training_pages import training_pages
from vitrine.llm.url_filter import UrlRule


def fits(rule: UrlRule, host: str, path: str) -> bool:
    """A rule as a regular expression."""

    def expression(glob: str) -> str:
        return "".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in glob)

    before = r"(.*\.)?" if rule.domain else ""
    return bool(re.fullmatch(before + expression(rule.host), host, re.S) and re.match(expression(rule.path), path, re.S))


def test_automaton_equals_regular_expressions():
    rng = random.Random(6)
    part = lambda most: "".join(rng.choices("ab.*?/", (5, 5, 3, 2, 1, 0), k=rng.randint(1, most)))
    rules = tuple(UrlRule("block", part(6), "/" + part(5), rng.random() < 0.5) for _ in range(40))
    hosts = ["".join(rng.choices("ab.", k=rng.randint(0, 9))) for _ in range(400)]
    paths = ["/" + "".join(rng.choices("ab./", k=rng.randint(0, 9))) for _ in range(400)]
    got = url_filter.Automaton(rules).matches(hosts, paths)
    assert got.any()
    assert got.tolist() == [[fits(r, h, p) for r in rules] for h, p in zip(hosts, paths)]


@pytest.mark.parametrize(
    ("url", "want"),
    [
        ("http://a.com/x", ("a.com", "/x", "com/", "allow")),
        ("http://a.com", ("a.com", "", None, "allow")),
        ("HTTP://WWW.Example.com/en/a?b#c", ("www.example.com", "/en/a", "www.example.com/en/", "allow")),
        ("http://m.example.com/en/", ("m.example.com", "/en/", "example.com/en/", "block")),
        ("http://example.com/en", ("example.com", "/en", "com/", "allow")),
        ("http://notexample.com/en/", ("notexample.com", "/en/", "com/", "allow")),
        ("https://x.net/es/1", ("x.net", "/es/1", "net/es/", "block")),
        ("https://x.org/a.com/en/", ("x.org", "/a.com/en/", None, "allow")),
        ("https://my-casino.org?x", ("my-casino.org", "", None, "block")),
        ("https://Ünï.NET/fr/a://b", ("Ünï.net", "/fr/a://b", "net/fr/", "block")),
        ("example.com/en/", ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
        ("http://a.com/" + "x" * 5000, ("a.com", "/" + "x" * 5000, "com/", "allow")),
    ],
)
def test_verdicts(spark, url, want):
    pages = spark.createDataFrame([(1, url, "r"), (1, url, "r")], "page_id long, url string, rule string")
    got = url_filter.judge_urls(pages).select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == [want, want]


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
    assert html_extraction.extract_articles(spark.createDataFrame([], "page_id long, html string")).collect() == []


# An invented page with the parts that sites put around and into an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site.</p></div>
<article><h1>Title &amp; more</h1><p>First   <b>bold</b><br>line.<p>Ti.
<script>var x = "</p>";</script><div class="ad">Buy this now, it is cheap.</div><p>Caf&eacute;&nbsp;5 &lt; 6</p></article>
<aside><p>Other readers liked this story.</p></aside>
<section class="comments"><p>I agree with all of this.</p></section>
<form><label>Your mail</label></form><footer>&copy; Site</footer></body></html>"""


def test_article_of_a_page(spark):
    rows = [(1, "u", PAGE, "old"), (2, "u", None, "old"), (3, None, "", "old"), (4, "u", PAGE, "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_extraction.extract_articles(pages)
    assert got.columns == ["page_id", "url", "text"]
    text = "Title & more First bold line. Ti. Café 5 < 6"
    assert {r.page_id: r.text for r in got.collect()} == {1: text, 2: "", 3: "", 4: text}


@pytest.mark.parametrize("deeper", ["<div>" * 40, "<div>" + "<font>" * 40, "<div>" * 5000])
def test_every_ancestor_counts(deeper):
    parts = [
        f"<{tag}>{deeper}<p>{text}</p></{tag.split()[0]}>"
        for tag, text in (("article", "The town has a new bridge."), ('aside class="sidebar"', "The shop has a new owner."))
    ]
    for page in ("".join(parts), "".join(parts[::-1])):
        assert html_extraction.default_model().main_text(page) == "The town has a new bridge."


def test_held_out_layouts():
    model, right, total = html_extraction.default_model(), 0, 0
    for page, labels in training_pages(200, seed=99):
        blocks = leaf_blocks(page)
        right += sum(found == labels[b.text] for found, b in zip(model.labels(blocks), blocks))
        total += len(blocks)
    assert right / total > 0.98


def test_blocks_of_broken_pages():
    assert [b.text for b in leaf_blocks("a<p>b<p>c</div><td>d</p x <a")] == ["a", "b", "c", "d"]
    assert leaf_blocks("<script>x</scrip") == leaf_blocks("<!-- x") == leaf_blocks(None) == []
    deep = leaf_blocks("<div>x" * 3000)
    assert len(deep) == 3000


_MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li></ul></nav>"
_STORY = "<h1>On the road again</h1><p>We left early and drove along the coast.</p><p>The sea was calm all day long.</p>"
_STORY_TEXT = "On the road again We left early and drove along the coast. The sea was calm all day long."
_FOOTER = "<footer><p>© 2024 Site. All rights reserved.</p></footer>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<html><head><title>t</title><meta charset=utf-8>{_STORY}", _STORY_TEXT),
        ("<head><title>t</title>First words of a page<p>and a second block of it.", "First words of a page and a second block of it."),
        (
            f"<body>{_MENU}<article><h1>Pancakes</h1><p>A simple recipe for all.</p><ul><li>2 eggs</li><li>200 g flour</li></ul></article>{_FOOTER}",
            "Pancakes A simple recipe for all. 2 eggs 200 g flour",
        ),
        (f'{_MENU}<article class="post-1 hentry tag-social category-search">{_STORY}</article>{_FOOTER}', _STORY_TEXT),
        (f"{_MENU}<div>{_STORY}</div>{_FOOTER}", _STORY_TEXT),
        (f'{_MENU}<div>{_STORY.replace("<p>The", "<div class=related><p>Read more of our stories.</p></div><p>The")}</div>', _STORY_TEXT),
    ],
)
def test_common_layouts_keep_the_whole_article(page, text):
    assert html_extraction.default_model().main_text(page) == text


def test_labels_are_the_best_of_all(spark):
    rng = random.Random(3)
    blocks = leaf_blocks(_MENU + _STORY + _FOOTER)[:7]
    features = sorted({f for b in blocks for f in html_extraction.block_features(b)})
    for _ in range(50):
        pairs = np.array([[rng.gauss(0, 2) for _ in range(2)] for _ in range(2)])
        model = html_extraction.ArticleModel({f: rng.gauss(0, 1) for f in features}, pairs)
        own = [sum(model.weights[f] for f in html_extraction.block_features(b)) for b in blocks]

        def score(labels):
            return sum(w for w, label in zip(own, labels) if label) + sum(pairs[a, b] for a, b in zip(labels, labels[1:]))

        assert model.labels(blocks) == list(max(product((0, 1), repeat=len(blocks)), key=score))


def test_unclosed_tags_cost_no_more_than_others():
    start = time.process_time()
    assert len(leaf_blocks("<b><i>x<p>y" * 40_000)) == 40_001
    leaf_blocks("<b><div>" + "<i>" * 40_000 + "</b>" * 40_000)
    assert time.process_time() - start < 20  # comparing all pairs would take minutes
