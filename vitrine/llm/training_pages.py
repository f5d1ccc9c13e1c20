"""Labelled pages on which the extraction model learns what an article is.

The pages are built from layouts that web sites commonly use, with made-up words as
text, so every block's label is known: articles in several kinds of containers, and
around and inside them menus, headers, footers, sidebars, notices, adverts, forms,
share buttons and reader comments.
"""

from __future__ import annotations

import random

_SYLLABLES = "ba co de fi gu ha jo ke li mo nu pa re sa ti vo wen xar yel zor".split()

#: Containers of articles: opening and closing tags.
_ARTICLES = (
    ("<article>", "</article>"),
    ("<main><article>", "</article></main>"),
    ('<main id="main">', "</main>"),
    ('<div class="content">', "</div>"),
    ('<div class="post entry-content">', "</div>"),
    ('<div id="article-body">', "</div>"),
    ('<section class="story text">', "</section>"),
    ("<div>", "</div>"),
    ("<div><div>", "</div></div>"),
    ("<section>", "</section>"),
    ('<div class="row"><div class="column">', "</div></div>"),
)

#: Classes or ids of page parts that are no article, by kind, and tags that have that meaning themselves.
_PARTS = {
    "menu": ("menu", "nav", "navbar", "navigation", "breadcrumb", "pagination", "toc"),
    "header": ("header", "masthead", "topbar", "logo", "site-header", "branding"),
    "footer": ("footer", "copyright", "site-footer", "legal", "colophon", "imprint"),
    "sidebar": ("sidebar", "widget", "related", "recommended", "trending", "popular", "more-stories"),
    "notice": ("notice", "cookie", "cookie-banner", "consent", "alert", "gdpr", "warning", "disclaimer", "popup", "modal", "paywall", "banner"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion"),
    "form": ("form", "newsletter", "subscribe", "signup", "login", "search", "contact"),
    "share": ("share", "social", "follow", "tags", "toolbar"),
    "comments": ("comments", "comment", "comment-list", "replies", "reply", "discussion", "responses", "disqus"),
}
_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.main = rng, {}

    def text(self, most: int, main: bool) -> str:
        """A new text of made-up words; its label is remembered."""
        rng = self.rng
        while True:
            words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(1, most))]
            text = " ".join(words).capitalize() + rng.choice((".", ".", ".", "", "!", " |", " ***"))
            if text not in self.main:
                self.main[text] = main
                return text

    def part(self, kind: str) -> str:
        """A part of the page that doesn't belong to its article."""
        rng = self.rng
        tag, name = _TAGS.get(kind, "div"), ""
        if kind not in _TAGS or rng.random() < 0.6:
            tag = rng.choice((tag, "div", "section", "ul") if kind != "form" else ("form", "div"))
            name = f' {rng.choice(("class", "class", "id"))}="{rng.choice(_PARTS[kind])}"'
        linked = {"menu": 0.95, "share": 0.8, "sidebar": 0.6, "footer": 0.4, "header": 0.4}.get(kind, 0.1)
        most = {"menu": 3, "share": 2, "header": 6, "form": 8}.get(kind, 40)
        if rng.random() < 0.25:
            return f"<{tag}{name}>{self.text(most, False)}</{tag}>"
        inner = "li" if tag == "ul" else rng.choice(("p", "div", "li", "span", "h3"))
        body = ""
        for _ in range(rng.randint(1, 6)):
            text = self.text(most, False)
            body += f"<{inner}>" + (f'<a href="/x">{text}</a>' if rng.random() < linked else text) + f"</{inner}><hr>"
        return f"<{tag}{name}>{body}</{tag}>"

    def items(self) -> str:
        """A list within an article, such as a recipe's."""
        tag = self.rng.choice(("ul", "ol", "dl"))
        inner, most = "dd" if tag == "dl" else "li", self.rng.choice((3, 12, 40))
        rows = [f"<{inner}>{self.text(most, True)}</{inner}>" for _ in range(self.rng.randint(2, 7))]
        return f"<{tag}>{''.join(rows)}</{tag}>"

    def article(self) -> str:
        rng = self.rng
        start, end = rng.choice(_ARTICLES)
        title = f"<h1>{self.text(12, True)}</h1>"
        body = f"<header>{title}</header>" if rng.random() < 0.2 else title
        for _ in range(rng.randint(1, 14)):
            if rng.random() < 0.1:
                body += self.items()
                continue
            tag = rng.choices(("p", "h2", "li", "blockquote", "pre", "td", "div"), (20, 2, 2, 1, 1, 1, 2))[0]
            text = self.text(rng.choice((2, 12, 60, 120)), True)
            if tag == "p" and rng.random() < 0.2:
                text = f'<a href="/y">{text}</a>' if rng.random() < 0.3 else f"<b>{text}</b>"
            body += f"<{tag}>{text}" + ("" if tag == "p" and rng.random() < 0.2 else f"</{tag}>")
            if rng.random() < 0.15:
                body += self.part(rng.choice(("advert", "sidebar", "share", "form", "notice")))
        if rng.random() < 0.3:
            body += self.part("comments")
        return start + body + end


def training_pages(count: int = 300, seed: int = 1) -> list[tuple[str, dict[str, bool]]]:
    """Pages, each with whether a block's text belongs to the article."""
    out = []
    for number in range(count):
        page = _Page(random.Random(f"{seed}/{number}"))
        rng = page.rng
        before = rng.sample(("header", "menu", "notice", "advert", "sidebar", "form"), rng.randint(0, 4))
        after = rng.sample(("comments", "sidebar", "share", "advert", "form", "notice", "footer"), rng.randint(1, 5))
        html = "".join(map(page.part, before)) + page.article() + "".join(map(page.part, after))
        out.append((f"<html><head><title>x</title></head><body>{html}</body></html>", page.main))
    return out
