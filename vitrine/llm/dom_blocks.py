"""Split web pages into leaf blocks: runs of text between block-level tags.

Unclosed and misnested tags are read as browsers do in the cases that matter for
text: a new block closes an open paragraph, text and page elements end an unclosed head,
an end tag closes what is open inside its element, and an end tag without a start is
ignored.  Time grows in proportion to the page, however its tags are nested.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Container
from typing import NamedTuple

#: Elements whose text belongs to the sentence around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
    "nobr q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never page text.
HIDDEN = frozenset("head script style noscript template svg math iframe object textarea select title canvas".split())
#: Elements whose content is not parsed for tags.
_RAW = frozenset("script style textarea title iframe noscript".split())

#: Elements that may stand in a page's head.
_IN_HEAD = frozenset("title meta link style script base noscript template".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</[^a-zA-Z][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)""",
    re.S,
)
_NAME = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[a-z]+")
#: Classes that tell an article's topic, author or state, as blogs write them, not its role on the page.
_TOPIC = re.compile(r"(?<!\S)(?:tag|category|cat|topic|author|format|status|type)-\S*")


class Block(NamedTuple):
    """A block's text, characters inside links, and the marks of all its ancestors and of the nearest two.

    An ancestor's marks are its tag and the words of its class, id and role.  Inline
    tags are no ancestors.
    """

    text: str
    linked: int
    inside: frozenset[str]
    near: frozenset[str]


def leaf_blocks(page: str | None, known: Container[str] | None = None) -> list[Block]:
    """Blocks of a page in order; white space is one space, references are decoded.

    Comments, scripts, styles and other hidden content are left out, and so are
    blocks without text.  A null page has no blocks.  With ``known``, only these marks
    are listed in ``inside``, so a block costs the same however deep it lies.
    """
    page = page or ""
    blocks: list[Block] = []
    open_tags: list[str] = []
    texts: list[str] = []
    linked, links, hidden = 0, 0, 0
    places: defaultdict[str, list[int]] = defaultdict(list)  # where in open_tags each tag is
    outer: list[int] = []  # where those are that aren't inline
    ancestors: list[tuple[str, ...]] = []  # marks of the open tags that aren't inline
    inside: Counter = Counter()  # how many ancestors have each mark

    def end_block() -> None:
        nonlocal linked
        if texts:
            text = " ".join("".join(texts).split())
            if text:
                near = frozenset(mark for marks in ancestors[-2:] for mark in marks)
                blocks.append(Block(text, min(linked, len(text)), frozenset(inside), near))
            texts.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal links, hidden
        for tag in open_tags[at:]:
            links -= tag == "a"
            hidden -= tag in HIDDEN
            places[tag].pop()
            if tag not in INLINE:
                outer.pop()
                for mark in ancestors.pop():
                    if inside[mark] > 1:
                        inside[mark] -= 1
                    else:
                        del inside[mark]
        del open_tags[at:]

    def add(raw: str) -> None:
        nonlocal linked
        if raw and hidden and open_tags[-1] == "head" and not raw.isspace():
            close(len(open_tags) - 1)
        if raw and not hidden:
            text = html.unescape(raw)
            texts.append(text)
            linked += len(text) if links else 0

    at = 0
    while True:
        m = _TAG.search(page, at)
        add(page[at : m.start()] if m else page[at:])
        if not m:
            break
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            end_block()
        if m[1]:
            # An inline tag only ends within its block.
            if places[tag] and (tag not in INLINE or not outer or places[tag][-1] > outer[-1]):
                close(places[tag][-1])
            continue
        if places["head"] and tag not in _IN_HEAD:
            close(places["head"][-1])
        if tag in VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag == "body":
            close(0)  # a body ends an unclosed head
        elif tag not in INLINE and outer:
            inner = open_tags[outer[-1]]
            if inner == "p" or inner == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                close(outer[-1])
        places[tag].append(len(open_tags))
        open_tags.append(tag)
        if tag not in INLINE:
            outer.append(places[tag][-1])
            names = " ".join(x or y or z for x, y, z in _NAME.findall(m[3])).lower()
            ancestors.append((tag, *_TOKEN.findall(_TOPIC.sub("", names))))
            inside.update(mark for mark in ancestors[-1] if known is None or mark in known)
        links += tag == "a"
        hidden += tag in HIDDEN
    end_block()
    return blocks
