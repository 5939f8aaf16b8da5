"""A small, forgiving reader of HTML into a flat list of elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from clicktide.worker import ship_by_value

ship_by_value(__name__)

#: Elements whose content is never shown as text.
HIDDEN = ("script", "style", "head", "title", "noscript", "template", "iframe", "svg", "textarea", "select")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that a start tag closes when they are still open, and where the search for them ends.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
#: A tag ends before the next ``<`` outside quotes, so that each character is read once however many tags stay open.
_REST = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(HIDDEN)})\b{_REST}>.*?(?:</\1\s*>|(?=<body\b)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*+)({_REST})>"
    r"|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
#: Parts of an article whose ids are often made from their words and say nothing about their role.
_CONTENT = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th tr table figure blockquote pre span a".split())
_NAMES = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")


@dataclass
class Element:
    """``parent`` is a position in the list; ``names`` are the tag and the words of its naming attributes."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    children: int = 0
    nth: int = 0


@dataclass
class Page:
    """Elements in page order, and text runs as (element, text, starts a new block)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, 0)])
    runs: list[tuple[int, str, bool]] = field(default_factory=list)


def parse(html: str) -> Page:
    page = Page()
    elements, at, position, fresh = page.elements, 0, 0, True
    opened: Counter[str] = Counter()

    def text(piece: str) -> None:
        nonlocal fresh
        if piece:
            page.runs.append((at, unescape(piece), fresh))
            fresh = False

    def close(tags: tuple[str, ...], stop: tuple[str, ...]) -> None:
        nonlocal at
        k = at if any(opened[tag] for tag in tags) else 0
        while k > 0 and elements[k].tag not in stop:
            if elements[k].tag in tags:
                while at != elements[k].parent:
                    opened[elements[at].tag] -= 1
                    at = elements[at].parent
                return
            k = elements[k].parent

    for token in _TOKEN.finditer(html):
        text(html[position : token.start()])
        position = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in ("html", "body") and not token[2] and not token[4].strip():
            continue
        if tag in BLOCKS:
            fresh = True
        if token[2]:
            close((tag,), ())
        elif tag in VOID:
            text(" ")
        else:
            if tag in CLOSES:
                close(*CLOSES[tag])
            elif tag in BLOCKS:
                close(("p",), ("td", "th", "li", "div", "section", "article"))
            given = [m[1:] for m in _NAMES.findall(token[4]) if tag not in _CONTENT or m[0].lower() != "id"]
            names = [w for m in given for w in _PARTS.findall("".join(m).lower())]
            parent = elements[at]
            elements.append(Element(tag, at, parent.depth + 1, (f"<{tag}>", *names), 0, parent.children))
            parent.children += 1
            opened[tag] += 1
            at = len(elements) - 1
            if tag in ("td", "th"):
                text(" ")
    text(html[position:])
    return page


def blocks(page: Page, kept: list[bool]) -> str:
    """Text of the kept elements: white space within a block becomes one space, blocks are lines."""
    lines, line = [], []
    for element, piece, fresh in page.runs:
        if fresh and line:
            lines.append("".join(line))
            line = []
        if kept[element]:
            line.append(piece)
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(x.split()) for x in lines)))
