"""Block structure of HTML pages: which elements hold which text.

Nodes are block elements and runs of text between block borders, in page order, so
that a node's subtree is a range. Inline markup is part of the text around it.
Broken markup is read as browsers do: paragraphs and list items end where the next
one starts, and end tags without a start are passed over.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

TOKEN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)|/(?![a-zA-Z])[^>]*+(?:>|\Z)"
    r"|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z))", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header html ins legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul caption""".split())
# An inserted passage is part of the text around it, unless its names say that it holds an advert.
ADVERT = re.compile(r"(?<![a-z])ad(?:s|v|\b|_)|sponsor|promo|banner|commercial", re.I)
# Nothing in these is text of the page.
SILENT = frozenset("""script style title noscript template textarea select button iframe object svg canvas
    audio video noembed noframes xmp""".split())
# Markup in these is text, so without an end tag they take the rest of the page.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
# A start tag of these ends an open element, so its own end tag is missing.
BREAKS = {n: n for n in ("button", "select", "noscript", "canvas", "audio", "video")} | {
    "svg": "p|div|h[1-6]|ul|ol|li|dl|dt|dd|table|blockquote|pre|center|body|foreignobject"}
# A start tag ends an open element of these names, unless one of the second names stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
}
MOST_DEEP = 512  # elements nested deeper become siblings, as in browsers
CELLS = frozenset(("td", "th", "table", "button", "caption", "html"))


@dataclass
class Page:
    """Nodes in page order; ``end`` is one past a node's last descendant."""

    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    name: list[str] = field(default_factory=list)     # element name, or "#text"
    marks: list[str] = field(default_factory=list)    # class, id and role
    text: list[str] = field(default_factory=list)     # of text nodes, references not yet decoded
    linked: list[int] = field(default_factory=list)   # characters of the text that are links


def marks_of(attributes: str) -> str:
    """Class, id and role of a start tag, as written."""
    return " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""


def words_of(marks: str) -> list[str]:
    """Words that make up class names and ids: ``mainNav post-body`` has four."""
    return [w.lower() for w in WORD.findall(marks)]


def silent_end(html: str, at: int, name: str) -> int | None:
    """Where the silent element ends whose start tag ends at ``at``: there, if it was left open; None if no end tag follows."""
    end = rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)"
    if name in BREAKS:
        found = re.compile(rf"{end}|<({BREAKS[name]})(?=[\s/>])", re.I).search(html, at)
        if found and found[1] and found[1].lower() != "foreignobject":  # that one holds blocks within a drawing
            return at
    found = re.compile(end, re.I).search(html, at)
    return found.end() if found else len(html) if name in RAW else None


def parse(html: str) -> Page:
    """Read a page; the first node is the page itself."""
    page = Page()
    stack: list[int] = []
    held: list[str] = []
    linked, link_from, at = 0, 0, 0

    def add(name: str, marks: str, text: str = "", links: int = 0) -> int:
        page.parent.append(stack[-1] if stack else -1)
        page.depth.append(len(stack))
        for column, value in ((page.end, 0), (page.name, name), (page.marks, marks), (page.text, text), (page.linked, links)):
            column.append(value)
        return len(page.end) - 1

    def end_run() -> None:
        nonlocal linked
        if held:
            text = "".join(held)
            if not text.isspace():
                node = add("#text", "", text, linked)
                page.end[node] = node + 1
            held.clear()
            linked = 0

    def close(count: int) -> None:
        nonlocal link_from
        while len(stack) > count:
            node = stack.pop()
            opened[page.name[node]] -= 1
            page.end[node] = len(page.end)
        link_from = link_from if link_from <= count else 0

    def close_open(names: set[str], stops: frozenset[str] | set[str]) -> None:
        if any(opened.get(n) for n in names):
            for place in range(len(stack) - 1, 0, -1):
                name = page.name[stack[place]]
                if name in names:
                    return close(place)
                if name in stops:
                    return

    opened: dict[str, int] = {"#page": 1}
    inserted = 0  # open insertions that are part of the text
    endless: set[str] = set()  # silent elements without a further end tag: only their start tags are passed over
    stack.append(add("#page", ""))
    while at < len(html):
        found = TOKEN.search(html, at)
        piece = html[at:found.start() if found else len(html)]
        if piece:
            held.append(piece)
            linked += len(piece) if link_from else 0
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name == "ins" and (inserted or not opened.get("ins") if closing else not ADVERT.search(marks_of(attributes))):
            inserted = max(0, inserted - 1) if closing else inserted + 1
        elif name in BLOCKS:
            end_run()
            if closing:
                close_open({name}, frozenset())
                continue
            if name in ENDS:
                close_open(*ENDS[name])
            elif name not in ("html", "body", "ins"):
                close_open({"p"}, CELLS)
            close(min(len(stack), MOST_DEEP))
            stack.append(add(name, marks_of(attributes)))
            opened[name] = opened.get(name, 0) + 1
        elif name == "a":
            link_from = 0 if closing else len(stack)
        elif name in SILENT and not closing:
            if name not in endless and (not attributes.endswith("/") or name in RAW):
                end = silent_end(html, at, name)
                if end is None:
                    endless.add(name)
                else:
                    at = end
        elif name == "br":
            held.append(" ")
        elif name == "hr":
            end_run()
    end_run()
    close(0)
    return page
