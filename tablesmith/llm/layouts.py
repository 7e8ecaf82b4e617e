"""Example pages with known main text, composed from common layouts.

The main text of every example is marked by a private character at the start of
each block. Words are made up; what matters is how pages are built.
"""

from __future__ import annotations

import random

MARK = "\ue000"

# Elements, and words of class names and ids, that pages use for each part.
MAIN = (("article", "div", "main", "section", "td"),
        ("article", "post", "entry", "content", "story", "main", "body", "text", "single", "hentry", "prose", "news", "blog"))
PARTS = {
    "menu": (("nav", "div", "ul", "td"), ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "links", "tabs", "pagination", "pager")),
    "header": (("header", "div"), ("header", "masthead", "top", "logo", "branding", "topbar", "head", "banner")),
    "footer": (("footer", "div"), ("footer", "bottom", "copyright", "legal", "foot", "colophon")),
    "sidebar": (("aside", "div", "section", "td"), ("sidebar", "side", "widget", "related", "popular", "recommended", "trending", "more", "teaser", "aside")),
    "notice": (("div", "section", "aside", "dialog"), ("cookie", "cookies", "notice", "consent", "gdpr", "alert", "newsletter", "subscribe", "paywall", "popup", "modal", "message", "privacy")),
    "advert": (("div", "aside", "ins", "section"), ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promoted", "promotion", "adsense", "banner", "commercial")),
    "form": (("form", "form", "div"), ("search", "login", "signup", "contact", "form", "subscribe", "register")),
    "comments": (("div", "section", "ol", "aside"), ("comments", "comment", "respond", "replies", "reply", "discussion", "disqus", "reviews", "feedback", "commentlist")),
    "share": (("div", "ul", "aside"), ("share", "social", "sharing", "follow", "tags", "buttons")),
}
NEUTRAL = ("site", "wrap", "container", "inner", "row", "col", "box", "block", "wrapper", "page", "left", "right", "section", "layout", "grid", "item", "primary", "area")


class Composer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, low: int, high: int) -> str:
        """A run of ``low`` to ``high`` made-up words, mostly in sentences."""
        words = ["".join(self.random.choices("etaoinshrdlu", k=self.random.randint(2, 9)))
                 for _ in range(self.random.randint(low, high))]
        stop = self.random.randint(4, 18)
        words = [w + self.random.choice((".", ".", ",")) if i % stop == stop - 1 else w for i, w in enumerate(words)]
        return " ".join(words).capitalize() + "." * (high > 6 and self.chance(0.8))

    def named(self, words: tuple[str, ...], share: float) -> str:
        if not self.chance(share):
            return f' class="{self.random.choice(NEUTRAL)}"' if self.chance(0.3) else ""
        parts = [self.random.choice(words)]
        if self.chance(0.5):
            parts.insert(self.random.randint(0, 1), self.random.choice(NEUTRAL + words))
        return f' {self.random.choice(("class", "class", "id"))}="{self.random.choice("-_ ").join(parts)}"'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.random.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.chance(0.6) else " | ".join(items)

    def part(self, kind: str) -> str:
        """One part of a page that is not its main text."""
        elements, words = PARTS[kind]
        element = self.random.choice(elements)
        paragraph = lambda low, high: f"<p>{self.words(low, high)}</p>" if self.chance(0.5) else self.words(low, high)
        inside = {
            "menu": lambda: self.links(2, 12), "share": lambda: self.links(1, 6),
            "header": lambda: self.random.choice(("", f"<h1>{self.words(1, 4)}</h1>")) + self.words(1, 6) + self.links(0, 6),
            "footer": lambda: f"&copy; {self.words(1, 25)}" + (self.links(1, 8) if self.chance(0.5) else ""),
            "sidebar": lambda: f"<h3>{self.words(1, 4)}</h3>" + (self.links(2, 8) if self.chance(0.6) else paragraph(5, 40)),
            "notice": lambda: paragraph(4, 40) + self.random.choice(("", '<a href="/x">Ok</a>')),
            "advert": lambda: paragraph(2, 40),
            "form": lambda: f"<label>{self.words(1, 4)}</label><input>" * self.random.randint(1, 4) + paragraph(1, 12),
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f'<{e}{self.named(words, 0.5)}><b>{self.words(1, 2)}</b> {paragraph(3, 60)}</{e}>'
                for e in [self.random.choice(("div", "li", "article"))] * self.random.randint(1, 8)),
        }[kind]()
        plain = element in ("nav", "footer", "header", "aside", "form") or kind == "menu"
        return f"<{element}{self.named(words, 0.6 if plain else 1.0)}>{inside}</{element}>"

    def block(self) -> str:
        """One block of main text."""
        say = lambda low, high: MARK + self.words(low, high)
        kind = self.random.choices(("p", "open", "bold", "h", "list", "links", "quote", "div", "table", "figure", "bare"), (60, 8, 4, 12, 6, 6, 3, 4, 2, 2, 2))[0]
        text = say(*self.random.choice(((1, 4), (5, 30), (20, 120), (20, 120))))
        if kind == "p" and self.chance(0.2):
            text += f' <a href="/x">{self.words(1, 3)}</a> {self.words(2, 20)}'
        if kind == "list":
            return "<ul>" + "".join(f"<li>{say(1, 20)}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>"
        if kind == "links":
            return f"<p>{say(5, 40)}</p><ul>" + "".join(f'<li><a href="/x">{say(1, 6)}</a></li>' for _ in range(self.random.randint(2, 10))) + "</ul>"
        if kind == "table":
            return "<table>" + "".join(f"<tr><td>{say(1, 3)}</td><td>{say(1, 6)}</td></tr>" for _ in range(self.random.randint(1, 5))) + "</table>"
        return {"p": f"<p>{text}</p>", "open": f"<p>{text}", "bold": f"<p><b>{text}<br>", "h": f"<h{2 + len(text) % 3}>{say(1, self.random.choice((2, 9)))}</h{2 + len(text) % 3}>", "bare": f"{text}<br><br>",
                "quote": f"<blockquote><p>{text}</p></blockquote>", "div": f"<div>{text}</div>", "figure": f"<figure><img><figcaption>{say(2, 15)}</figcaption></figure>"}[kind]

    def page(self) -> str:
        element = self.random.choice(MAIN[0])
        title = f"<h1>{MARK}{self.words(2, 14)}</h1>"
        blocks = [f"<header>{title}</header>" if self.chance(0.15) else title] if self.chance(0.8) else []
        blocks += [self.block() for _ in range(self.random.choice((1, 2, 4, 8, 16)))]
        for kind in self.random.choices(("advert", "sidebar", "notice", "share", "form", "comments"), k=self.random.choice((0, 0, 1, 2))):
            blocks.insert(len(blocks) if kind == "comments" else self.random.randint(1, len(blocks)), self.part(kind))
        main = f"<{element}{self.named(MAIN[1], 0.5 if element in ('article', 'main') else 0.8)}>{''.join(blocks)}</{element}>"
        if element == "td":
            main = f"<table><tr>{main}</tr></table>"
        before = [self.part(k) for k in ("notice", "header", "menu", "form", "advert", "sidebar") if self.chance(0.45)]
        after = [self.part(k) for k in ("share", "advert", "sidebar", "comments", "notice", "menu", "footer") if self.chance(0.45)]
        for _ in range(self.random.choice((0, 0, 1, 2))):
            main = f"<{self.random.choice(('div', 'section', 'main'))}{self.named(NEUTRAL + MAIN[1][:6], 0.7)}>{main}</div>"
        return f"<html><head><title>x</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def example_pages(count: int, seed: int = 1) -> list[str]:
    """``count`` pages, the same for the same seed."""
    composer = Composer(seed)
    return [composer.page() for _ in range(count)]
