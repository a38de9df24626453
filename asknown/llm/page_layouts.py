"""Synthetic labeled pages for training the extraction model until real pages are annotated.

Pages follow common layouts and vary in their boilerplate, section lengths and markup style:
semantic tags, descriptive class names, or neither. The model does not use the words themselves, so
all text is placeholder text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

from asknown.llm.page_tree import ELEMENT_CATEGORIES

_STYLES = ("tags", "tags", "names", "names", "tags", "names", "bare", "mixed")

# Wrapper class names. Several are misleading: "has-sidebar", for example, is not a sidebar.
_WRAPPERS = (
    "container page row wrapper content has-sidebar with-ads menu-closed".split()
)

_OTHER_PARAGRAPHS = [
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<section><p>{}</p></section>",
]


def generate_synthetic_pages(count: int = 2000, seed: int = 0) -> list[str]:
    """Generate ``count`` pages with main content and boilerplate annotated by ``data-label``."""
    rng = random.Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(count)]


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._rng, self._style = rng, rng.choice(_STYLES)
        self._clutter = rng.uniform(0.3, 1.6)
        self._variety = rng.choice([0, 0.1, 0.4])

    def page(self) -> str:
        top = self._some(
            (0.2, self.notice), (0.6, self.header), (0.8, self.menu), (0.5, self.advert)
        )
        after = self._some(
            (0.3, self.links),
            (0.2, self.advert),
            (0.45, self.comments),
            (0.2, self.form),
        )
        bottom = self._some(
            (0.15, self.advert), (0.9, self.footer), (0.15, self.notice)
        )
        if self._style in ("tags", "names") and self._chance(0.06):
            return top + after + bottom
        is_table = self._style != "tags" and self._chance(0.15)
        article = self._wrap(self.article() + after)
        sidebar = self._some((0.5, self.sidebar))
        if is_table:
            article = (
                self._broken_lines("td") if self._chance(0.4) else f"<td>{article}</td>"
            )
            sidebar = f"<td>{sidebar}</td>"
        middle = article + sidebar if self._chance(0.5) else sidebar + article
        if is_table and self._chance(0.5):
            body = f"<table><tr><td>{top}<tr>{middle}<tr><td>{bottom}</table>"
        else:
            middle = f"<table><tr>{middle}</table>" if is_table else self._wrap(middle)
            body = top + middle + bottom
        body = f"<form>{body}</form>" if self._chance(0.03) else self._wrap(body)
        return f"<html><body>{body}</body></html>"

    def article(self) -> str:
        if self._style != "tags" and self._chance(0.06):
            return self._broken_lines("div")
        headline, blocks = self._headline(), self._blocks()
        split = self._rng.randrange(len(blocks))
        if self._chance(0.2):
            template = self._rng.choice(["<div>{}</div>", self._box("content", "{}")])
            if self._chance(0.5):
                headline, blocks, split = "", [headline, *blocks], split + 1
            first, second = (
                template.format("".join(part))
                for part in (blocks[:split], blocks[split:])
            )
            body = first + self._some((0.7, self.advert)) + second
        else:
            body = (
                self._box("content", "".join(blocks))
                if self._chance(0.25)
                else "".join(blocks)
            )
        body += self._some((0.15, self.footer), (0.15, self.comments))
        if self._chance(0.15):
            return headline + body
        category = (
            "landmark"
            if self._chance(0.8 if self._style == "tags" else 0.3)
            else "content"
        )
        return self._box(category, headline + body)

    def _headline(self) -> str:
        tag = self._rng.choice(["h1"] * 9 + ["h2", "h2", "div", ""])
        headline = (
            f'<{tag} data-label="main">{self._text(1, 14)}</{tag}>' if tag else ""
        )
        return (
            self._box("header", headline)
            if tag == "h1" and self._chance(0.25)
            else headline
        )

    def _blocks(self) -> list[str]:
        """Generate the article's paragraphs and any blocks between them."""
        template = self._rng.choice(["<p>{}</p>"] * 8 + _OTHER_PARAGRAPHS)
        max_words = self._rng.choice([10, 60, 90, 200, 300, 600])
        blocks = []
        for _ in range(self._count(1, 24)):
            blocks += [template.format(self._prose(max_words)), self._insert()]
        # A block's existing label comes later in the tag, so it overrides the one added here.
        return [
            re.sub(r"^<\w+", r'\g<0> data-label="main"', block)
            for block in blocks
            if block
        ]

    def _broken_lines(self, tag: str) -> str:
        lines = "<br><br>".join(self._prose(200) for _ in range(self._count(1, 12)))
        return f'<{tag} data-label="main">{self._text(4, 14)}<br>{lines}</{tag}>'

    def header(self) -> str:
        name = self._link(3) if self._chance(0.6) else self._text(1, 4)
        title = self._rng.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{}"]
        ).format(name)
        tagline = f"<p>{self._text(3, 20)}</p>" if self._chance(0.4) else ""
        return self._part(
            "header", title + tagline + self._some((0.4, self.menu), (0.2, self.form))
        )

    def menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def links(self) -> str:
        if self._chance(0.65):
            return self._part("links", self._title() + self._link_list(10))
        tag = self._rng.choice(["article", "div"])
        teasers = (
            f"<{tag}><h3>{self._link(12)}</h3><p>{self._text(5, 30)}</p></{tag}>"
            for _ in range(self._count(2, 6))
        )
        return self._part("links", self._title() + "".join(teasers))

    def sidebar(self) -> str:
        body = (
            self._title() + self._paragraphs(3, 80)
            if self._chance(0.6)
            else self._link_list(6)
        )
        widgets = self._some((0.5, self.links), (0.3, self.advert), (0.2, self.form))
        return self._part("sidebar", body + widgets)

    def advert(self) -> str:
        body = self._rng.choice(
            [self._text(1, 40), self._paragraphs(2, 50), self._link(12)]
        )
        return self._part("advert", body)

    def notice(self) -> str:
        action = self._rng.choice(
            [f"<button>{self._text(1, 2)}</button>", self._link(2), ""]
        )
        return self._part("notice", self._paragraphs(1, 60) + action)

    def form(self) -> str:
        fields = f"<label>{self._text(1, 6)}</label><input><button>{self._text(1, 2)}</button>"
        description = self._paragraphs(1, 40) if self._chance(0.5) else ""
        return f'<form data-label="boilerplate">{self._title()}{description}{fields}</form>'

    def footer(self) -> str:
        links = self._link_list(2) if self._chance(0.4) else ""
        return self._part("footer", links + self._paragraphs(2, 60))

    def comments(self) -> str:
        tag = self._rng.choice(
            ["div", "div", "li", "article" if self._style == "tags" else "div"]
        )
        author_template = self._rng.choice(
            ["<div>{}</div>", "<b>{}</b> ", "<h4>{}</h4>", ""]
        )
        entries = "".join(
            f"<{tag}>{author_template.format(self._link(2))}{self._paragraphs(2, 120)}</{tag}>"
            for _ in range(self._count(1, 9))
        )
        comment_list = f"<ol>{entries}</ol>" if tag == "li" else entries
        return self._part("comments", self._title() + comment_list)

    def _insert(self) -> str:
        """Generate an optional content or boilerplate block to insert between paragraphs."""
        if self._chance(1 - self._variety):
            return ""
        items = [self._text(1, 15) for _ in range(self._count(2, 5))]
        content_blocks = [
            f"<h2>{self._text(1, 9)}</h2>",
            f"<ul><li>{'<li>'.join(items)}</ul>",
            f"<table>{''.join(f'<tr><td>{item}<td>{self._text(1, 3)}' for item in items)}</table>",
            f"<blockquote>{self._paragraphs(2, 60)}</blockquote>",
            f"<pre>{self._text(2, 60)}</pre>",
            f"<figure><img><figcaption>{self._text(2, 20)}</figcaption></figure>",
            f"<section><h2>{self._text(1, 9)}</h2>{self._paragraphs(4, 150)}</section>",
        ]
        boilerplate = [
            self.advert,
            self.advert,
            self.links,
            self.sidebar,
            self.notice,
            self.form,
        ]
        if self._chance(0.7):
            return self._rng.choice(content_blocks)
        if self._chance(0.1):
            return (
                f'<div hidden data-label="boilerplate">{self._paragraphs(2, 60)}</div>'
            )
        has_semantic_markup = self._style in ("tags", "names")
        return self._rng.choice(
            boilerplate if has_semantic_markup else [self.links, self.form]
        )()

    def _prose(self, max_words: int) -> str:
        if self._chance(0.03):
            inline_ad = (
                f'<span class="ad" data-label="boilerplate">{self._text(1, 12)}</span>'
            )
            return f"{self._text(1, max_words)} {inline_ad} {self._text(1, 20)}"
        if self._chance(0.2):
            return f"{self._text(1, max_words)} {self._link(8)} {self._text(1, 20)}"
        return self._text(1 if self._chance(0.3) else max_words // 10, max_words)

    def _part(self, category: str, inner_html: str) -> str:
        """Build a boilerplate section. With semantic markup it may be far longer than the article."""
        if self._style in ("tags", "names") and self._chance(0.12):
            inner_html = inner_html.replace("xxx", "xxx" * self._count(5, 60))
        return self._box(category, inner_html, "boilerplate")

    def _box(self, category: str, inner_html: str, label: str = "") -> str:
        tags, keywords = (names.split() for names in ELEMENT_CATEGORIES[category])
        style = (
            self._rng.choice(_STYLES[:-1]) if self._style == "mixed" else self._style
        )
        if style == "tags" and tags:
            tag, css_class = self._rng.choice(tags), ""
        else:
            css_class = self._rng.choice(keywords) if style in ("tags", "names") else ""
            tag = (
                "p"
                if css_class and label and "<" not in inner_html and self._chance(0.4)
                else "div"
            )
        return f'<{tag} class="{css_class}" data-label="{label}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        if self._chance(0.55):
            return inner_html
        if self._style == "tags" and "<main" not in inner_html and self._chance(0.4):
            return f"<main>{inner_html}</main>"
        css_class = "" if self._style == "bare" else self._rng.choice(_WRAPPERS)
        return f'<div class="{css_class}">{inner_html}</div>'

    def _link_list(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._count(2, 8))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _paragraphs(self, max_count: int, max_words: int) -> str:
        if self._chance(0.3):
            return self._text(1, max_words)
        return "".join(
            f"<p>{self._text(4, max_words)}</p>"
            for _ in range(self._count(1, max_count))
        )

    def _title(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>" if self._chance(0.5) else ""

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text about as long as ``min_words`` to ``max_words`` words."""
        return "x" * (6 * self._count(min_words, max_words) - self._rng.randrange(5))

    def _count(self, low: int, high: int) -> int:
        """Sample a log-uniform integer from ``[low, high]``, so smaller values are more likely."""
        return int(low * ((high + 1) / low) ** self._rng.random())

    def _some(self, *sections: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            build() for prob, build in sections if self._chance(prob * self._clutter)
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
