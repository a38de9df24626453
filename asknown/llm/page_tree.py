"""Parse the block structure of web pages into flat arrays of nodes in document order.

Nodes are block elements, inline elements with semantic attributes, and text. Malformed HTML never
raises an error: unclosed elements are closed with their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np

# Maps each category to the tag names and the class, id or role keywords that identify it.
ELEMENT_CATEGORIES = {
    "landmark": ("article main", "article main"),
    "content": ("", "article blog body content entry main post prose story text"),
    "menu": (
        "menu nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip",
    ),
    "header": ("header", "banner branding head header logo masthead topbar"),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
    "sidebar": ("aside", "aside complementary rail side sidebar widget widgets"),
    "notice": (
        "dialog",
        "alert consent cookie cookies disclaimer gdpr modal notice overlay popup",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored",
    ),
    "form": ("fieldset form", "form login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comments discussion disqus replies reply respond responses thread",
    ),
    "links": (
        "",
        "more popular recommended related share sharing social tags trending",
    ),
    "control": ("button input label select", ""),
    "headline": ("h1", ""),
    "heading": ("h1 h2 h3 h4 h5 h6", ""),
    "paragraph": ("blockquote p pre", ""),
    "list": ("dd dl dt li ol ul", ""),
    "table": ("caption table tbody td tfoot th thead tr", ""),
}

# Training pages are annotated with data-label="main" and data-label="boilerplate".
NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(
        [*ELEMENT_CATEGORIES, "text", "inline", "hidden", "main", "boilerplate"]
    )
}

# Block elements delimit blocks of text. Void elements never have content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Other block tags close only <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Matches a comment, a declaration, an element whose content is not rendered as text, or any tag.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (?:[!?]|/(?![a-z])) [^>]*+ >?
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RELEVANT_ATTRIBUTES = re.compile(
    r"class|id|role|itemprop|style|data-label", re.IGNORECASE
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+[0-9]{8,}+;?")
_LEADING_ZEROS = re.compile(r"(?<=&#)0+(?=[0-9])")


@dataclass(frozen=True)
class Forest:
    """The parsed nodes of a batch of pages. The subtree of node ``i`` spans ``[i, ends[i])``.

    Page ``j`` is the subtree of ``roots[j]``, which is its own parent. Only text nodes have
    ``texts``, and ``starts_block`` flags those separated from the previous one by a block boundary.
    """

    roots: np.ndarray
    parents: np.ndarray
    ends: np.ndarray
    marks: np.ndarray
    link_chars: np.ndarray
    starts_block: np.ndarray
    texts: tuple[str, ...]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> Forest:
        nodes, roots = [], []
        for html in pages:
            roots.append(len(nodes))
            _TreeBuilder(nodes).read(html or "")
        *int_columns, texts = zip(*nodes)
        return cls(
            np.array(roots),
            *(np.array(column, np.int64) for column in int_columns),
            texts,
        )

    def has(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the named flags."""
        return self.marks & sum(NODE_FLAGS[name] for name in names) != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors in ``mask``, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


class _TreeBuilder:
    """Parses a page and appends each node as a list of the ``Forest`` fields after ``roots``."""

    def __init__(self, nodes: list[list]):
        self._nodes = nodes
        self._open = [("", len(nodes))]
        self._n_open: dict[str, int] = defaultdict(int)
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._at_boundary = True
        nodes.append([len(nodes), 0, 0, 0, False, ""])

    def read(self, html: str) -> None:
        leading_text, *rest = _MARKUP.split(html)
        self._add_text(leading_text)
        for closing, name, attributes, text in zip(
            rest[1::5], rest[2::5], rest[3::5], rest[4::5]
        ):
            if closing:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_to(0)

    def _add_text(self, text: str) -> None:
        if "&#" in text:
            text = _LEADING_ZEROS.sub("", _OVERSIZED_CHAR_REF.sub("\ufffd", text))
        self._run.append(unescape(text))
        if self._in_link:
            self._link_chars += len(self._run[-1].strip())

    def _start_tag(self, name: str, attributes: str) -> None:
        flag_attrs = (
            attributes if attributes and _RELEVANT_ATTRIBUTES.search(attributes) else ""
        )
        flags = (
            _cached_flags if len(name) + len(flag_attrs) < 500 else _compute_flags
        )(name, flag_attrs)
        if name == "a":
            self._in_link = "href" in attributes.lower()
        if name in _BLOCK_TAGS:
            self._end_run()
            self._at_boundary = True
            self._close_implied(_IMPLIED_END_TAGS.get(name, ("p",)))
        elif name == "br":
            self._run.append(" ")
            return
        elif flags == NODE_FLAGS["inline"] and not self._n_open[name]:
            return
        else:
            self._end_run()
        self._nodes.append(
            [self._open[-1][1], len(self._nodes) + 1, flags, 0, False, ""]
        )
        if name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._open.append((name, len(self._nodes) - 1))
            self._n_open[name] += 1

    def _end_tag(self, name: str) -> None:
        if self._n_open[name]:
            depth = len(self._open) - 1
            while self._open[depth][0] != name:
                depth -= 1
            self._close_to(depth)
        if name in _BLOCK_TAGS or name == "br":
            self._end_run()
            self._at_boundary = True
        if name == "a":
            self._in_link = False

    def _close_implied(self, tags: Iterable[str]) -> None:
        """Close any of ``tags`` at the top of the stack, looking past a few open inline elements."""
        for depth in reversed(range(max(len(self._open) - 8, 1), len(self._open))):
            if (name := self._open[depth][0]) in tags:
                self._close_to(depth)
            elif name in _BLOCK_TAGS:
                break

    def _close_to(self, depth: int) -> None:
        self._end_run()
        while len(self._open) > depth:
            name, node = self._open.pop()
            self._n_open[name] -= 1
            self._nodes[node][1] = len(self._nodes)

    def _end_run(self) -> None:
        if not self._run:
            return
        text = "".join(self._run)
        end = len(self._nodes) + 1
        if text and not (self._at_boundary and text.isspace()):
            fields = NODE_FLAGS["text"], self._link_chars, self._at_boundary, text
            self._nodes.append([self._open[-1][1], end, *fields])
            self._at_boundary = False
        self._run, self._link_chars = [], 0


def _compute_flags(name: str, attributes: str) -> int:
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    words = {word.lower() for word in _NAME_WORD.findall(identifiers)}
    flags = {
        category
        for category, (tags, keywords) in ELEMENT_CATEGORIES.items()
        if name in tags.split() or not words.isdisjoint(keywords.split())
    }
    flags |= {values.get("data-label")} & {"main", "boilerplate"}
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        flags.add("hidden")
    if name not in _BLOCK_TAGS:
        flags.add("inline")
    return sum(NODE_FLAGS[flag] for flag in flags)


_cached_flags = lru_cache(maxsize=4096)(_compute_flags)
