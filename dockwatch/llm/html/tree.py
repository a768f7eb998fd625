"""Parse HTML into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Block elements grouped by semantic role ("furniture" is boilerplate).
# All other elements are treated as inline and do not create a node.
_TAGS_BY_ROLE = {
    "article": "article",
    "main": "main",
    "furniture": "aside dialog footer menu nav",
    "header": "header",
    "form": "fieldset form legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "blockquote p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "container": "address center details div figcaption figure hgroup section summary",
}
_ROLE_BY_TAG = {
    tag: role for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}

# Elements whose text is not rendered as prose, and void elements, which have no end tag.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to (tags it implicitly closes, scope tags). An element stays open if a scope tag was opened after it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_IMPLIED_END_DEPTH = 16

# Keywords in class, id and role attributes that indicate article content or boilerplate.
ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright discussion disqus foot footer login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo rail recommended related replies
    reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget
    """.split())

# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

NODE_TYPES = ("text", "furniture_word", *_TAGS_BY_ROLE)


@dataclass
class Page:
    """A page's nodes in document order, so a parent precedes its children. Node 0 is the root and its own parent."""

    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    types: list[str] = field(default_factory=lambda: ["container"])
    named_article: list[bool] = field(default_factory=lambda: [False])
    texts: list[str] = field(default_factory=lambda: [""])
    link_chars: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        node_type: str,
        named_article: bool = False,
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.types.append(node_type)
        self.named_article.append(named_article)
        self.texts.append(text)
        self.link_chars.append(min(link_chars, len(text)))
        return len(self.parents) - 1


class _Element(NamedTuple):
    """An open element: its tag, its own or enclosing block node, and whether its text is ignored."""

    tag: str
    node: int
    unread: bool


class _TreeBuilder(HTMLParser):
    """Builds a :class:`Page`, closing unclosed elements much as a browser does."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_Element("", 0, False)]
        self._open_counts = Counter()
        self._run = []
        self._run_link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self._run.append(" ")
            elif tag == "hr":
                self.end_run()
            return
        self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        if tag in _ROLE_BY_TAG:
            self._close_implied(tag)
        _, node, is_ignored = self._open[-1]
        is_ignored = (
            is_ignored
            or tag in _IGNORED_TAGS
            or tag not in ("html", "body")
            and _is_invisible(attrs)
        )
        if tag in _ROLE_BY_TAG and not is_ignored:
            self.end_run()
            words = _extract_attribute_words(attrs)
            node_type = (
                "furniture_word"
                if words & BOILERPLATE_WORDS
                else "header" if "header" in words else _ROLE_BY_TAG[tag]
            )
            node = self.page.add(node, node_type, bool(words & ARTICLE_WORDS))
        self._open.append(_Element(tag, node, is_ignored))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _ROLE_BY_TAG and not self._open[-1].unread:
            self.end_run()
        self._in_link &= tag != "a"
        if not self._open_counts[tag]:
            return
        # An inline end tag can't close a block that was opened inside it.
        may_close_blocks = tag in _ROLE_BY_TAG or self._open[-1].unread
        while may_close_blocks or self._open[-1].tag not in _ROLE_BY_TAG:
            closed_tag, _, is_ignored = self._open[-1]
            if closed_tag in _ROLE_BY_TAG and not is_ignored:
                self.end_run()
            self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._run.append(data)
            self._run_link_chars += len(data) * self._in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.page.add(
                    self._open[-1].node,
                    "text",
                    text=text,
                    link_chars=self._run_link_chars,
                )
            self._run, self._run_link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        if self._open_counts["p"] and not any(
            map(self._open_counts.get, _IGNORED_TAGS)
        ):
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            end_tags, scopes = _IMPLIED_END_TAGS[tag]
            open_tags = (
                name
                for name, _, _ in self._open[:-_IMPLIED_END_DEPTH:-1]
                if name in end_tags or name in scopes
            )
            if (name := next(open_tags, None)) in end_tags:
                self.handle_endtag(name)


def _is_invisible(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value or "")
        for name, value in attrs
    )


def _extract_attribute_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    values = [
        value
        for name, value in attrs
        if value and name in ("class", "id", "role", "itemprop")
    ]
    return (
        set(
            map(
                str.lower,
                _ATTRIBUTE_WORD.findall(_STATE_CLASS.sub("", " ".join(values))),
            )
        )
        if values
        else set()
    )


# Python rejects decimal integer strings with thousands of digits. Numeric character references
# this long are treated as invalid code points.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def parse_page(html: str) -> Page:
    """Parse an HTML string into a :class:`Page`, tolerating malformed markup."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    builder.close()
    builder.end_run()
    return builder.page
