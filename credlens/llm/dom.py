"""Parse web pages into a forest of block elements with text blocks as leaves.

The standard library tokenizes the HTML. This module only builds the tree, tolerating missing,
unmatched or misnested end tags. Inline elements do not become nodes, and content that a browser
would not render as text is omitted.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from enum import IntEnum
from functools import reduce
from html.parser import HTMLParser
from operator import or_
from typing import NamedTuple


class ElementFlag(IntEnum):
    """Bit flags for an element's likely role, inferred from its tag or attribute tokens."""

    ARTICLE_TAG = 1
    MAIN_TAG = 2
    HEADER_TAG = 4
    FURNITURE_TAG = 8
    CONTENT_TOKEN = 16
    HEADER_TOKEN = 32
    FURNITURE_TOKEN = 64
    COMMENT_TOKEN = 128


# HTML elements grouped by rendering behavior.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)

# For elements with optional end tags: (open tags they implicitly close, scope boundary tags).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

TAG_FLAGS = {
    "article": ElementFlag.ARTICLE_TAG,
    "main": ElementFlag.MAIN_TAG,
    "header": ElementFlag.HEADER_TAG,
} | {
    tag: ElementFlag.FURNITURE_TAG
    for tag in "aside dialog footer form menu nav search".split()
}

# Tokens commonly used in class, id and role attributes to label page sections.
FLAG_TOKENS = {
    ElementFlag.CONTENT_TOKEN: "article body content entry main post prose story text",
    ElementFlag.HEADER_TOKEN: "brand head header logo masthead topbar",
    ElementFlag.FURNITURE_TOKEN: """ad ads adsbygoogle advert advertisement advertising alert aside banner
        breadcrumb breadcrumbs byline complementary consent contentinfo cookie cookies copyright
        dialog disclaimer foot footer form gdpr legal login menu meta modal nav navbar navigation
        newsletter notice pager pagination popup promo rail recommended related search share sharing
        side sidebar signup social sponsor sponsored subscribe tags toolbar widget""",
    ElementFlag.COMMENT_TOKEN: "comment comments discussion feedback replies reply respond responses",
}

_TOKEN_FLAGS = {
    token: flag for flag, tokens in FLAG_TOKENS.items() for token in tokens.split()
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP = re.compile("<[A-Za-z/!?]")
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class _OpenElement(NamedTuple):
    """An open element, the node its text belongs to, and the state that text inherits."""

    tag: str
    node: int
    linked: bool
    hidden: bool
    inline_marks: int


class DomForest(HTMLParser):
    """The DOM nodes of a batch of pages, stored as parallel lists in document order.

    Each page's root is its own parent. A leaf stores its text, with whitespace collapsed, and its
    parent's tag; other nodes have empty text. Line breaks end a text block.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = []
        self.tags = []
        self.marks = []
        self.texts = []
        self.link_chars = []
        for page in pages:
            root = self._add(len(self.parents), "body", 0)
            self._stack = [_OpenElement("body", root, False, False, 0)]
            self._open_at = defaultdict(list)
            self._pieces = []
            self._linked = 0
            self._common_marks = -1
            # Truncate decimal character references: eight digits already exceed the Unicode range,
            # and Python rejects integer strings with thousands of digits.
            self.feed(_DECIMAL_REFERENCE.sub(r"&#\1", page))
            # Drop an unterminated tag or comment, as browsers do. The base class would rescan
            # the rest of the page from each of its angle brackets.
            if not _MARKUP.match(self.rawdata):
                self.close()
            self._end_block()
            self.reset()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        flags, hidden = _read_attributes(dict(attrs)) if attrs else (0, False)
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close(("p",), ("button", "noscript", "object", "template"))
            if tag in IMPLIED_END_TAGS:
                self._close(*IMPLIED_END_TAGS[tag])
        parent = self._stack[-1]
        hidden = hidden or parent.hidden or tag in NON_TEXT_TAGS
        node = parent.node
        flags = flags | parent.inline_marks
        if tag in BLOCK_TAGS and not hidden:
            node = self._add(node, tag, flags | TAG_FLAGS.get(tag, 0))
            flags = 0
        self._open_at[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, node, parent.linked or tag == "a", hidden, flags)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close((tag,))
        elif stack_indices := self._open_at[tag]:
            if self._stack[stack_indices[-1]].node == self._stack[-1].node:
                self._close((tag,))

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if not parent.hidden:
            self._pieces.append(data)
            if not data.isspace():
                self._common_marks &= parent.inline_marks
                self._linked += parent.linked * len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class may raise an error on them."""
        return self.parse_bogus_comment(start, report)

    def _add(
        self, parent: int, tag: str, flags: int, text: str = "", link_chars: int = 0
    ) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.marks.append(flags)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                node = self._stack[-1].node
                self._add(
                    node,
                    self.tags[node],
                    self._common_marks,
                    text,
                    min(self._linked, len(text)),
                )
            self._pieces, self._linked, self._common_marks = [], 0, -1

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        """Close the innermost of ``tags`` and its descendants, unless a scope tag is open in it."""
        stack_index = self._innermost(tags)
        if stack_index and stack_index > self._innermost(scope_tags):
            while len(self._stack) > stack_index:
                self._open_at[self._stack.pop().tag].pop()

    def _innermost(self, tags: Iterable[str]) -> int:
        innermost = 0
        for tag in tags:
            if stack_indices := self._open_at[tag]:
                innermost = max(innermost, stack_indices[-1])
        return innermost


def _read_attributes(attributes: dict[str, str | None]) -> tuple[int, bool]:
    """Return the flags inferred from an element's attributes, and whether it is hidden."""
    names = " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
    flags = reduce(
        or_, (_TOKEN_FLAGS.get(token.lower(), 0) for token in _TOKEN.findall(names)), 0
    )
    style = attributes.get("style")
    return flags, "hidden" in attributes or bool(style and _HIDING_STYLE.search(style))
