"""Split an HTML page into text blocks annotated with markup features. Accepts any string."""

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from enum import IntEnum
from itertools import takewhile
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body caption center details dialog div fieldset footer form header hr
    html main menu nav section summary table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in class, id and role attributes that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Names such as "has-sidebar" or "tag-social" describe a state or a topic, not the element.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ContentZone(IntEnum):
    """How strongly the markup indicates that text is main content. ``FURNITURE`` is boilerplate."""

    FURNITURE = -1
    UNMARKED = 0
    NAMED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """Text between block-level tags. ``box`` is the token index of its layout container."""

    text: str
    link_density: float
    zone: ContentZone
    tag: str
    box: int


class _Element(NamedTuple):
    tag: str
    zone: ContentZone
    block_tag: str
    box: int
    serial: int


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_closing, attributes)`` for each text run and the next tag, if any."""
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        closing_slash, tag, attributes = match.groups("")
        text = page[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not closing_slash and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
            tag = ""
        yield text, tag, bool(closing_slash), attributes
    yield page[pos:], "body", False, ""


def _zone(
    tag: str, attributes: str, parent_zone: ContentZone, is_wrapper: bool
) -> ContentZone:
    if tag in ("html", "body"):
        return parent_zone
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    ):
        return ContentZone.FURNITURE
    if tag == "main" or attr_values.get("role") == "main":
        return max(parent_zone, ContentZone.MAIN)
    names = " ".join(
        attr_values[name] for name in ("class", "id", "role") if name in attr_values
    )
    words = set(
        map(
            str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_NAME_PATTERN.sub("", names))
        )
    )
    is_header = tag == "header" or "header" in words
    is_page_header = (
        is_header and parent_zone < ContentZone.MAIN and not words & _CONTENT_WORDS
    )
    if (
        parent_zone == ContentZone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_page_header
    ):
        return ContentZone.FURNITURE
    if (tag == "form" or words & _BOILERPLATE_WORDS) and not is_wrapper:
        return ContentZone.FURNITURE
    if tag == "article":
        return ContentZone.ARTICLE
    return (
        max(parent_zone, ContentZone.NAMED) if words & _CONTENT_WORDS else parent_zone
    )


class _OpenElementStack:
    """Stack of open elements that tolerates missing and unmatched end tags, as browsers do."""

    def __init__(self, wrappers: Container[int] = ()) -> None:
        self._wrappers = wrappers
        self._stack = [_Element("", ContentZone.UNMARKED, "", -1, -1)]
        self._depth: Counter[str] = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1]

    @property
    def in_link(self) -> bool:
        return self._depth["a"] > 0

    def serials_outwards(self) -> Iterator[int]:
        return (element.serial for element in reversed(self._stack))

    def close(self, tag: str) -> None:
        target_depth = self._depth[tag] - 1
        while self._depth[tag] > target_depth >= 0:
            self._depth[self._stack.pop().tag] -= 1

    def open(self, tag: str, attributes: str, token_index: int) -> None:
        if tag == "a":
            self.close("a")
            if "href" not in attributes.lower():
                return
        elif tag in _BLOCK_TAGS:
            self.close("p")
            if self.innermost.block_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self.close(self.innermost.block_tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self.innermost
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        box = (
            token_index if tag in _BLOCK_TAGS and tag not in _PROSE_TAGS else parent.box
        )
        zone = _zone(tag, attributes, parent.zone, token_index in self._wrappers)
        self._stack.append(_Element(tag, zone, block_tag, box, token_index))
        self._depth[tag] += 1


def find_headline_ancestors(page: str) -> set[int]:
    """Return the token indices of every ``<h1>`` and its ancestor elements."""
    stack, ancestors = _OpenElementStack(), set()
    for token_index, (_, tag, is_closing, attributes) in enumerate(
        _tokenize_html(page)
    ):
        if tag and is_closing:
            stack.close(tag)
        elif tag:
            stack.open(tag, attributes, token_index)
            if tag == "h1":
                ancestors.update(
                    takewhile(lambda i: i not in ancestors, stack.serials_outwards())
                )
    return ancestors


def split_blocks(page: str, wrappers: Container[int] = ()) -> Iterator[Block]:
    """Yield non-empty, non-boilerplate blocks in order. Two consecutive ``<br>`` tags end a block.

    Args:
        wrappers: Token indices of elements that should not count as boilerplate just because they
            are forms or have a boilerplate keyword in their class, id or role.
    """
    stack = _OpenElementStack(wrappers)
    fragments = []
    link_chars = 0
    parent, after_break = stack.innermost, False
    for token_index, (text, tag, is_closing, attributes) in enumerate(
        _tokenize_html(page)
    ):
        if text and stack.innermost.zone != ContentZone.FURNITURE:
            fragments.append(text := html.unescape(text))
            link_chars += len(" ".join(text.split())) if stack.in_link else 0
            if not text.isspace():
                parent, after_break = stack.innermost, False
        if tag in _BLOCK_TAGS or (tag == "br" and after_break):
            if block_text := " ".join("".join(fragments).split()):
                yield Block(
                    block_text,
                    link_chars / len(block_text),
                    parent.zone,
                    parent.block_tag,
                    parent.box,
                )
            fragments, link_chars = [], 0
        if tag == "br":
            fragments.append(" ")
            after_break = True
        elif tag and is_closing:
            stack.close(tag)
        elif tag:
            stack.open(tag, attributes, token_index)
