"""Parse an HTML page into a tree of block elements with text nodes as leaves.

Inline markup is stripped and non-visible content is dropped. Malformed markup is repaired roughly
the way browsers do it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not readable text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# End patterns for raw text elements, inside which "<" does not start a tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe script style textarea title".split()
}
# Void elements, and page-level containers whose attributes should be ignored.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal"
    " nav navbar navigation newsletter notice pagination popup promo related replies search share"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Matches a comment, tag or declaration. End of input terminates any of them, which avoids
# backtracking and keeps parsing linear in the page size.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
# A numeric character reference too long for Python to parse as an integer.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Deeper elements are flattened into siblings, as in browsers. Their text is preserved.
_MAX_DEPTH = 100


@dataclass(slots=True)
class Node:
    """A block element, or a text leaf if ``text`` is set. Counts cover the whole subtree."""

    tag: str
    label: str
    text: str = ""
    children: list[Node] = field(default_factory=list)
    is_furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False


def parse(html: str) -> Node:
    """Parse ``html`` into a tree, omitting elements that contain no text."""
    builder, offset = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, offset):
        if markup.start() > offset:
            builder.add_text(html[offset : markup.start()])
        (is_end_tag, tag, attributes), offset = markup.groups(""), markup.end()
        tag = tag.lower()
        if is_end_tag:
            builder.end_tag(tag)
        elif tag and not (tag in _NON_CONTENT_TAGS and attributes.endswith("/")):
            builder.start_tag(tag, attributes)
            if tag in _RAW_TEXT_END_PATTERNS:
                offset = _RAW_TEXT_END_PATTERNS[tag].search(html, offset).start()
    builder.add_text(html[offset:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [("", Node("body", "body"))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        self._silenced_by, self._silence_depth = "", 0

    def finish(self) -> Node:
        self._end_text()
        while len(self._open) > 1:
            self._end_element()
        return self._open[0][1]

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if self._silence_depth:
            self._silence_depth += tag == self._silenced_by
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag not in _IGNORED_TAGS:
            attributes = {
                n.lower(): "".join(value)
                for n, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            names = _names(attributes) if attributes else []
            is_boilerplate = (
                tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(names)
            )
            is_hidden = bool(attributes) and _is_hidden(attributes)
            if tag in _BLOCK_TAGS:
                node = Node(_resolve_role(tag, attributes), " ".join([tag, *names]))
                node.is_furniture = is_hidden or is_boilerplate
                self._start_element(tag, node)
            elif tag in _NON_CONTENT_TAGS or is_hidden or is_boilerplate:
                self._silenced_by, self._silence_depth = tag, 1
            elif tag == "a" and "href" in attributes:
                self._link_depth = len(self._open)

    def end_tag(self, tag: str) -> None:
        if self._silence_depth and (
            tag == self._silenced_by or self._silenced_by in _NON_CONTENT_TAGS
        ):
            self._silence_depth -= tag == self._silenced_by
        elif tag == "a":
            self._link_depth = 0
        elif self._open_tags[tag]:
            # An unclosed inline element is closed along with its enclosing block.
            self._silence_depth = 0
            self._end_text()
            while self._end_element() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._pieces.append(" ")

    def add_text(self, text: str) -> None:
        if not self._silence_depth:
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._link_depth else 0

    def _start_element(self, tag: str, node: Node) -> None:
        self._end_text()
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_element()
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        node.has_headline |= node.tag in ("h1", "main")
        self._attach(node)
        return tag

    def _end_text(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            link_chars = min(self._link_chars, len(text))
            self._attach(Node("", "", text, chars=len(text), link_chars=link_chars))
            self._pieces, self._link_chars = [], 0

    def _attach(self, node: Node) -> None:
        if node.chars:
            parent = self._open[min(len(self._open), _MAX_DEPTH) - 1][1]
            node.is_furniture |= (
                self._open[-1][1].is_furniture and len(self._open) > _MAX_DEPTH
            )
            parent.children.append(node)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.has_headline |= node.has_headline


def _names(attributes: dict[str, str]) -> list[str]:
    """Split an element's class, id and role into words, dropping numbers as they vary by page."""
    raw_names = " ".join([attributes.get(name, "") for name in ("class", "id", "role")])
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(raw_names)]


def _resolve_role(tag: str, attributes: dict[str, str]) -> str:
    """Return ``article`` or ``main`` if the attributes declare that role, otherwise ``tag``."""
    role = (
        "article"
        if attributes.get("itemprop") == "articleBody"
        else attributes.get("role")
    )
    return role if role in ("article", "main") else tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
