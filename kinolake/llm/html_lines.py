"""Extract text lines from an HTML page, dropping boilerplate identified by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Unclosed constructs match to the end of the page, which keeps the scan linear.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_TOKEN_RE = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?"
    rf"(?:(?<=/>)|(.*?)(?:</\1[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dt dd td th caption pre blockquote figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br center details dialog div dl fieldset figure footer form header"
    " hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related share sidebar social sponsor"
    " sponsored subscribe".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element's contents, not the element.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """The text of one block. ``prose`` is true for paragraph-like elements in an ``<article>``."""

    text: str
    container: int
    prose: bool


class Page(NamedTuple):
    title: str
    lines: list[Line]


def read_page(markup: str) -> Page:
    """Extract candidate content lines in document order, with character references decoded.

    Uses the lines in ``<article>``, or failing that ``<main>``, along with the headline. If neither
    has content, uses all non-boilerplate lines except link-only lines outside an ``<h1>``.
    """
    parser = _PageParser()
    parser.read(markup)
    blocks = [block for block in parser.blocks if not block.element.furniture]
    for region in ("article", "main"):
        if content := [block for block in blocks if block.element.region == region]:
            if all(block.element.tag != "h1" for block in content):
                preceding = blocks[: blocks.index(content[0])]
                content = [block for block in preceding if block.element.tag == "h1"][
                    -1:
                ] + content
            break
    else:
        content = [
            block for block in blocks if not block.links or block.element.tag == "h1"
        ]
    lines = [
        Line(text, element.container, element.prose and element.region == "article")
        for text, element, _ in content
    ]
    return Page(parser.title, lines)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    container: int = 0
    region: str = ""
    prose: bool = False
    furniture: bool = False


class _Block(NamedTuple):
    text: str
    element: _Element
    links: bool


class _PageParser:
    """HTML parser that tracks block nesting and, like a browser, tolerates missing end tags."""

    def __init__(self) -> None:
        self.title = ""
        self.blocks: list[_Block] = []
        self._elements = [_Element("")]
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._outside_link = False

    def read(self, markup: str) -> None:
        position = 0
        for token in _TOKEN_RE.finditer(markup):
            if position < token.start():
                self._add_text(markup[position : token.start()])
            position = token.end()
            raw_tag, raw_text, closing_slash, tag, attributes = token.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_text and not self.title and raw_tag.lower() == "title":
                self.title = raw_text
        self._add_text(markup[position:])
        self._finish_block()
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture

    def _add_text(self, text: str) -> None:
        self._pieces.append(text := _unescape(text))
        if not (self._in_link or self._outside_link):
            self._outside_link = any(map(str.isalnum, text))

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(_Block(text, self._open[-1], not self._outside_link))
            self._pieces, self._outside_link = [], False

    def _start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag in _BLOCK_TAGS:
            self._finish_block()
        if tag in _VOID_TAGS or attributes.endswith("/") and tag not in _BLOCK_TAGS:
            return
        region = self._open[-1].region
        is_boilerplate = _is_boilerplate(tag, attributes, region, self._open[-1].prose)
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif is_boilerplate or self._open_tags[tag]:
            self._finish_block()
        else:
            return

        if tag == "main" or tag == "h1" and not self._open_tags["aside"]:
            self._clear_wrappers(declared=tag == "main" or bool(region))
        parent = self._open[-1]
        element = _Element(
            tag,
            parent,
            parent.container if tag in _PROSE_TAGS else len(self._elements),
            tag if tag in ("article", "main") and region != "article" else region,
            tag in _PROSE_TAGS or parent.prose and tag != "article",
            is_boilerplate,
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._finish_block()
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _clear_wrappers(self, declared: bool) -> None:
        """Clear the boilerplate flag on forms around the headline and on article/main wrappers."""
        for element in self._open:
            if (
                element.tag == "form"
                or declared
                and element.tag not in _BOILERPLATE_TAGS
            ):
                element.furniture = False


def _is_boilerplate(tag: str, attributes: str, region: str, in_prose: bool) -> bool:
    if tag in _BOILERPLATE_TAGS or tag == "form" or tag == "header" and not region:
        return True
    if tag == region == "article":
        # The HTML standard represents user comments as nested <article> elements.
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, raw_value in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_RE.search(value.lower())
        ):
            return True
        # Skip heading ids (they repeat the heading text) and inline prose classes (styling only).
        check_keywords = (
            name in ("class", "role") or name == "id" and tag not in _HEADING_TAGS
        )
        if check_keywords and (tag in _BLOCK_TAGS or not in_prose):
            names = " ".join(
                token
                for token in value.split()
                if not token.startswith(_MODIFIER_PREFIXES)
            )
            words = {word.lower() for word in _WORD_RE.findall(names)}
            if words & _BOILERPLATE_KEYWORDS or "header" in words and not region:
                return True
    return False


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. These are not valid code points anyway.
        return html.unescape(
            re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )
