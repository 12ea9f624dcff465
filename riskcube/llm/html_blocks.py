"""Split an HTML page into text blocks, each tagged with the page region inferred from its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
AUTO_CLOSING_TAGS = {"dd", "dt", "li", "td", "th"}

# Keywords in a class, id or role attribute that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
MAIN_CONTENT_KEYWORDS = {"article", "entry", "post", "story"}

# Modifier classes such as `has-sidebar` or `comments-open` describe an element's state, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|category|tag)[-_]\S*|\b[a-z]+[-_](?:open|closed|enabled)\b"
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Region(Enum):
    """The page region of a block, inferred from its enclosing elements."""

    UNMARKED = auto()
    MAIN = auto()
    MAIN_HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    UNSEEN = auto()


EMBEDDED_REGIONS = (Region.FORM, Region.FURNITURE)


class Block(NamedTuple):
    """A text block. ``parent`` is the id of the element enclosing it, or enclosing the embedded region it belongs to."""

    text: str
    link_chars: int
    region: Region
    tag: str
    parent: int


class _Element(NamedTuple):
    """An open element, with its nearest block-level ancestor (or itself) and that block's parent."""

    tag: str
    region: Region
    block_tag: str
    block_no: int
    parent_no: int


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    splitter = _BlockSplitter()
    splitter.feed(html.removeprefix("\ufeff"))
    splitter.close()
    splitter.end_block()
    return splitter.blocks


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent_region: Region
) -> Region:
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    if parent_region is Region.UNSEEN or tag in NON_TEXT_TAGS or is_hidden:
        return Region.UNSEEN
    if tag == "main" or attributes.get("role") == "main":
        return Region.MAIN
    if tag in ("html", "body") or parent_region is Region.FURNITURE:
        return parent_region
    attribute_text = (
        " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        if attributes
        else ""
    )
    tokens = {
        token.lower()
        for token in NAME_TOKEN_PATTERN.findall(
            MODIFIER_CLASS_PATTERN.sub("", attribute_text)
        )
    }
    if tokens & BOILERPLATE_KEYWORDS:
        return Region.FURNITURE if tag in BLOCK_TAGS else Region.UNSEEN
    if tag in BOILERPLATE_TAGS or "header" in tokens:
        return (
            Region.MAIN_HEADER
            if parent_region is Region.MAIN and "header" in (tag, *tokens)
            else Region.FURNITURE
        )
    if tag == "form":
        return Region.FORM
    return (
        Region.MAIN
        if parent_region is not Region.MAIN_HEADER
        and (tag == "article" or tokens & MAIN_CONTENT_KEYWORDS)
        else parent_region
    )


class _BlockSplitter(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Region.UNMARKED, "body", 0, -1)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._elements = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in BLOCK_TAGS:
            if self._open[-1].region is not Region.UNSEEN or self._open[-1].tag == "p":
                self.handle_endtag("p")
            if tag in AUTO_CLOSING_TAGS and self._open[-1].block_tag == tag:
                self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            parent = self._open[-1]
            self._elements += 1
            parent_no = (
                parent.parent_no
                if parent.region in EMBEDDED_REGIONS
                else parent.block_no
            )
            block_fields = (
                (tag, self._elements, parent_no) if tag in BLOCK_TAGS else parent[2:]
            )
            # Inside code blocks, class names such as `comment` are only for syntax highlighting.
            attributes = (
                {} if self._open_tags["pre"] or self._open_tags["code"] else dict(attrs)
            )
            self._open.append(
                _Element(
                    tag, _classify_region(tag, attributes, parent.region), *block_fields
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].region is not Region.UNSEEN:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class raises on unrecognized ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            self.blocks.append(
                Block(
                    text,
                    self._link_chars,
                    element.region,
                    element.block_tag,
                    element.parent_no,
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False
