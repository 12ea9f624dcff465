"""Extract the main text of web pages with two-pass block classification (based on Pomikálek's thesis, Brno 2011).

The first pass classifies each block independently by length, link density and stop word density. In the second,
blocks too short to classify inherit a label from their nearest classified neighbours. Explicit markup is also
used: boilerplate such as ``<nav>`` is bad regardless of its text, and the boundaries of an ``<article>`` count as
good neighbours for the blocks inside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    pack_passthrough,
    compute_columns,
    text_or_empty,
    unpack_passthrough,
)
from riskcube.llm.html_blocks import (
    HEADINGS,
    EMBEDDED_REGIONS,
    Block,
    Region,
    parse_blocks,
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we with
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war wie zu
    au avec ce dans de du elle en est et il la le les ne nous par pas pour que qui se sont sur un une vous
    al como con del el lo los las más no para pero por su sus una y
    """.split())

# Python refuses to parse integers with thousands of digits; an eight-digit reference is already outside the Unicode range.
OVERLONG_CHAR_REF_PATTERN = r"&#0*+(\d{8})\d*+|&#0++(?=\d)|&#(0)0++"


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_length: int = 70
    good_length: int = 200
    low_stop_density: float = 0.1
    good_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_main_link_density: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block) -> BlockLabel:
        """Classify a block without considering its neighbours."""
        is_main = _is_main_content(block)
        if not is_main and block.region is not Region.UNMARKED:
            return BlockLabel.BAD
        if block.link_chars > len(block.text) * (
            self.max_main_link_density if is_main else self.max_link_density
        ):
            return BlockLabel.SHORT if block.tag == "h1" and is_main else BlockLabel.BAD
        if len(block.text) < self.short_length:
            return BlockLabel.SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_density < self.low_stop_density:
            return (
                BlockLabel.SHORT
                if is_main or block.tag == "p" or block.tag in HEADINGS
                else BlockLabel.BAD
            )
        is_prose = (
            stop_density >= self.good_stop_density
            and len(block.text) >= self.good_length
        )
        return BlockLabel.GOOD if is_prose else BlockLabel.NEAR_GOOD

    def main_text(self, html: str) -> str:
        """Return the text of a page's good blocks, separated by blank lines."""
        blocks = parse_blocks(html)
        labels = _adjust_labels_for_page(
            blocks,
            _demote_menu_headings(blocks, [self.judge(block) for block in blocks]),
        )
        return "\n\n".join(
            block.text
            for block, is_good in zip(blocks, _classify_by_context(blocks, labels))
            if is_good
        )


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    html_col: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the HTML column with ``text`` and ``n_chars`` (its length in code points), without a shuffle.

    Null or empty HTML and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort
    basis, and there is no limit on page length or nesting depth. Duplicate rows get identical results, and empty
    input gives empty output.
    """

    def extract_texts(htmls: pa.Array) -> list[list[str]]:
        return [[rules.main_text(html) for html in htmls.to_pylist()]]

    cleaned_html = F.regexp_replace(
        text_or_empty(html_col), OVERLONG_CHAR_REF_PATTERN, "&#$1$2"
    )
    passthrough_cols = keep or [name for name in pages.columns if name != html_col]
    texts_df = compute_columns(
        pages.select(
            pack_passthrough(pages, passthrough_cols), cleaned_html.alias("html")
        ),
        ["html"],
        extract_texts,
        "text string",
    )
    return unpack_passthrough(
        texts_df.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars"
    )


def _is_main_content(block: Block) -> bool:
    return block.region is Region.MAIN or (
        block.region is Region.MAIN_HEADER and block.tag in HEADINGS
    )


def _demote_menu_headings(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Label a subheading as bad if it directly precedes a bad block containing links."""
    next_is_bad_link = [
        label is BlockLabel.BAD
        and block.link_chars > 0
        and block.region not in EMBEDDED_REGIONS
        for block, label in zip(blocks[1:], labels[1:])
    ]
    return [
        (
            BlockLabel.BAD
            if precedes_bad_link and block.tag in HEADINGS - {"h1"}
            else label
        )
        for block, label, precedes_bad_link in zip(
            blocks, labels, [*next_is_bad_link, False]
        )
    ]


def _adjust_labels_for_page(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Demote blocks outside the main content if it is long enough; otherwise promote near-good blocks if none is good."""
    main_chars = sum(
        len(block.text)
        for block, label in zip(blocks, labels)
        if _is_main_content(block) and label != BlockLabel.BAD
    )
    good_chars_outside_main = sum(
        len(block.text)
        for block, label in zip(blocks, labels)
        if not _is_main_content(block) and label is BlockLabel.GOOD
    )
    if 4 * main_chars > good_chars_outside_main:
        return [
            label if _is_main_content(block) or block.tag == "h1" else BlockLabel.BAD
            for block, label in zip(blocks, labels)
        ]
    if BlockLabel.GOOD not in labels:
        return [
            BlockLabel.GOOD if label is BlockLabel.NEAR_GOOD else label
            for label in labels
        ]
    return labels


def _classify_by_context(blocks: list[Block], labels: list[BlockLabel]) -> list[bool]:
    """Return whether each block is good. Near-good blocks are resolved first and then serve as context for short ones."""
    for pending_label in (BlockLabel.NEAR_GOOD, BlockLabel.SHORT):
        prev_good_blocks = _preceding_good_blocks(blocks, labels)
        next_good_blocks = _preceding_good_blocks(blocks[::-1], labels[::-1])[::-1]
        labels = [
            (
                _label_from_neighbours(block, label, *neighbours)
                if label is pending_label
                else label
            )
            for block, label, *neighbours in zip(
                blocks, labels, prev_good_blocks, next_good_blocks
            )
        ]
    return [label is BlockLabel.GOOD for label in labels]


def _preceding_good_blocks(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[Block | None]:
    """Return each block's nearest preceding classified block if good, else None. An article's first block counts as good."""
    last_good, in_article, preceding = None, False, []
    for block, label in zip(blocks, labels):
        if _is_main_content(block) and not in_article:
            last_good = block
        in_article = _is_main_content(block)
        preceding.append(last_good)
        if label is BlockLabel.GOOD:
            last_good = block
        elif label is BlockLabel.BAD and not (
            last_good and _is_embedded_between_siblings(block, last_good)
        ):
            last_good = None
    return preceding


def _is_embedded_between_siblings(block: Block, content_block: Block) -> bool:
    """Return whether ``block`` is part of an embedded region, such as an ad, with the same parent as ``content_block``."""
    return block.region in EMBEDDED_REGIONS and block.parent == content_block.parent


def _label_from_neighbours(
    block: Block, label: BlockLabel, prev_good: Block | None, next_good: Block | None
) -> BlockLabel:
    """Return the neighbours' shared label. If they differ, main content, near-good blocks, headings and siblings are good."""
    good_neighbours = [neighbour for neighbour in (prev_good, next_good) if neighbour]
    is_sibling = block.tag != "div" and any(
        (other.tag, other.parent) == (block.tag, block.parent)
        for other in good_neighbours
    )
    is_likely_content = (
        _is_main_content(block)
        or label is BlockLabel.NEAR_GOOD
        or (block.tag in HEADINGS and next_good)
        or is_sibling
    )
    return (
        BlockLabel.GOOD
        if len(good_neighbours) == 2 or (good_neighbours and is_likely_content)
        else BlockLabel.BAD
    )
