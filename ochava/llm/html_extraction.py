"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second reclassifies uncertain blocks based on their nearest good or bad neighbours. If the
markup identifies the article, the rules apply within it, and its boundaries count as good
neighbours.
"""

import re
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import DataFrame

from ochava.llm.frames import make_row_udf, to_utf8_bytes, with_struct_fields
from ochava.llm.html_blocks import (
    Block,
    ContentZone,
    find_headline_ancestors,
    split_blocks,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he i in is it its not of on or she that
    the their there they this to was we were which will with would you
    aber als an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in
    ist mit nach nicht sich sie sind um und von war wie wird zu
    à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on ou par pas
    plus pour que qui se son sont sur un une vous
    a al como con de del el en es este ha la las le lo los más no o para pero por que se su sus un
    una y
    """.split())

_WORD_PATTERN = re.compile(r"\w+")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, densities from 0 to 1."""

    stop_words: frozenset[str] = STOP_WORDS
    short_below: int = 70
    long_from: int = 200
    min_stop_density: float = 0.1
    prose_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.7


class _Label(Enum):
    BAD = auto()
    SPARSE = auto()
    SHORT = auto()
    NEAR_GOOD = auto()
    GOOD = auto()


def _classify_block(block: Block, rules: BlockRules, in_article: bool) -> _Label:
    max_link_density = (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    )
    if block.link_density > max_link_density and not (in_article and block.tag == "h1"):
        return _Label.BAD
    if len(block.text) < rules.short_below:
        return _Label.SHORT
    words = _WORD_PATTERN.findall(block.text.lower())
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density < rules.min_stop_density:
        return _Label.SPARSE
    is_prose = (
        stop_density >= rules.prose_stop_density and len(block.text) >= rules.long_from
    )
    return _Label.GOOD if is_prose or in_article else _Label.NEAR_GOOD


def _find_article_zone(blocks: list[Block], rules: BlockRules) -> ContentZone:
    """Return the strongest non-empty zone that has a headline or prose, or no prose outside it."""

    def has_prose(subset: list[Block]) -> bool:
        return any(
            _classify_block(block, rules, in_article=False) is _Label.GOOD
            for block in subset
        )

    for zone in (ContentZone.ARTICLE, ContentZone.MAIN, ContentZone.NAMED):
        inside = [block for block in blocks if block.zone >= zone]
        outside = [block for block in blocks if block.zone < zone]
        has_headline = any(block.tag == "h1" for block in inside)
        if inside and (has_headline or has_prose(inside) or not has_prose(outside)):
            return zone
    return ContentZone.UNMARKED


def _find_nearest_classified(labels: list[_Label], indices: range) -> list[int | None]:
    """Forward-fill the index of the last good or bad label, in the order given by ``indices``."""
    classified_indices = (
        i if labels[i] in (_Label.GOOD, _Label.BAD) else None for i in indices
    )
    return list(
        accumulate(classified_indices, lambda last, i: last if i is None else i)
    )


def _is_good_in_context(
    block: Block,
    label: _Label,
    neighbours: list[tuple[Block, _Label] | None],
    in_article: bool,
) -> bool:
    """Return whether an uncertain block is good, given the nearest classified block on each side."""
    prev_good, next_good = (
        neighbour[1] is _Label.GOOD if neighbour else in_article
        for neighbour in neighbours
    )
    if block.tag in _HEADING_TAGS:
        return next_good or (in_article and block.tag == "h1")
    # An article may contain lists, code, or a language that the stop-word list does not cover.
    if in_article:
        return prev_good or next_good
    continues_good_block = any(
        neighbour and neighbour[1] is _Label.GOOD and neighbour[0].box == block.box
        for neighbour in neighbours
    )
    return continues_good_block or (
        prev_good and next_good and label is not _Label.SPARSE
    )


def _reclassify_by_context(
    blocks: list[Block], labels: list[_Label], in_article: bool
) -> list[_Label]:
    """Reclassify uncertain blocks from their neighbours: headlines first, then all others."""
    indices = range(len(blocks))
    for headline_only in (True, False):
        nearest_pairs = zip(
            _find_nearest_classified(labels, indices),
            _find_nearest_classified(labels, indices[::-1])[::-1],
        )
        new_labels = list(labels)
        for i, (block, nearest_indices) in enumerate(zip(blocks, nearest_pairs)):
            if i not in nearest_indices and (block.tag == "h1" or not headline_only):
                neighbours = [
                    None if j is None else (blocks[j], labels[j])
                    for j in nearest_indices
                ]
                is_good = _is_good_in_context(block, labels[i], neighbours, in_article)
                new_labels[i] = _Label.GOOD if is_good else _Label.BAD
        labels = new_labels
    return labels


def _extract_content_text(blocks: list[Block], rules: BlockRules) -> str:
    zone = _find_article_zone(blocks, rules)
    if in_article := zone > ContentZone.UNMARKED:
        start = next(i for i, block in enumerate(blocks) if block.zone >= zone)
        article_blocks = [block for block in blocks if block.zone >= zone]
        prior_headlines = [
            block
            for block in blocks[:start]
            if block.tag == "h1" and not block.link_density
        ]
        blocks = (
            article_blocks
            if any(block.tag == "h1" for block in article_blocks)
            else prior_headlines[-1:] + article_blocks
        )

    labels = [_classify_block(block, rules, in_article) for block in blocks]
    if _Label.GOOD not in labels and _Label.NEAR_GOOD in labels:
        candidates = (i for i, label in enumerate(labels) if label is _Label.NEAR_GOOD)
        labels[max(candidates, key=lambda i: len(blocks[i].text))] = _Label.GOOD
    labels = _reclassify_by_context(blocks, labels, in_article)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label is _Label.GOOD
    )


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of one page, with one good block per line.

    A whole article may be wrapped in a form, or in an element named like ``content-sidebar-wrap``.
    If no text is found, the page is parsed again, treating headline ancestors as layout wrappers.
    """
    text = _extract_content_text(list(split_blocks(page)), rules)
    return text or _extract_content_text(
        list(split_blocks(page, find_headline_ancestors(page))), rules
    )


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add the main ``text`` of each row's ``html`` and its length ``n_chars``, without a shuffle.

    Character references are decoded, and whitespace within a block collapses to one space. Null
    HTML, or HTML without main text, gives an empty string; malformed markup is parsed on a
    best-effort basis. No other column is read, duplicate rows get identical results, and existing
    columns with the output names are replaced.
    """

    def extract(page: bytes) -> tuple[str, int]:
        text = extract_page_text(
            page.decode(errors="replace").removeprefix("\ufeff"), rules
        )
        return text, len(text)

    return with_struct_fields(
        pages_df,
        make_row_udf(extract, "text string, n_chars long")(to_utf8_bytes("html")),
    )
