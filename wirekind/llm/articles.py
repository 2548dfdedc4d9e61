"""Extract a page's main content, given which of its tokens are repeated on other pages of the same host.

A token is "covered" if it belongs to a repeated span. Uncovered spans locate the article. Articles are also copied and
quoted, so repetition alone must not remove their text. A covered span within an article is removed only if it is site
boilerplate: it appears on most pages, or is in a layout slot that is covered on most pages, such as an ad slot. Unique
spans are kept. Elements marked up as non-content (``nav``, ``class="comments"``) are always removed, because comments
never repeat and a host may have only one page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from wirekind.llm.arrays import lengths_to_offsets
from wirekind.llm.html_blocks import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element, Page

# Coverage levels of a token or block, and the per-word weight of each level when locating the article.
UNIQUE, COVERED, SITE_WIDE = range(3)
_CONTENT_WEIGHTS = (200, 50, 2)

# Minimum fraction that counts as a majority of a block's words, a host's pages or a block's characters.
MAJORITY_THRESHOLD = 0.75

# Minimum number of pages needed to classify a slot as boilerplate. A site-wide span requires one more.
MIN_PAGES = 3


class SlotStats(NamedTuple):
    """Statistics for one layout slot across a host's pages. Partial aggregates can be merged by summing each field."""

    weight: int
    elements: int
    covered_pages: int
    pages: int

    @property
    def is_boilerplate(self) -> bool:
        return self.covered_pages >= max(MIN_PAGES, MAJORITY_THRESHOLD * self.pages)


class PageCoverage(NamedTuple):
    """A page with each block's majority coverage level and start offset in ``tokens``."""

    page: Page
    levels: list[int]
    starts: list[int]
    tokens: np.ndarray


def compute_page_coverage(pages: list[Page], tokens: np.ndarray) -> list[PageCoverage]:
    """Compute each page's block coverage levels from token levels.

    ``tokens`` holds the concatenated token levels of all pages, with a separator after each block.
    """
    word_counts = np.array(
        [block.words for page in pages for block in page.blocks], np.int64
    )
    starts = lengths_to_offsets(word_counts + 1)[:-1]
    page_offsets = lengths_to_offsets([len(page.blocks) for page in pages])
    cumsums = (lengths_to_offsets(tokens >= level) for level in (COVERED, SITE_WIDE))
    levels = sum(
        cumsum[starts + word_counts] - cumsum[starts]
        >= MAJORITY_THRESHOLD * word_counts
        for cumsum in cumsums
    )
    page_slices = map(slice, page_offsets, page_offsets[1:])
    return [
        PageCoverage(page, levels[span].tolist(), starts[span].tolist(), tokens)
        for page, span in zip(pages, page_slices)
    ]


def aggregate_slot_stats(coverages: Iterable[PageCoverage]) -> dict[int, SlotStats]:
    """Aggregate statistics per layout slot. Pages with a duplicated article are excluded from the page counts."""
    slots = set()
    slot_weights = Counter()
    element_counts = Counter()
    covered_page_counts = Counter()
    page_counts = Counter()
    for coverage in coverages:
        (page, levels, *_), weights, words_by_level = (
            coverage,
            _container_weights(coverage, set()),
            [0, 0, 0],
        )
        slots.update(element.slot for element in page.elements)
        for element, weight in weights.items():
            slot_weights[element.slot] += weight
            element_counts[element.slot] += 1
        for index in (
            _find_article_range(max(weights, key=weights.get), coverage)
            if weights
            else ()
        ):
            words_by_level[levels[index]] += page.blocks[index].words
        if words_by_level[UNIQUE] > words_by_level[COVERED]:
            used_slots = {
                block.element.slot
                for block in page.blocks
                if not _is_headline(block, page)
            }
            unique_slots = {
                block.element.slot
                for block, level in zip(page.blocks, levels, strict=True)
                if level == UNIQUE
            }
            page_counts.update(used_slots)
            covered_page_counts.update(used_slots - unique_slots)
    return {
        slot: SlotStats(
            slot_weights[slot],
            element_counts[slot],
            covered_page_counts[slot],
            page_counts[slot],
        )
        for slot in slots
    }


def extract_article_texts(
    coverages: Iterable[PageCoverage],
    texts: Iterable[list[str]],
    slot_stats: Mapping[int, SlotStats],
    min_span_words: int,
) -> list[str]:
    """Return the main text of each page, given its block ``texts`` and the host-wide ``slot_stats``.

    A covered span is removed from within a block only if it has at least ``min_span_words`` words.
    """
    boilerplate_slots = {
        slot for slot, stats in slot_stats.items() if stats.is_boilerplate
    }
    mean_weights = {
        slot: stats.weight / max(1, stats.elements)
        for slot, stats in slot_stats.items()
    }

    def extract_text(coverage: PageCoverage, block_texts: list[str]) -> str:
        weights = _container_weights(coverage, boilerplate_slots)
        if not weights:
            return ""
        # Add the slot's mean weight so that the host's other pages also inform the choice of container.
        container = max(
            weights, key=lambda element: weights[element] + mean_weights[element.slot]
        )
        return _strip_repeated_text(
            coverage,
            block_texts,
            _find_article_range(container, coverage),
            boilerplate_slots,
            min_span_words,
        )

    return [extract_text(*page) for page in zip(coverages, texts, strict=True)]


def _container_weights(
    coverage: PageCoverage, boilerplate_slots: set[int]
) -> dict[Element, int]:
    """Score each element by its own body text plus half of its children's, boosting text under a title."""
    blocks, elements, _ = coverage.page
    content_regions = [
        element
        for element in elements
        if element.tag in ("article", "main") and not element.is_aside
    ]
    weights, next_index = defaultdict(int), 0
    for region in content_regions or elements[:1]:
        for index in range(max(next_index, region.first), region.stop):
            block = blocks[index]
            level = coverage.levels[index]
            element, block_weight = block.element, block.words * _CONTENT_WEIGHTS[level]
            if (
                element.is_aside
                or (level != UNIQUE and element.slot in boilerplate_slots)
                or _is_menu(block)
            ):
                continue
            container = element.parent if element.tag in PARAGRAPH_TAGS else element
            weights[container] += block_weight
            if container.parent and container is not region:
                weights[container.parent] += block_weight // 2
        next_index = max(next_index, region.stop)

    def has_title(element: Element) -> bool:
        return _is_title(coverage, element.first) or (
            element.first > 0 and _is_title(coverage, element.first - 1)
        )

    return {
        element: weight * (4 if has_title(element) else 1)
        for element, weight in weights.items()
    }


def _find_article_range(container: Element, coverage: PageCoverage) -> range:
    """Return the block range of the enclosing ``article``, or else of the container and its matching siblings.

    If the range has no headline, it is extended back to the nearest preceding title.
    """
    first, stop, ancestor = container.first, container.stop, container
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor:
        first, stop = ancestor.first, ancestor.stop
    elif container.tag in ("ul", "ol", "dl", "blockquote"):
        first, stop = container.parent.first, container.parent.stop
    elif container.name or container.tag == "section":
        for other in coverage.page.elements:
            if (other.parent, other.tag, other.name) == (
                container.parent,
                container.tag,
                container.name,
            ):
                first, stop = min(first, other.first), max(stop, other.stop)
    if not any(
        _is_headline(block, coverage.page) for block in coverage.page.blocks[first:stop]
    ):
        first = next(
            (index for index in reversed(range(first)) if _is_title(coverage, index)),
            first,
        )
    return range(first, stop)


def _strip_repeated_text(
    coverage: PageCoverage,
    texts: list[str],
    article_range: range,
    boilerplate_slots: set[int],
    min_span_words: int,
) -> str:
    blocks = coverage.page.blocks
    content_indices = []
    slot_weights = defaultdict(int)
    for index in sorted(
        set(article_range)
        - _find_listing_blocks(coverage, article_range, boilerplate_slots)
    ):
        block = blocks[index]
        if (
            not block.element.is_aside or _is_article_header_content(block.element)
        ) and not _is_menu(block):
            content_indices.append(index)
            slot_weights[block.element.slot] += (
                block.words * _CONTENT_WEIGHTS[coverage.levels[index]]
            )
    dropped_slots = boilerplate_slots - {
        max(slot_weights, key=slot_weights.get, default=None)
    }
    # If the entire body is site-wide, most of the host's pages are duplicates of this article.
    body_indices = [
        index
        for index in content_indices
        if blocks[index].element.slot not in dropped_slots
    ]
    has_own_text = any(
        coverage.levels[i] != SITE_WIDE and blocks[i].element.tag not in HEADING_TAGS
        for i in body_indices
    )

    fragments = []
    for index in content_indices:
        (_, element, _, word_count), start, level = (
            blocks[index],
            coverage.starts[index],
            coverage.levels[index],
        )
        token_levels = coverage.tokens[start : start + word_count]
        if level != UNIQUE and element.slot in dropped_slots:
            # Short uncovered spans in a boilerplate block are template variables, such as a price or a date.
            spans = _group_words_by_coverage(texts[index], token_levels != UNIQUE)
            fragments += [
                " ".join(span)
                for covered, span in spans
                if not covered and len(span) >= min_span_words
            ]
        elif (
            has_own_text and element.tag != "h1" and SITE_WIDE in token_levels.tobytes()
        ):
            spans = _group_words_by_coverage(texts[index], token_levels == SITE_WIDE)
            fragments += [
                " ".join(span)
                for covered, span in spans
                if not covered or len(span) < min(min_span_words, word_count)
            ]
        else:
            fragments.append(texts[index])
    return " ".join(fragments)


def _group_words_by_coverage(
    text: str, is_covered: np.ndarray
) -> list[tuple[bool, list[str]]]:
    grouped = groupby(
        zip(is_covered.tolist(), text.split(" "), strict=True), itemgetter(0)
    )
    return [(covered, [word for _, word in span]) for covered, span in grouped]


def _find_listing_blocks(
    coverage: PageCoverage, article_range: range, boilerplate_slots: set[int]
) -> set[int]:
    """Return the block indices of in-article listings under a boilerplate heading, such as comments or teasers."""
    page, listing_indices = coverage.page, set()
    candidates = [
        index for index in article_range[2:] if coverage.levels[index] != UNIQUE
    ]
    candidates = [
        index for index in candidates if page.blocks[index].element.tag in HEADING_TAGS
    ]
    item_tags = HEADING_TAGS | {"div", "article"}
    text_containers = (
        {element.parent for element in page.elements if element.tag not in item_tags}
        if candidates
        else ()
    )
    for index in candidates:
        heading = page.blocks[index].element
        if (
            heading.slot in boilerplate_slots
            and heading.parent.first == index
            and heading.parent not in text_containers
        ):
            listing_indices.update(range(index, heading.parent.stop))
    return listing_indices


def _is_headline(block: Block, page: Page) -> bool:
    """Return whether a block is an ``h1``, or a lower-level heading that matches a large part of the page title."""
    tag, text = block.element.tag, block.text
    return tag == "h1" or (
        tag in HEADING_TAGS
        and text[:40] in page.title
        and 3 * len(text) >= len(page.title)
    )


def _is_title(coverage: PageCoverage, index: int) -> bool:
    """Return whether a block is an article title.

    A headline in a header may be the site name instead, in which case it is repeated or is a link.
    """
    block = coverage.page.blocks[index]
    level = coverage.levels[index]
    if not _is_headline(block, coverage.page):
        return False
    if not block.element.is_aside:
        return level != SITE_WIDE
    is_nested = (
        _is_article_header_content(block.element)
        and block.element.parent.parent.parent is not None
    )
    is_as_unique_as_body = level <= min(
        [COVERED, *coverage.levels[index + 1 : index + 2]]
    )
    return is_nested and is_as_unique_as_body and not block.link_share


def _is_article_header_content(element: Element) -> bool:
    """Return whether an element is a heading in a header, or a lead paragraph in an ``article`` header."""
    header = element.parent
    is_text = element.tag in HEADING_TAGS or (element.tag == "p" and element.in_article)
    return (
        is_text
        and not element.marks
        and header.marks == {"header"}
        and not header.parent.is_aside
    )


def _is_menu(block: Block) -> bool:
    return (
        block.link_share >= MAJORITY_THRESHOLD
        and not block.element.in_article
        and block.element.tag not in HEADING_TAGS | {"p"}
    )
