"""Extract the main text of web pages, treating content repeated across a host's pages as boilerplate.

The HTML is parsed once (``page_shares``). Suffix arrays over the concatenated token streams find long substrings shared
by distinct pages of a host (``host_repeats``). Boilerplate covered by these repeats is removed and unique runs are kept
(``articles``). Repeats and slot statistics are aggregated per host, so the result does not depend on the sharding.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.llm.articles import (
    MAJORITY_THRESHOLD,
    PageCoverage,
    SlotStats,
    extract_article_texts,
    compute_page_coverage,
    aggregate_slot_stats,
)
from wirekind.llm.host_repeats import find_repeats, compute_token_levels
from wirekind.llm.html_blocks import from_outline
from wirekind.llm.page_shares import MAX_SHARD_PAGES, PageShards, Share, unpack
from wirekind.llm.staging import releasing_shuffles, stage_bulk
from wirekind.scratch import stage_result

# Minimum length of a repeat in tokens (words and block terminators), and the minimum fraction of a host's pages that
# must contain it. A whole block counts as a repeat at any length if it appears on at least two pages.
MIN_REPEAT = 8
MIN_SUPPORT = 0.125

_TEXTS_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_SLOT_STATS_SCHEMA = pa.schema(dict.fromkeys(("slot", *SlotStats._fields), pa.int64()))


def extract_main_text(
    pages: DataFrame,
    min_repeat: int = MIN_REPEAT,
    min_support: float = MIN_SUPPORT,
    max_shard_pages: int = MAX_SHARD_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row of ``pages`` (page_id, url, html), including duplicates.

    The text is the article's blocks in page order, joined by single spaces, with character references decoded. It is
    empty if the HTML is null or has no article, and is never truncated. If several containers tie as the article, the
    first is used. Pages without a URL count as one host, and pages with identical text count as one page. Other
    columns are ignored, and empty input produces an empty result.
    """
    if min_repeat < 1 or not 0 <= min_support <= MAJORITY_THRESHOLD:
        raise ValueError(
            f"A repeat needs at least one token, and a support from 0 to {MAJORITY_THRESHOLD}."
        )
    shards = PageShards(pages, max_shard_pages)
    with releasing_shuffles(pages.sparkSession):
        repeats = stage_result(partial(find_repeats, shards, min_repeat, min_support))
    shard_stats = stage_bulk(
        shards.apply(
            _compute_shard_slot_stats, ["outlines"], [repeats], _SLOT_STATS_SCHEMA
        )
    )
    host_stats = shard_stats.groupBy("host", "slot").agg(
        *[F.sum(name).alias(name) for name in SlotStats._fields]
    )
    slot_stats = (
        shard_stats.select("share", "host", "slot")
        .join(host_stats.hint("merge"), ["host", "slot"])
        .groupBy("share")
    )
    slot_stats = slot_stats.agg(
        F.collect_list(F.array(*_SLOT_STATS_SCHEMA.names)).alias("tallies")
    )
    texts = shards.apply(
        partial(_extract_shard_texts, min_repeat),
        ["names", "outlines", "texts"],
        [repeats, slot_stats],
        _TEXTS_SCHEMA,
    )
    return texts.select(_TEXTS_SCHEMA.names)


def _load_page_coverage(share: Share) -> list[PageCoverage]:
    pages = [from_outline(outline) for outline in unpack(share["outlines"])]
    return compute_page_coverage(
        pages,
        compute_token_levels(
            share, sum(block.words + 1 for page in pages for block in page.blocks)
        ),
    )


def _compute_shard_slot_stats(share: Share) -> dict:
    rows = [
        (slot, *stats)
        for slot, stats in aggregate_slot_stats(_load_page_coverage(share)).items()
    ]
    return dict(zip(_SLOT_STATS_SCHEMA.names, zip(*rows), strict=True))


def _extract_shard_texts(min_run: int, share: Share) -> dict:
    slot_stats = {slot: SlotStats(*stats) for slot, *stats in share["tallies"].as_py()}
    page_ids, urls = share["names"].values.flatten()
    texts = extract_article_texts(
        _load_page_coverage(share), unpack(share["texts"]), slot_stats, min_run
    )
    return {"page_id": page_ids, "url": urls, "text": texts}
