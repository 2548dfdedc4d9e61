"""Find text repeated across a host's distinct pages, using exact host-wide counts.

A page's token stream contains the words of its blocks, with a separator after each block. The streams in a shard
(``share``) are concatenated, and a suffix array finds every long substring and the pages that contain it. Aggregating
all of these would shuffle many times the input size, so candidates are pruned first. If a substring occurs on a
fraction s of a host's pages, the shards where its local support is at least s / 2 hold at least s / 2 of those pages.
Shards therefore vote for their locally frequent substrings, then count only the candidates with enough votes.
Identical blocks are also counted, regardless of length or frequency. The steps are the same for any number of shards.
"""

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirekind.llm import arrays
from wirekind.llm.articles import COVERED, MIN_PAGES, MAJORITY_THRESHOLD, SITE_WIDE
from wirekind.llm.page_shares import PageShards, Share, hash_text, unpack
from wirekind.llm.staging import stage_bulk
from wirekind.llm.suffix_array import build_substring_index
from wirekind.operators.joins import salted_join

_VOTES_SCHEMA = pa.schema(
    {"key": pa.int64(), "weight": pa.int64(), "host_pages": pa.int64()}
)
_OCCURRENCES_SCHEMA = pa.schema(
    {"key": pa.int64(), "length": pa.int32(), "starts": pa.binary()}
    | dict.fromkeys(("pages", "needed", "host_pages"), pa.int64())
)


class _TokenStreams:
    """Concatenated token streams of a shard's pages, indexed by a suffix array."""

    def __init__(self, texts: list[list[str]], counted_mask: np.ndarray, length: int):
        words = arrays.split_words(
            pa.array([block for blocks in texts for block in blocks], pa.large_string())
        )
        tokens = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        block_offsets = arrays.lengths_to_offsets([len(blocks) for blocks in texts])
        self.substrings = build_substring_index(
            tokens, words.offsets[block_offsets] + block_offsets, counted_mask, length
        )
        self._hashes = np.append(arrays.hash_strings(words.vocabulary), np.uint64(0))[
            tokens
        ]
        self._length = length

    def keys(self) -> np.ndarray:
        """Return a hash of each substring that is consistent across shards."""
        keys = np.zeros(max(0, len(self._hashes) - self._length), np.uint64)
        for offset in range(self._length):
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys += self._hashes[offset : offset + len(keys)]
        return keys[self.substrings.suffixes[self.substrings.intervals[:-1]]].view(
            np.int64
        )


def find_repeats(shares: PageShards, min_repeat: int, min_support: float) -> DataFrame:
    """Return each shard's ``repeats`` as structs of ``starts`` (token stream offsets), ``length`` and ``level``.

    A block is ``COVERED`` if it occurs on at least two distinct pages. A substring of ``min_repeat`` tokens must also
    occur on at least a ``min_support`` fraction of the host's pages. Either is ``SITE_WIDE`` if it is on most pages.
    """
    page_counts = stage_bulk(_count_distinct_pages(shares.table))
    votes = shares.apply(
        partial(_emit_votes, min_repeat, min_support),
        ["texts"],
        [page_counts],
        _VOTES_SCHEMA,
    )
    vote_totals = votes.groupBy("host", "key", "host_pages").agg(
        F.sum("weight").alias("weight")
    )
    vote_totals = vote_totals.where(
        2 * F.col("weight") >= min_support * F.col("host_pages")
    )
    candidates = stage_bulk(
        vote_totals.groupBy("host").agg(F.collect_list("key").alias("candidates"))
    )
    candidates = salted_join(
        shares.table.select("share", "host"), candidates, ["host"]
    ).drop("host")

    occurrences = shares.apply(
        partial(_count, min_repeat, min_support),
        ["texts"],
        [page_counts, candidates],
        _OCCURRENCES_SCHEMA,
    )
    occurrences = stage_bulk(occurrences)
    total_pages = F.sum("pages")
    is_site_wide = (total_pages > MIN_PAGES) & (
        total_pages >= MAJORITY_THRESHOLD * F.max("host_pages")
    )
    level = F.when(is_site_wide, SITE_WIDE).when(
        total_pages >= F.max("needed"), COVERED
    )
    levels = occurrences.groupBy("host", "key").agg(level.alias("level")).dropna()
    repeats = occurrences.join(levels.hint("merge"), ["host", "key"]).groupBy("share")
    return repeats.agg(
        F.collect_list(F.struct("starts", "length", "level")).alias("repeats")
    )


def compute_token_levels(share: Share, num_tokens: int) -> np.ndarray:
    """Return, for each token in a shard, the highest level among the ``repeats`` that cover it."""
    levels = np.zeros(num_tokens, np.uint8)
    if share["repeats"].is_valid:
        packed_starts, lengths, repeat_levels = share["repeats"].values.flatten()
        starts, offsets = arrays.unpack_segments(packed_starts, np.int32)
        repeat_ids = arrays.segment_ids(offsets)
        for level in (COVERED, SITE_WIDE):
            level_mask = repeat_levels.to_numpy()[repeat_ids] == level
            stops = starts[level_mask] + lengths.to_numpy()[repeat_ids[level_mask]]
            coverage_deltas = np.bincount(
                starts[level_mask], minlength=num_tokens + 1
            ) - np.bincount(stops, minlength=num_tokens + 1)
            levels[np.cumsum(coverage_deltas[:-1]) > 0] = level
    return levels


def _count_distinct_pages(shares: DataFrame) -> DataFrame:
    """Deduplicate each host's pages by text and return one row per shard that retains any.

    ``counted`` holds the indices of the shard's retained pages, and ``host_pages`` is the host's distinct page count.
    """
    pages = shares.select(
        "share", "host", F.posexplode("text_keys").alias("place", "text_key")
    )
    distinct_pages = pages.groupBy("host", "text_key").agg(
        F.min(F.struct("share", "place")).alias("first")
    )
    shard_pages = stage_bulk(
        distinct_pages.groupBy("host", "first.share").agg(
            F.collect_list("first.place").alias("counted")
        )
    )
    host_totals = shard_pages.groupBy("host").agg(
        F.sum(F.size("counted")).alias("host_pages")
    )
    return salted_join(shard_pages, host_totals, ["host"]).drop("host")


def _load_counted_pages(
    share: Share, min_support: float
) -> tuple[list[list[str]], np.ndarray, int, int]:
    """Return each page's blocks, a mask of counted pages, the host's page count and the minimum support in pages."""
    texts = unpack(share["texts"])
    host_pages = share["host_pages"].as_py() or 0
    counted_mask = np.isin(np.arange(len(texts)), share["counted"].as_py() or [])
    return texts, counted_mask, host_pages, max(2, math.ceil(min_support * host_pages))


def _emit_votes(length: int, min_support: float, share: Share) -> dict:
    texts, counted_mask, host_pages, required_pages = _load_counted_pages(
        share, min_support
    )
    streams = _TokenStreams(texts, counted_mask, length)
    page_counts = streams.substrings.streams
    weight = counted_mask.sum()
    can_reach_support = page_counts + host_pages - weight >= required_pages
    keys = streams.keys()[
        can_reach_support & (page_counts >= max(1, min_support * weight / 2))
    ]
    return {
        "key": keys,
        "weight": np.full(len(keys), weight),
        "host_pages": np.full(len(keys), host_pages),
    }


def _count(length: int, min_support: float, share: Share) -> dict:
    """Return the start offsets and distinct page count of each block and candidate substring in a shard."""
    texts, counted_mask, host_pages, required_pages = _load_counted_pages(
        share, min_support
    )
    rows = [
        (*block, 2, host_pages)
        for block in _group_identical_blocks(texts, counted_mask)
    ]
    if share["candidates"].is_valid:
        streams = _TokenStreams(texts, counted_mask, length)
        (suffixes, intervals, page_counts), keys = streams.substrings, streams.keys()
        for key_idx in np.flatnonzero(pc.is_in(keys, share["candidates"].values)):
            starts = suffixes[intervals[key_idx] : intervals[key_idx + 1]].astype(
                np.int32
            )
            rows.append(
                (
                    keys[key_idx],
                    length,
                    starts.tobytes(),
                    page_counts[key_idx],
                    required_pages,
                    host_pages,
                )
            )
    return {
        name: [row[column_idx] for row in rows]
        for column_idx, name in enumerate(_OCCURRENCES_SCHEMA.names)
    }


def _group_identical_blocks(
    texts: list[list[str]], counted_mask: np.ndarray
) -> Iterator[tuple[int, int, bytes, int]]:
    """Return the hash, word count, packed start offsets and distinct page count of each unique block."""
    starts = defaultdict(partial(array, "i"))
    page_counts = Counter()
    position = 0
    for blocks, is_counted in zip(texts, counted_mask, strict=True):
        page_counts.update(set(blocks) if is_counted else ())
        for block in blocks:
            starts[block].append(position)
            position += block.count(" ") + 2
    return (
        (
            hash_text(block),
            block.count(" ") + 1,
            block_starts.tobytes(),
            page_counts[block],
        )
        for block, block_starts in starts.items()
    )
