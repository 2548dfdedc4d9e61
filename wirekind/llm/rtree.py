"""An R-tree over labelled integer vectors for maximum inner product search within a score range.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997), with the label as the first
axis. Multiplying the query by the endpoints of a node's minimum bounding box along each axis gives lower and upper
bounds on the node's scores. Each search keeps a priority queue and expands the nodes with the highest upper bound
first. A node is pruned if its bounds fall outside the score range or strictly below the k-th score; a node that ties
may still contain a smaller id. Searches run in batches so that those expanding the same node share a matrix product.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wirekind.llm.arrays import run_offsets, segment_positions

LEAF_ROWS = 256
FANOUT = 16

# Sentinels below and above every possible score.
NO_FLOOR, NO_CEILING = -(2**62), 2**62

# Searches per batch, and the maximum number of hits buffered before ranking. Both only limit memory usage.
_SEARCHES_IN_STEP, _UNRANKED_HITS = 2048, 1 << 19


class Hits(NamedTuple):
    """Matching rows, each tagged with the index of the search that found it."""

    search: np.ndarray
    score: np.ndarray
    vec_id: np.ndarray

    @classmethod
    def joined(cls, parts: list["Hits"]) -> "Hits":
        return cls(
            *map(np.concatenate, zip(np.empty((3, 0), np.int64), *parts, strict=True))
        )


@dataclass
class SearchRequests:
    """A batch of top-``k`` searches, each excluding the query's own row.

    ``same_label`` selects whether results must match or differ from the query's label. Scores lie between ``floor``
    and ``ceiling``, inclusive. Once a search has k hits, its floor is raised to the k-th score and ``last_id`` is set
    to that hit's id; a row that ties the floor qualifies only if its id is at most ``last_id``.
    """

    vec_id: np.ndarray
    label: np.ndarray
    points: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray
    k: int
    same_label: bool

    def __post_init__(self):
        self.last_id = np.full(len(self.vec_id), np.iinfo(np.int64).max)

    def keep_best(self, hits: Hits) -> Hits:
        """Return the top k hits per search in rank order, and raise each floor to the k-th score."""
        order = np.lexsort((hits.vec_id, -hits.score, hits.search))
        ranks = segment_positions(run_offsets(hits.search[order]))
        self.raise_floors(
            Hits(*(column[order[ranks == self.k - 1]] for column in hits))
        )
        return Hits(*(column[order[ranks < self.k]] for column in hits))

    def raise_floors(self, kth_hits: Hits) -> None:
        self.floor[kth_hits.search], self.last_id[kth_hits.search] = (
            kth_hits.score,
            kth_hits.vec_id,
        )


def sort_tile_recursive_order(
    labels: np.ndarray, points: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the Sort-Tile-Recursive permutation, in which each run of ``capacity`` points forms one node.

    Points are split by label first, then along the axes in descending order of variance.
    """
    axes = [labels, *points.T[np.argsort(-points.std(axis=0), kind="stable")]]

    def tile(indices: np.ndarray, axis: int) -> np.ndarray:
        num_nodes = math.ceil(len(indices) / capacity)
        if num_nodes == 1 or axis == len(axes):
            return indices
        num_slabs = (
            math.ceil(num_nodes ** (1 / (len(axes) - axis)))
            if axis
            else len(np.unique(labels))
        )
        slab_size = capacity * math.ceil(num_nodes / num_slabs)
        ordered = indices[np.argsort(axes[axis][indices], kind="stable")]
        return np.concatenate(
            [
                tile(ordered[start : start + slab_size], axis + 1)
                for start in range(0, len(ordered), slab_size)
            ]
        )

    return tile(np.arange(len(labels)), 0)


class RTree:
    """An R-tree over rows presorted by ``sort_tile_recursive_order``. Nodes are numbered from the leaves to the root."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        points: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ):
        self._ids = ids
        self._labels = labels
        self._points = points
        self._leaf_rows = leaf_rows
        self.rows_scored = 0
        coords = np.column_stack([labels, points])
        offsets = np.arange(0, len(ids), leaf_rows)
        low = np.minimum.reduceat(coords, offsets)
        high = np.maximum.reduceat(coords, offsets)
        self._children: dict[int, np.ndarray] = {}
        level = np.arange(len(offsets))
        while len(level) > 1:
            ordered = level[
                sort_tile_recursive_order(
                    low[level, 0], low[level, 1:] + high[level, 1:], FANOUT
                )
            ]
            offsets = np.arange(0, len(ordered), FANOUT)
            level = len(low) + np.arange(len(offsets))
            self._children.update(
                zip(level.tolist(), np.split(ordered, offsets[1:]), strict=True)
            )
            low = np.vstack([low, np.minimum.reduceat(low[ordered], offsets)])
            high = np.vstack([high, np.maximum.reduceat(high[ordered], offsets)])
        self._low, self._high = low, high

    def search(self, requests: SearchRequests, earlier: Hits) -> Hits:
        """Return the top k hits per search, merging this tree's rows with the ``earlier`` hits from other trees."""
        results = []
        for start in range(0, len(requests.vec_id), _SEARCHES_IN_STEP):
            stop = min(start + _SEARCHES_IN_STEP, len(requests.vec_id))
            batch_slice = slice(*np.searchsorted(earlier.search, [start, stop]))
            results.append(
                self._best_first(
                    requests,
                    np.arange(start, stop),
                    Hits(*(column[batch_slice] for column in earlier)),
                )
            )
        return Hits.joined(results)

    def _best_first(
        self, requests: SearchRequests, search_ids: np.ndarray, top_hits: Hits
    ) -> Hits:
        """Run a batched best-first search, doubling the number of nodes expanded per search at each step.

        All priority queues are stored in a single array of (search, node, upper bound).
        """
        queue = self._bounded(requests, search_ids, np.array([len(self._low) - 1]))
        width = 1
        while len(queue):
            queue = queue[np.lexsort((-queue[:, 2], queue[:, 0]))]
            should_expand = segment_positions(run_offsets(queue[:, 0])) < width
            expanded = queue[should_expand]
            pending = [queue[~should_expand]]
            hits = [top_hits]
            num_unranked = 0
            expanded = expanded[np.argsort(expanded[:, 1], kind="stable")]
            for start, stop in pairwise(run_offsets(expanded[:, 1]).tolist()):
                node_search_ids = expanded[start:stop, 0]
                node = int(expanded[start, 1])
                if node in self._children:
                    pending.append(
                        self._bounded(requests, node_search_ids, self._children[node])
                    )
                    continue
                hits.append(self._scored(requests, node_search_ids, node))
                if (
                    num_unranked := num_unranked + len(hits[-1].search)
                ) > _UNRANKED_HITS:
                    hits = [requests.keep_best(Hits.joined(hits))]
                    num_unranked = 0
            top_hits = requests.keep_best(Hits.joined(hits))
            queue = np.vstack(pending)
            queue = queue[queue[:, 2] >= requests.floor[queue[:, 0]]]
            width = 2 * width
        return top_hits

    def _bounded(
        self, requests: SearchRequests, search_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return queue entries for the (search, node) pairs that cannot be pruned by label or score bounds."""
        low = self._low[nodes]
        high = self._high[nodes]
        queries = requests.points[search_ids]
        split_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        lower_bounds = _inner_products(
            split_by_sign, np.hstack([low[:, 1:], high[:, 1:]])
        )
        upper_bounds = _inner_products(
            split_by_sign, np.hstack([high[:, 1:], low[:, 1:]])
        )
        label = requests.label[search_ids, None]
        if requests.same_label:
            is_candidate = (low[:, 0] <= label) & (label <= high[:, 0])
        else:
            is_candidate = (low[:, 0] != label) | (high[:, 0] != label)
        is_candidate &= (upper_bounds >= requests.floor[search_ids, None]) & (
            lower_bounds <= requests.ceiling[search_ids, None]
        )
        query_idx, node_idx = np.nonzero(is_candidate)
        return np.column_stack(
            [search_ids[query_idx], nodes[node_idx], upper_bounds[query_idx, node_idx]]
        )

    def _scored(
        self, requests: SearchRequests, search_ids: np.ndarray, leaf: int
    ) -> Hits:
        """Score a leaf's rows and return those that pass each search's score, label and id filters."""
        offset = leaf * self._leaf_rows
        scores = _inner_products(
            requests.points[search_ids], self._points[offset : offset + self._leaf_rows]
        )
        self.rows_scored += scores.size
        query_idx, row_idx = np.nonzero(
            (scores >= requests.floor[search_ids, None])
            & (scores <= requests.ceiling[search_ids, None])
        )
        search = search_ids[query_idx]
        score = scores[query_idx, row_idx]
        vec_id = self._ids[offset + row_idx]
        is_hit = (
            self._labels[offset + row_idx] == requests.label[search]
        ) == requests.same_label
        is_hit &= vec_id != requests.vec_id[search]
        is_hit &= (score > requests.floor[search]) | (
            vec_id <= requests.last_id[search]
        )
        return Hits(search[is_hit], score[is_hit], vec_id[is_hit])


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using float64 when all sums stay below 2**53, as it is exact and much faster."""
    if (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
        >= 2**53
    ):
        return left @ right.T
    return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
