"""Nearest codebook entry search using Orchard's algorithm ("A fast nearest-neighbor search algorithm", 1991).

Each entry has a list of all entries sorted by distance from it. A search scans the list of its best entry so far, and
restarts at the head of a closer entry's list whenever it finds one. Visited entries are skipped. By the triangle
inequality, an entry more than twice as far from the best entry as the point is must be farther from the point, so the
scan stops there. The search is vectorized over batches of points, a few neighbours at a time.
"""

import numpy as np

# Neighbours examined per point in one step, and points per vectorized batch. Neither affects the result.
_STRIDE, _POINTS_IN_STEP = 16, 2048

# Number of axes used for the initial guess. A good guess reduces restarts, but does not affect the result.
_ORTHANT_AXES = 10


class _OrthantIndex:
    """Maps each orthant around the entries' mean, on the axes of largest spread, to the entry nearest its centre."""

    def __init__(self, entries: np.ndarray):
        centred = entries - entries.mean(axis=0)
        spreads = np.abs(centred).mean(axis=0)
        self._axes = np.argsort(-spreads, kind="stable")[:_ORTHANT_AXES]
        self._centre, self._bits = entries.mean(axis=0)[self._axes], 1 << np.arange(
            len(self._axes)
        )
        orthant_centres = (
            np.where(np.arange(1 << len(self._axes))[:, None] & self._bits, 1, -1)
            * spreads[self._axes]
        )
        self._entries = (
            _squared_norms(centred) - 2 * orthant_centres @ centred[:, self._axes].T
        ).argmin(axis=1)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self._entries[(points[:, self._axes] > self._centre) @ self._bits]


class Codebook:
    """Integer entries with sorted neighbour lists. Distances are squared, so the pruning factor of 2 becomes 4."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.distances_measured = 0
        self._squares = _squared_norms(entries)
        distances = self._squares[:, None] + self._squares - 2 * entries @ entries.T
        neighbours = np.argsort(distances, axis=1, kind="stable")
        # Pad each list to a multiple of the stride, with at least one sentinel that is out of range for every point.
        padding = ((0, 0), (0, _STRIDE - len(entries) % _STRIDE))
        distances = np.pad(
            np.take_along_axis(distances, neighbours, 1),
            padding,
            constant_values=np.iinfo(np.int64).max,
        )
        self._apart = distances.reshape(len(entries), -1, _STRIDE)
        self._neighbours = np.pad(neighbours, padding, mode="edge").reshape(
            self._apart.shape
        )
        self._first_guess = _OrthantIndex(entries)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry, breaking ties by the lowest index."""
        squared_norms = _squared_norms(points)
        # No partial sum of an inner product exceeds the product of the norms, and float32 is exact for integers up to 2**24.
        fits_float32 = (
            int(squared_norms.max(initial=0)) * int(self._squares.max()) < 2**48
        )
        entries, points = (
            values.astype(np.float32 if fits_float32 else np.int64)
            for values in (self.entries, points)
        )
        batches = (
            np.array_split(values, len(points) // _POINTS_IN_STEP + 1)
            for values in (points, squared_norms)
        )
        results = [self._walk(*batch, entries) for batch in zip(*batches, strict=True)]
        indexes, distances = map(np.concatenate, zip(*results, strict=True))
        return indexes, distances

    def _walk(
        self, points: np.ndarray, squared_norms: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def compute_distances(
            point_idx: np.ndarray, entry_idx: np.ndarray
        ) -> np.ndarray:
            """Return each squared distance minus the point's squared norm, which is constant across entries."""
            self.distances_measured += len(point_idx)
            products = np.einsum(
                "ij,ij->i",
                points.take(point_idx, axis=0),
                entries.take(entry_idx, axis=0),
            )
            return self._squares.take(entry_idx) - 2 * products.astype(np.int64)

        active = np.arange(len(points))
        num_entries = len(entries)
        best_entries = self._first_guess(points)
        best_distances = compute_distances(active, best_entries)
        stride_idx = np.zeros_like(active)
        visited = np.zeros(len(points) * num_entries, bool)
        visited[active * num_entries + best_entries] = True
        while len(active):
            cursor = best_entries[active], stride_idx[active]
            in_range = (
                self._apart[cursor]
                <= 4 * (squared_norms[active] + best_distances[active])[:, None]
            )
            flat_idx = active[:, None] * num_entries + self._neighbours[cursor]
            flat_idx = flat_idx[in_range & ~visited.take(flat_idx)]
            visited[flat_idx] = True
            point_idx = flat_idx // num_entries
            entry_idx = flat_idx - point_idx * num_entries
            distances = compute_distances(point_idx, entry_idx)

            candidates = np.flatnonzero(distances <= best_distances.take(point_idx))
            better = candidates[
                (distances[candidates] < best_distances[point_idx[candidates]])
                | (entry_idx[candidates] < best_entries[point_idx[candidates]])
            ]
            better = better[
                np.lexsort((entry_idx[better], distances[better], point_idx[better]))
            ]
            improved, first_idx = np.unique(point_idx[better], return_index=True)
            stride_idx[active] += 1
            best_entries[improved], best_distances[improved], stride_idx[improved] = (
                entry_idx[better[first_idx]],
                distances[better[first_idx]],
                0,
            )
            active = active[in_range[:, -1] | (stride_idx[active] == 0)]
        return best_entries, squared_norms + best_distances


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
