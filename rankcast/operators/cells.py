"""Spatial partitioning and in-task distance computations for nearest-neighbour joins.

The same k-d partitioner is used at two levels. Fitted to a sample, it assigns rows to tasks;
fitted to a task's rows, it avoids an all-pairs comparison within that task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

_BLOCK_POINTS = 256
_BLOCK_QUERIES = 2048


@dataclass(frozen=True)
class _SplitPlane:
    """An internal k-d tree node that splits a region spanning `low` to `high` along `axis`."""

    axis: int
    at: float
    low: float
    high: float
    below: _SplitPlane | int
    above: _SplitPlane | int


class KDPartitioner:
    """A k-d tree (Bentley, 1975) that partitions space into cells of about `capacity` of the given points."""

    def __init__(
        self, points: np.ndarray, capacity: int, axes: Sequence[int] | None = None
    ) -> None:
        self.axes = list(range(points.shape[1]) if axes is None else axes)
        cell_ids = count()

        def build_tree(
            subset: np.ndarray, bounds: dict[int, tuple[float, float]]
        ) -> _SplitPlane | int:
            if len(subset) <= capacity or not np.ptp(subset, axis=0).any():
                return next(cell_ids)
            medians = np.quantile(subset, 0.5, axis=0, method="lower")
            axis = int(np.abs(subset - medians).mean(axis=0).argmax())
            values = subset[:, axis]
            masks = (values < medians[axis], values <= medians[axis])
            is_left = min(masks, key=lambda mask: abs(2 * mask.sum() - len(subset)))
            left_max = values[is_left].max()
            right_min = values[~is_left].min()
            threshold = float(
                min((left_max + right_min) / 2, np.nextafter(right_min, left_max))
            )
            low, high = bounds.get(axis, (-np.inf, np.inf))
            left = build_tree(subset[is_left], {**bounds, axis: (low, threshold)})
            right = build_tree(subset[~is_left], {**bounds, axis: (threshold, high)})
            return _SplitPlane(self.axes[axis], threshold, low, high, left, right)

        self.root = build_tree(points[:, self.axes], {})

    @cached_property
    def _by_level(self) -> tuple:
        """The nodes in breadth-first order, with arrays of their first children and planes. Leaves point to themselves."""
        regions, first_child = [self.root], []
        for region in regions:
            first_child.append(
                len(regions) if isinstance(region, _SplitPlane) else len(first_child)
            )
            regions += (
                [region.below, region.above] if isinstance(region, _SplitPlane) else []
            )
        leaf_plane = (next(iter(self.axes), 0), np.inf, 0, 0)
        planes = [
            (r.axis, r.at, r.low, r.high) if isinstance(r, _SplitPlane) else leaf_plane
            for r in regions
        ]
        return regions, np.array(first_child), *map(np.array, zip(*planes))

    def home_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cell, using one vectorised step per level regardless of the number of cells."""
        regions, first_child, axis, threshold, *_ = self._by_level
        nodes, rows = np.zeros(len(points), int), np.arange(len(points))
        while (first_child[nodes] != nodes).any():
            nodes = first_child[nodes] + (points[rows, axis[nodes]] > threshold[nodes])
        return np.array([regions[node] for node in nodes.tolist()], np.int32)

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty cell with the indices of the points it contains."""
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and isinstance(node, int):
                yield node, rows
            elif len(rows):
                above = points[rows, node.axis] > node.at
                stack += [(node.above, rows[above]), (node.below, rows[~above])]

    def around(
        self, points: np.ndarray, probes: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return each cell with the indices of the points that probe it.

        A point probes its own cell and the `probes` nearest others. The distance to a region equals the
        distance to its nearest cell, so a beam search that keeps `probes + 1` regions per level is enough.
        """
        regions, first_child, axis, threshold, low, high = self._by_level
        nodes, sq_dists = np.zeros((len(points), 1), int), np.zeros((len(points), 1))
        while np.isfinite(threshold[nodes]).any():
            values = np.take_along_axis(points, axis[nodes], axis=1)
            axis_dist = np.maximum(
                0, np.maximum(low[nodes] - values, values - high[nodes])
            )
            above = values > threshold[nodes]
            is_internal = np.isfinite(threshold[nodes])
            sq_dists = np.hstack(
                [
                    sq_dists,
                    np.maximum(
                        sq_dists,
                        sq_dists - axis_dist**2 + (values - threshold[nodes]) ** 2,
                    ),
                ]
            )
            nodes = np.hstack(
                [
                    first_child[nodes] + above,
                    first_child[nodes] + (is_internal & ~above),
                ]
            )
            nearest = sq_dists.argsort(axis=1, kind="stable")[:, : probes + 1]
            nodes, sq_dists = (
                np.take_along_axis(arr, nearest, axis=1) for arr in (nodes, sq_dists)
            )
        rows, nodes = np.nonzero(np.isfinite(sq_dists))[0], nodes[np.isfinite(sq_dists)]
        order = nodes.argsort(kind="stable")
        probed_nodes, starts = np.unique(nodes[order], return_index=True)
        return zip(
            (regions[node] for node in probed_nodes), np.split(rows[order], starts[1:])
        )

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points whose search radius intersects it.

        `sq_radii` holds the squared radii, which the caller may reduce in place during iteration.
        """
        stack = [(self.root, np.arange(len(points)), np.zeros(len(points)))]
        while stack:
            node, rows, sq_dists = stack.pop()
            in_range = sq_dists <= sq_radii[rows] * (1 + 1e-9)
            rows = rows[in_range]
            sq_dists = sq_dists[in_range]
            if len(rows) and isinstance(node, int):
                yield node, rows
            elif len(rows):
                values = points[rows, node.axis]
                axis_dist = np.maximum(
                    0, np.maximum(node.low - values, values - node.high)
                )
                far_sq_dists = sq_dists - axis_dist**2 + (values - node.at) ** 2
                above = values > node.at
                stack.append(
                    (node.above, rows, np.where(above, sq_dists, far_sq_dists))
                )
                stack.append(
                    (node.below, rows, np.where(above, far_sq_dists, sq_dists))
                )


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, rescaled to compensate for coordinates missing from either row."""
    sq_diffs = (a - b) ** 2
    num_shared = (~np.isnan(sq_diffs)).sum(axis=1)
    return np.sqrt(
        np.nansum(sq_diffs, axis=1)
        * (a.shape[1] / np.where(num_shared, num_shared, np.nan))
    )


def _estimate_squared_distances(
    queries: np.ndarray, points: np.ndarray, tol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances via a matrix product, and a per-query margin for numerical error and ties."""
    origin = np.nan_to_num(points[0])
    q, p = queries - origin, points - origin
    q_valid, p_valid = ~np.isnan(q), ~np.isnan(p)
    if q_valid.all() and p_valid.all():
        scale = 1
        left = np.column_stack([-2 * q, (q * q).sum(axis=1), np.ones(len(q))])
        sq_dists = left @ np.column_stack([p, np.ones(len(p)), (p * p).sum(axis=1)]).T
    else:
        scale = q.shape[1]
        q = np.where(q_valid, q, 0)
        p = np.where(p_valid, p, 0)
        num_shared = q_valid.astype(float) @ p_valid.T.astype(float)
        sums = np.hstack([-2 * q, q * q, q_valid]) @ np.hstack([p, p_valid, p * p]).T
        sq_dists = np.divide(
            sums * scale,
            num_shared,
            out=np.full_like(sums, np.inf),
            where=num_shared > 0,
        )
    magnitude = scale * ((q * q).sum(axis=1) + (p * p).sum(axis=1).max())
    return sq_dists, 1e-13 * magnitude + 4 * tol * (np.sqrt(magnitude) + tol)


def _chunk_queries(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _BLOCK_QUERIES]
        for start in range(0, len(rows), _BLOCK_QUERIES)
    )


class PointBlocks:
    """A spatial index that groups one task's points into small blocks. Distances are rounded to `decimals`."""

    def __init__(
        self, points: np.ndarray, decimals: int, axes: Sequence[int] | None = None
    ) -> None:
        self.points = points
        self.decimals = decimals
        self.tie = 10.0**-decimals
        self.cells = KDPartitioner(points, _BLOCK_POINTS, axes)
        self.members = dict(self.cells.homes(points))

    def nearest(
        self, queries: np.ndarray, k: int, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, point indices and distances for each query's k nearest neighbours.

        `reach` is the search radius of each query. Ties are broken by the lowest point index.
        """
        sq_radii = np.minimum((reach + self.tie) ** 2, np.finfo(float).max / 2)
        top_k = np.full((len(queries), k), np.inf)

        def find_candidates(
            rows: np.ndarray, members: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            sq_dists, margin = _estimate_squared_distances(
                queries[rows], self.points[members], self.tie
            )
            in_range = sq_dists.min(axis=1) <= sq_radii[rows] + margin
            rows = rows[in_range]
            sq_dists = sq_dists[in_range]
            margin = margin[in_range]
            block_top_k = (
                np.partition(sq_dists, min(k, len(members)) - 1, axis=1)[:, :k]
                + margin[:, None]
            )
            top_k[rows] = np.sort(np.hstack([top_k[rows], block_top_k]), axis=1)[:, :k]
            sq_radii[rows] = np.minimum(sq_radii[rows], top_k[rows, -1])
            row_idx, member_idx = np.divmod(
                np.flatnonzero(sq_dists <= (sq_radii[rows] + margin)[:, None]),
                len(members),
            )
            return (
                rows[row_idx],
                members[member_idx],
                sq_dists[row_idx, member_idx] - margin[row_idx],
            )

        query_cells, candidates = np.zeros(len(queries), int), []
        for cell, rows in self.cells.homes(queries):
            query_cells[rows] = cell
            candidates += [
                find_candidates(chunk, self.members[cell])
                for chunk in _chunk_queries(rows)
            ]
        for cell, rows in self.cells.within(queries, sq_radii):
            candidates += [
                find_candidates(chunk, self.members[cell])
                for chunk in _chunk_queries(rows[query_cells[rows] != cell])
            ]
        query_idx, point_idx, lower_bounds = (
            np.concatenate(arrays) for arrays in zip(*candidates)
        )
        in_range = lower_bounds <= sq_radii[query_idx]
        query_idx = query_idx[in_range]
        point_idx = point_idx[in_range]
        dists = np.empty(len(query_idx))
        for pairs in _chunk_queries(np.arange(len(query_idx))):
            dists[pairs] = distances(
                queries[query_idx[pairs]], self.points[point_idx[pairs]]
            ).round(self.decimals)
        order = np.lexsort((point_idx, dists, query_idx))
        query_idx = query_idx[order]
        point_idx = point_idx[order]
        dists = dists[order]
        keep = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ) & (dists <= reach[query_idx])
        return query_idx[keep], point_idx[keep], dists[keep]

    def linked_groups(self, radius: float) -> np.ndarray:
        """Label each point with the lowest index in its connected component, linking points within `radius`."""
        labels = np.arange(len(self.points))
        sq_radii = np.full(len(labels), (radius + self.tie) ** 2)
        for assignments in (
            self.members.items(),
            self.cells.within(self.points, sq_radii),
        ):
            for cell, candidates in assignments:
                members = self.members[cell]
                for rows in _chunk_queries(candidates):
                    # Dense regions quickly merge into one component, so skip distances for points already in it.
                    if np.ptp(labels[members]) == 0:
                        rows = rows[labels[rows] != labels[members[0]]]
                    sq_dists, margin = _estimate_squared_distances(
                        self.points[rows], self.points[members], self.tie
                    )
                    unmerged = labels[rows, None] != labels[members]
                    row_idx, member_idx = np.nonzero(
                        unmerged & (sq_dists <= (radius**2 + margin)[:, None])
                    )
                    a, b = rows[row_idx], members[member_idx]
                    in_range = (
                        distances(self.points[a], self.points[b]).round(self.decimals)
                        <= radius
                    )
                    labels = union_groups(labels, a[in_range], b[in_range])
        return labels


def union_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each index pair in `a` and `b` (union-find). A group's label is its lowest index."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
