"""NumPy routines for nearest-neighbour search within a task. Each batch is a matrix with one point per row."""

import copy
import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of distances a task holds in memory at once.
MAX_DISTANCES_PER_BLOCK = 500_000
# Well above the relative floating-point error of any distance computed here.
ROUNDING_TOLERANCE = 1e-12


class Boxes:
    """A k-d tree partitioner for low-dimensional data that recursively splits space at the sample median."""

    def __init__(self, sample: np.ndarray, depth: int):
        """Build the tree. The sample size must be a multiple of the number of leaf cells, ``2 ** depth``."""
        self.levels, self.samples = [], sample[None]
        for _ in range(depth):
            axes = np.subtract(*np.quantile(self.samples, [0.9, 0.1], axis=1)).argmax(
                axis=1
            )
            values = self.samples[np.arange(len(axes)), :, axes]
            self.levels.append((axes, np.median(values, axis=1)))
            sorted_samples = np.take_along_axis(
                self.samples, values.argsort(axis=1)[:, :, None], axis=1
            )
            self.samples = sorted_samples.reshape(2 * len(axes), -1, sample.shape[1])

    def home(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's row index and the cell that contains it."""
        return self.in_reach(points, np.zeros(len(points)))

    def others_in_reach(
        self, points: np.ndarray, home_cells: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row index with every cell, other than its own, that may contain a point within its search radius.

        Where ``sq_radius`` is unknown (NaN), the squared distance to the farthest sample in the row's cell is used.
        """
        sample_sq_radius = (
            np.square(self.samples[home_cells] - points[:, None])
            .sum(axis=2)
            .max(axis=1)
        )
        rows, cells = self.in_reach(points, np.fmin(sq_radius, sample_sq_radius))
        is_other = cells != home_cells[rows]
        return rows[is_other], cells[is_other]

    def borders(self) -> "Boxes":
        """Return a shallow copy without the samples, which only ``others_in_reach`` needs."""
        tree = copy.copy(self)
        tree.samples = None
        return tree

    def in_reach(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row index with every cell that may contain a point within squared distance ``sq_radius``."""
        radius = np.sqrt(sq_radius) * (1 + ROUNDING_TOLERANCE)
        rows = np.arange(len(points))
        cells = np.zeros(len(points), dtype=np.int64)
        for axes, split_values in self.levels:
            offset = points[rows, axes[cells]] - split_values[cells]
            lower = offset <= radius[rows]
            upper = offset > -radius[rows]
            rows = np.append(rows[lower], rows[upper])
            cells = np.append(2 * cells[lower], 2 * cells[upper] + 1)
        return rows, cells


class Centroids:
    """A k-means partitioner for high-dimensional data. Fits centroids on a sample and assigns points to the nearest."""

    def __init__(self, sample: np.ndarray, count: int, iterations: int = 5):
        self.centres = sample[:count].copy()
        for _ in range(iterations):
            _, cells = self.nearest(sample)
            sums = np.zeros_like(self.centres)
            cell_sizes = np.bincount(cells, minlength=len(self.centres))[:, None]
            np.add.at(sums, cells, sample)
            np.divide(sums, cell_sizes, out=self.centres, where=cell_sizes > 0)

    def nearest(
        self, points: np.ndarray, count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row index with its ``count`` nearest cells."""
        cells = [
            block.argpartition(count - 1, axis=1)[:, :count]
            for _, block in _iter_distance_blocks(points, self.centres)
        ]
        return np.arange(len(points)).repeat(count), np.concatenate(cells).ravel()

    def places(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the 1-based rank of each point's given cell by centroid distance: the probes needed to include it."""
        blocks = _iter_distance_blocks(points, self.centres)
        return np.concatenate(
            [
                (block <= np.take_along_axis(block, cells[rows, None], 1)).sum(axis=1)
                for rows, block in blocks
            ]
        )


def find_nearest(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    sq_radius: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return each query's ``k`` nearest neighbours as arrays of query row index, point id and squared distance.

    Ties are broken by lowest id. Points whose squared distance exceeds the query's ``sq_radius`` may be omitted.
    """
    k, results = min(k, len(points)), []
    for rows, distances in _iter_distance_blocks(queries, points):
        # The k-th smallest per-group minimum is a cheap upper bound that leaves few candidates.
        minima = np.minimum.reduceat(
            distances, np.arange(0, len(points), max(len(points) // (4 * k), 1)), axis=1
        )
        bound = np.partition(minima, k - 1, axis=1)[:, k - 1]
        bound = bound if sq_radius is None else np.minimum(bound, sq_radius[rows])
        bound += ROUNDING_TOLERANCE * (
            np.square(queries[rows]).sum(axis=1) + np.abs(bound)
        )
        query_idx, point_idx = np.divmod(
            np.flatnonzero(distances <= bound[:, None]), len(points)
        )
        # Recompute candidate distances without the matrix product's rounding error, so identical points tie exactly.
        exact_distances = np.square(queries[rows[query_idx]] - points[point_idx]).sum(
            axis=1
        )
        results.append(
            _top_k_per_row(rows[query_idx], ids[point_idx], exact_distances, k)
        )
    return tuple(map(np.concatenate, zip(*results)))


def find_nearest_in_cells(
    queries: np.ndarray,
    rows: np.ndarray,
    cells: np.ndarray,
    inverted_lists: Sequence[tuple],
    k: int,
) -> tuple[np.ndarray, ...]:
    """Run ``find_nearest`` over the ``cells`` paired with the query indices in ``rows``, and merge the results.

    ``inverted_lists`` holds ``(cell, points, ids)`` tuples. A query's current k-th smallest distance bounds its
    search in the next cell.
    """
    order = cells.argsort()
    rows, cells = rows[order], cells[order]
    best_distances = np.full((len(queries), k), np.inf)
    results = [(rows[:0], np.empty(0, np.int64), np.empty(0))]
    for cell, points, ids in inverted_lists:
        query_rows = rows[slice(*np.searchsorted(cells, [cell, cell + 1]))]
        if len(query_rows):
            query_idx, neighbour_ids, distances = find_nearest(
                queries[query_rows], points, ids, k, best_distances[query_rows, -1]
            )
            cell_distances = np.full((len(query_rows), k), np.inf)
            cell_distances[query_idx, _ranks_within_rows(query_idx)] = distances
            best_distances[query_rows] = np.sort(
                np.hstack([best_distances[query_rows], cell_distances]), axis=1
            )[:, :k]
            results.append((query_rows[query_idx], neighbour_ids, distances))
    rows, ids, distances = map(np.concatenate, zip(*results))
    within_bound = distances <= best_distances[rows, -1]
    return _top_k_per_row(
        rows[within_bound], ids[within_bound], distances[within_bound], k
    )


def _top_k_per_row(
    rows: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` nearest candidates per row, sorted by row, distance and id."""
    order = np.lexsort((ids, distances, rows))
    top_k_idx = order[_ranks_within_rows(rows[order]) < k]
    return rows[top_k_idx], ids[top_k_idx], distances[top_k_idx]


def _ranks_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each element's 0-based rank among equal row indices. ``rows`` must be sorted."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def _iter_distance_blocks(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of query row indices with their squared distances to all points, subject to rounding error."""
    left = np.column_stack(
        [-2 * queries, np.square(queries).sum(axis=1), np.ones(len(queries))]
    )
    right = np.column_stack(
        [points, np.ones(len(points)), np.square(points).sum(axis=1)]
    ).T
    block_size = max(MAX_DISTANCES_PER_BLOCK // len(points), 1)
    for start in range(0, len(queries), block_size):
        rows = np.arange(start, min(start + block_size, len(queries)))
        yield rows, left[rows] @ right
