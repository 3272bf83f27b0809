"""Nearest-neighbour joins by Euclidean distance.

The space is partitioned into cells with roughly equal numbers of stored points, and the cells are hashed into regions
that fit in a task. A query is shuffled once to each region in which it has cells to search, and gets the top ``k``
hits from that region.

Inputs have an ``id`` (bigint) and a ``point`` (array of doubles). Results have ``id``, ``neighbour_id``,
``squared_distance`` and ``rank``; ties are broken by the lowest ``neighbour_id``.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.functions.draws import DEFAULT_SEED, uniform
from modelyard.functions.geometry import (
    Boxes,
    Centroids,
    find_nearest,
    find_nearest_in_cells,
)
from modelyard.functions.matrices import as_matrix
from modelyard.operators.joins import lookup_join
from modelyard.operators.ordering import (
    row_number,
    with_window_measures,
    get_top_k_per_key,
)
from modelyard.operators.reshape import union_all
from modelyard.session import materialise, get_rows_per_task
from modelyard.sources.literals import create_empty_df

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the sample that defines the cells, and each block of broadcast queries, to 32 MB of numbers.
MAX_BROADCAST_NUMBERS = 4_000_000
MAX_BROADCAST_QUERIES = 2_000

# Minimum cell count, even for small tables, provided a sample of a quarter of the points can define that many.
MIN_CELLS = 16
MIN_SAMPLE_PER_CELL = 16
MIN_SAMPLE_PER_CENTROID = 4
ROWS_PER_SAMPLE = 4
MAX_PROBES = 500

# Target number of stored points per cell and per region, as fractions of ``get_rows_per_task``.
CELL_FRACTION = 0.02
REGION_FRACTION = 0.7
# Cells expected to exceed their target size by this factor are split into subcells.
CELL_SKEW_FACTOR = 4
# Batch sizes within a task, for cell assignment and for search respectively.
PAIRED_POINTS = 500
SEARCHING_POINTS = 5_000

_CELL_ASSIGNMENTS_SCHEMA = "id bigint, point array<double>, cell bigint"
_CELL_LISTS_SCHEMA = "id bigint, point array<double>, tour array<bigint>"
_HITS_SCHEMA = "id bigint, neighbour_id bigint, squared_distance double"


def to_points(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Convert rows to the ``id`` and ``point`` input schema, using ``columns`` as coordinates."""
    return df.select(
        F.col(key).cast("bigint").alias("id"),
        F.array(*columns).cast("array<double>").alias("point"),
    )


def nearest(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest stored points for each query. Efficient for low-dimensional data.

    Each query first searches its own cell. That gives an upper bound on the neighbour distance, so it then searches
    only the cells whose boundary lies within that radius. If one size-limited sample cannot define enough cells,
    executors split each cell into subcells using a per-cell sample.
    """
    stored, count, dimensions = _cap_duplicate_points(stored, k)
    if not count:
        return _top_k_hits(create_empty_df(stored.sparkSession, _HITS_SCHEMA), k)
    sample_per_cell = max(k, MIN_SAMPLE_PER_CELL)
    depth = (
        _choose_cell_count(stored, count, dimensions, sample_per_cell).bit_length() - 1
    )
    boxes = Boxes(
        _to_point_matrix(
            _sample_points(stored, count, sample_per_cell << depth, "cells").toArrow()
        ),
        depth,
    )

    stored_cells = _assign_to_cells(stored, boxes.home)
    query_cells = _assign_to_cells(queries, boxes.home)
    subcells = _split_cells(stored_cells, count >> depth, dimensions, sample_per_cell)
    stored_cells = _assign_to_subcells(stored_cells, subcells)
    initial_cells = _assign_to_subcells(query_cells, subcells)
    initial_hits = materialise(_top_k_hits(_search(initial_cells, stored_cells, k), k))

    squared_radii = initial_hits.filter(F.col("rank") == k).select(
        "id", F.col("squared_distance").alias("reach")
    )
    other_cells = _assign_to_cells(
        query_cells.join(squared_radii, "id", "left"),
        boxes.others_in_reach,
        "cell",
        "reach",
    )
    if subcells is not None:
        candidates = _assign_to_subcells(
            other_cells.union(query_cells)
            .join(squared_radii, "id", "left")
            .fillna({"reach": math.inf}),
            subcells,
        )
        other_cells = materialise(
            candidates.join(initial_cells, ["id", "cell"], "left_anti")
        )
    return materialise(
        _top_k_hits(
            initial_hits.drop("rank").unionByName(
                _search(other_cells, stored_cells, k)
            ),
            k,
        )
    )


def knn_self_join(points: DataFrame, k: int, asked: DataFrame) -> DataFrame:
    """Return the exact ``k`` nearest neighbours in ``points`` for each point in ``asked``, excluding self-matches."""
    return _top_k_hits_excluding_self(nearest(asked, points, k + 1), k)


def nearest_to_few(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Like ``nearest``, for high-dimensional data: broadcast blocks of queries to avoid shuffling the stored points."""
    queries = materialise(queries.select("id", "point"))
    count, dimensions = queries.agg(F.count("*"), F.max(F.size("point"))).first()
    block_size = min(
        MAX_BROADCAST_QUERIES, math.ceil(MAX_BROADCAST_NUMBERS / (dimensions or 1))
    )

    def search(block: DataFrame) -> DataFrame:
        broadcast_queries = stored.sparkSession.sparkContext.broadcast(
            block.select("id", "point").toArrow()
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _hits(broadcast_queries.value, batch, k).to_batches()

        return _top_k_hits(
            stored.select("id", "point").mapInArrow(search_batches, _HITS_SCHEMA), k
        )

    if count <= block_size:
        return search(queries)
    numbered = materialise(
        with_window_measures(queries, [], ["id"], place=row_number())
    )
    block_filters = [
        F.col("place").between(start + 1, start + block_size)
        for start in range(0, count, block_size)
    ]
    return union_all(
        *[
            materialise(search(numbered.filter(block_filter)))
            for block_filter in block_filters
        ]
    )


def approximate_knn_self_join(
    points: DataFrame, k: int, recall: float = 0.9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each point's approximate ``k`` nearest neighbours at the target ``recall``, excluding self-matches.

    Intended for high-dimensional data. Each point searches its nearest cells. The number of cells needed depends on
    the data, so it is calibrated: exact neighbours are computed for a few hundred points, and the smallest number that
    reaches the target recall on them is used. Points left with fewer than ``k`` neighbours fall back to exact search.
    """
    points = materialise(points)
    stored, count, dimensions = _cap_duplicate_points(points, k + 1)
    max_sample_size = min(count // ROWS_PER_SAMPLE, MAX_BROADCAST_NUMBERS // dimensions)
    # Using sqrt(count) cells balances the cost of choosing a centroid against the cost of searching a cell.
    num_cells = min(math.isqrt(count), max_sample_size // MIN_SAMPLE_PER_CENTROID)
    if num_cells <= 1:
        return knn_self_join(points, k, points)

    sample_size = min(max_sample_size, 256 * num_cells)
    centroids = Centroids(
        _to_point_matrix(
            _sample_points(stored, count, sample_size, "cells", seed).toArrow()
        ),
        num_cells,
    )
    stored_cells = _assign_to_cells(stored, centroids.nearest)
    probes = materialise(
        _sample_points(
            stored,
            count,
            min(count // ROWS_PER_SAMPLE, MAX_PROBES),
            "calibration",
            seed,
        )
    )
    query_cells = _assign_to_cells(
        points,
        partial(
            centroids.nearest,
            count=_estimate_cells_for_recall(
                probes, stored_cells, centroids, k, recall
            ),
        ),
    )
    hits = materialise(
        _top_k_hits_excluding_self(_search(query_cells, stored_cells, k + 1), k)
    )

    incomplete = materialise(
        points.join(hits.filter(F.col("rank") == k), "id", "left_anti")
    )
    if incomplete.isEmpty():
        return hits
    return hits.join(incomplete, "id", "left_anti").unionByName(
        _top_k_hits_excluding_self(nearest_to_few(incomplete, stored, k + 1), k)
    )


def _estimate_cells_for_recall(
    probes: DataFrame, placed: DataFrame, centroids: Centroids, k: int, recall: float
) -> int:
    ground_truth = _top_k_hits_excluding_self(
        nearest_to_few(probes, placed, k + 1), k
    ).join(probes, "id")
    neighbour_cells = placed.select(F.col("id").alias("neighbour_id"), "cell")
    # Safe to broadcast and collect: at most k rows per probe.
    matches = (
        neighbour_cells.join(F.broadcast(ground_truth), "neighbour_id")
        .select("point", "cell")
        .toArrow()
    )
    return int(
        np.quantile(
            centroids.places(_to_point_matrix(matches), matches["cell"].to_numpy()),
            recall,
            method="higher",
        )
    )


def _cap_duplicate_points(stored: DataFrame, k: int) -> tuple[DataFrame, int, int]:
    """Keep the ``k`` lowest ids among identical points, since no others can appear in a result.

    Return the remaining points, their count and their number of dimensions.
    """
    # Lead with the hash so that the sort can avoid comparing whole arrays.
    capped = materialise(
        get_top_k_per_key(stored, [F.xxhash64("point"), "point"], ["id"], k).select(
            "id", "point"
        )
    )
    count, dimensions = capped.agg(F.count("*"), F.max(F.size("point"))).first()
    return capped, count, dimensions or 1


def _choose_cell_count(
    stored: DataFrame, count: int, dimensions: int, sample_per_cell: int
) -> int:
    target_cells = max(
        int(count / (CELL_FRACTION * get_rows_per_task(stored.sparkSession))), MIN_CELLS
    )
    max_sample_size = min(count // ROWS_PER_SAMPLE, MAX_BROADCAST_NUMBERS // dimensions)
    return max(min(target_cells, max_sample_size // sample_per_cell), 1)


def _split_cells(
    placed: DataFrame, points_per_cell: int, dimensions: int, sample_per_cell: int
) -> DataFrame | None:
    """Compute subcell ``boxes`` for each ``cell`` on the executors, or return ``None`` if no split is needed."""
    max_depth = (
        _choose_cell_count(
            placed, points_per_cell, dimensions, sample_per_cell
        ).bit_length()
        - 1
    )
    if (
        not max_depth
        or points_per_cell
        <= CELL_SKEW_FACTOR * CELL_FRACTION * get_rows_per_task(placed.sparkSession)
    ):
        return None

    def split_cell(sample: pa.Table) -> pa.Table:
        depth = min(max_depth, max(len(sample) // sample_per_cell, 1).bit_length() - 1)
        boxes = Boxes(
            _to_point_matrix(sample.sort_by("id"))[: len(sample) >> depth << depth],
            depth,
        ).borders()
        return pa.table(
            {"cell": sample["cell"][:1], "boxes": [cloudpickle.dumps(boxes)]}
        )

    with_counts = lookup_join(placed, placed.groupBy("cell").count(), ["cell"])
    sample = with_counts.filter(
        uniform(DEFAULT_SEED, "finer cells", "id") * F.col("count")
        < sample_per_cell << max_depth
    )
    return materialise(
        sample.groupBy("cell").applyInArrow(split_cell, "cell bigint, boxes binary")
    )


def _assign_to_subcells(visits: DataFrame, subcells: DataFrame | None) -> DataFrame:
    """Assign each row to the subcells within its squared radius ``reach``, or to its own subcell if there is none."""
    if subcells is None:
        return visits

    def assign_group(rows: pa.Table, splits: pa.Table) -> pa.Table:
        row_indices, subcell_ids = np.arange(len(rows)), 0
        if len(rows) and len(splits):
            boxes = cloudpickle.loads(splits["boxes"][0].as_py())
            row_indices, subcell_ids = boxes.in_reach(
                _to_point_matrix(rows), rows["reach"].to_numpy()
            )
        cells = rows["cell"].to_numpy()[row_indices] << 32 | subcell_ids
        return (
            rows.select(["id", "point"])
            .take(row_indices)
            .append_column("cell", pa.array(cells))
        )

    rows_per_task = get_rows_per_task(visits.sparkSession)
    # Safe to broadcast: one row per top-level cell.
    salt_counts = F.broadcast(
        materialise(
            visits.groupBy("cell").agg(
                F.ceil(F.count("*") / rows_per_task).alias("shares")
            )
        )
    )
    visits = (
        visits if "reach" in visits.columns else visits.withColumn("reach", F.lit(0.0))
    )
    salted = (
        visits.drop("tour")
        .join(salt_counts, "cell")
        .withColumn("share", F.expr("pmod(xxhash64(id), shares)"))
    )
    replicated = subcells.join(salt_counts, "cell").withColumn(
        "share", F.expr("explode(sequence(0L, shares - 1))")
    )
    cogrouped = salted.groupBy("cell", "share").cogroup(
        replicated.groupBy("cell", "share")
    )
    return materialise(
        cogrouped.applyInArrow(assign_group, _CELL_ASSIGNMENTS_SCHEMA)
    ).withColumn("tour", F.array("cell"))


def _sample_points(
    points: DataFrame,
    count: int,
    sample_size: int,
    purpose: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``sample_size`` of the ``count`` points in random order. Filtering first keeps the sort small."""
    random_value = uniform(seed, purpose, "id")
    return (
        points.filter(random_value < (2 * sample_size + 100) / count)
        .orderBy(random_value, "id")
        .limit(sample_size)
    )


def _assign_to_cells(
    points: DataFrame,
    assign_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
    *extra_columns: str,
) -> DataFrame:
    """Return one row per point and ``cell`` assigned by ``assign_fn``, which takes the points and ``extra_columns``.

    ``tour`` lists all of a point's cells. Each point is materialised once with that list, regardless of its length.
    """
    broadcast_fn = points.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(assign_fn)
    )

    def build_cell_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = cloudpickle.loads(broadcast_fn.value)
        for batch in _slices(batches, PAIRED_POINTS):
            row_indices, cells = assign(
                _to_point_matrix(batch),
                *[batch[name].to_numpy(zero_copy_only=False) for name in extra_columns],
            )
            offsets = np.bincount(row_indices + 1, minlength=len(batch) + 1).cumsum(
                dtype=np.int32
            )
            cell_lists = pa.ListArray.from_arrays(
                offsets, pa.array(cells[row_indices.argsort(kind="stable")], pa.int64())
            )
            yield batch.select(["id", "point"]).append_column("tour", cell_lists)

    with_cell_lists = materialise(
        points.select("id", "point", *extra_columns).mapInArrow(
            build_cell_lists, _CELL_LISTS_SCHEMA
        )
    )
    return with_cell_lists.withColumn("cell", F.explode("tour"))


def _search(visits: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """Compare the queries (``visits``) with the stored points (``placed``) assigned to the same cell.

    An oversized region is split into a grid of blocks, with each query replicated across one row and each stored point
    across one column. A task holds one block's stored points in memory and streams the queries.
    """
    spark = visits.sparkSession
    rows_per_task = get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    num_regions = math.ceil(placed.count() / (REGION_FRACTION * rows_per_task))
    region_expr = f"pmod(xxhash64(cell), {num_regions})"
    # Every exploded row carries the full cell list, so only the first is needed.
    queries = (
        visits.filter("cell = tour[0]")
        .selectExpr(
            "id",
            "point",
            "tour",
            f"explode(array_distinct(transform(tour, cell -> {region_expr}))) as region",
        )
        .selectExpr(
            "id",
            "point",
            f"filter(tour, cell -> {region_expr} = region) as tour",
            "region",
            "false as is_stored",
        )
    )
    combined = queries.union(
        placed.selectExpr("id", "point", "array(cell)", region_expr, "true")
    )
    # When there are few regions, split them further so that every core gets a block.
    height = f"greatest(ceil(count_if(not is_stored) / {rows_per_task}), least(count_if(not is_stored), {cores // num_regions}))"
    grid_shape = alias_columns(
        height=height, width=f"ceil(count_if(is_stored) / {rows_per_task})"
    )
    # Safe to broadcast: one row per region.
    grids = F.broadcast(
        combined.groupBy("region").agg(*grid_shape).filter("height > 0 and width > 0")
    )
    replicated = (
        combined.join(grids, "region")
        .withColumn("own", F.expr("pmod(xxhash64(id), if(is_stored, width, height))"))
        .withColumn(
            "other", F.expr("explode(sequence(0L, if(is_stored, height, width) - 1))")
        )
        .withColumn(
            "place", F.expr("if(is_stored, other * width + own, own * width + other)")
        )
        .selectExpr(
            "id",
            "point",
            "tour",
            "is_stored",
            f"place * {num_regions} + region as block",
        )
    )
    # Fix the partition count, because the work per shuffled byte is far higher than Spark assumes.
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    partitioned = replicated.repartitionById(
        num_partitions, F.expr(f"int(block % {num_partitions})")
    )
    sorted_df = partitioned.sortWithinPartitions(
        "block", F.desc("is_stored"), F.expr("if(is_stored, tour[0], 0)")
    )
    return sorted_df.mapInArrow(partial(_search_blocks, k), _HITS_SCHEMA)


def _search_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's hits. Rows must be sorted by block, with stored points (ordered by cell) before queries."""
    current_block, stored = None, []
    for batch in _slices(batches, SEARCHING_POINTS):
        for block, rows in _group_by_sorted_key(batch, batch["block"]):
            if block != current_block:
                current_block, stored = block, []
            stored_rows = rows[: rows["is_stored"].true_count]
            queries = rows[rows["is_stored"].true_count :]
            for cell, cell_rows in _group_by_sorted_key(
                stored_rows, stored_rows["tour"].flatten()
            ):
                stored.append(
                    (cell, _to_point_matrix(cell_rows), cell_rows["id"].to_numpy())
                )
            if len(queries):
                query_indices = np.arange(len(queries)).repeat(
                    pc.list_value_length(queries["tour"]).to_numpy()
                )
                cells = queries["tour"].flatten().to_numpy()
                hits = find_nearest_in_cells(
                    _to_point_matrix(queries), query_indices, cells, stored, k
                )
                yield from _to_hits_table(queries, *hits).to_batches()


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _group_by_sorted_key(
    rows: pa.RecordBatch, keys: pa.Array
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each distinct key with its rows. ``keys`` must be sorted."""
    for key, start, count in zip(
        *np.unique(keys.to_numpy(), return_index=True, return_counts=True)
    ):
        yield key, rows.slice(start, count)


def _hits(
    queries: pa.Table | pa.RecordBatch, stored: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    rows = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    distances = np.empty(0)
    if queries.num_rows and stored.num_rows:
        rows, ids, distances = find_nearest(
            _to_point_matrix(queries),
            _to_point_matrix(stored),
            stored["id"].to_numpy(),
            k,
        )
    return _to_hits_table(queries, rows, ids, distances)


def _to_hits_table(
    queries: pa.Table | pa.RecordBatch,
    rows: np.ndarray,
    ids: np.ndarray,
    distances: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "id": queries["id"].to_numpy()[rows],
            "neighbour_id": ids,
            "squared_distance": distances,
        }
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    return get_top_k_per_key(hits, ["id"], ["squared_distance", "neighbour_id"], k)


def _top_k_hits_excluding_self(hits: DataFrame, k: int) -> DataFrame:
    return _top_k_hits(hits.filter("id != neighbour_id"), k)


def _to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return as_matrix(rows["point"])
