"""Links 64-bit fingerprints within a small Hamming distance, using a range join on their segment popcounts.

Each fingerprint is embedded as the vector of its segment popcounts. A differing bit changes one popcount by at most
one, so the Manhattan distance between two embeddings is a lower bound on the fingerprints' Hamming distance.

A single grid over all axes would have too many neighbouring cells to probe. However, points at distance d differ on at
most d axes. The axes are therefore split into groups, with one grid of unit cells for each way to omit d groups, so the
two points share a cell in at least one grid. Candidate pairs in a cell are pruned by the lower bound, then verified
exactly.

Segments are two bits wide because wider ones are not selective enough: at four bits, one in 50,000 random pairs is
within distance 4 and the join is nearly quadratic; at two bits, the rate is one in 300 million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
)

from loadbay.operators.scaling import (
    Lookup,
    materialize_lookup,
    repartition_by_row_count,
)
from loadbay.sources.stages import StagedData
from loadbay.workers import ship_package

_N_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555
# Probability that two random segments have the same popcount.
_EQUAL_POPCOUNT_PROBABILITY = 3 / 8
_EDGE_SCHEMA = "one long, other long"
_TILE_KEY = ("grid", "cell", "low_block", "high_block")
_MAX_BUFFERED_EDGES = 1 << 20
_GRID_ROWS_PER_TASK = 1 << 23


def embed(fingerprint: Column) -> Column:
    """Replace each segment with its popcount in unary, so Hamming distance gives the popcounts' Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def build_similarity_edges(
    fingerprints: StagedData, max_distance: int, block_points: int = 512
) -> DataFrame:
    """Build edges between distinct `fingerprint` values that preserve the similarity graph's connected components.

    Each task emits a spanning forest instead of every pair within `max_distance`. A cell with more than `block_points`
    points is subdivided. Cells that are still skewed are split into blocks, and each pair of blocks forms a tile that
    can be processed independently. Neither step loses any pairs.
    """
    if not 0 <= max_distance < _N_SEGMENTS:
        raise ValueError(f"the distance must be from 0 to {_N_SEGMENTS - 1}")
    ship_package(fingerprints.rows.sparkSession)
    masks = _build_grid_masks(fingerprints.n_rows, max_distance, block_points // 4)
    repartitioned = repartition_by_row_count(
        fingerprints, "fingerprint", _GRID_ROWS_PER_TASK // len(masks)
    )
    points = repartitioned.select(
        "fingerprint", embed(col("fingerprint")).alias("point")
    )
    grid_points = points.select("*", posexplode(lit(masks)).alias("grid", "mask"))
    cells = grid_points.withColumn("cell", col("point").bitwiseAND(col("mask")))

    tiles = (
        _assign_tiles(cells, block_points)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )
    forests = tiles.mapInArrow(
        partial(_build_tile_edges, max_distance=max_distance), _EDGE_SCHEMA
    )
    # The same pair appears in several grids. Merging forests across tasks reduces the input to downstream passes.
    return forests.hint("rebalance").mapInArrow(_merge_forests, _EDGE_SCHEMA)


def _build_grid_masks(
    n_points: int, max_distance: int, target_cell_size: int
) -> list[int]:
    """Return a bit mask that selects the axes of each grid.

    A grid keeps two groups of axes, or up to half of the groups if the expected cell size would otherwise exceed
    `target_cell_size`. At distance 4 this gives 15 grids, 35 above a few million points, and at most 70.
    """
    max_kept = min(max(2, max_distance), _N_SEGMENTS - max_distance)
    for n_kept in range(min(2, max_kept), max_kept + 1):
        n_groups = max_distance + n_kept
        if (
            n_points * _EQUAL_POPCOUNT_PROBABILITY ** (_N_SEGMENTS * n_kept / n_groups)
            <= target_cell_size
        ):
            break
    group_masks = [
        sum(3 << 2 * axis for axis in range(first_axis, _N_SEGMENTS, n_groups))
        for first_axis in range(n_groups)
    ]
    return (
        np.array([sum(masks) for masks in combinations(group_masks, n_kept)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _assign_tiles(cells: DataFrame, block_points: int) -> DataFrame:
    skewed_cells = _find_skewed_cells(cells, block_points)
    if skewed_cells.n_rows:
        cells = _split_skewed_cells(cells, skewed_cells)
        skewed_cells = _find_skewed_cells(cells.filter("grid < 0"), block_points)
    with_block_counts = cells.join(skewed_cells.for_join, ["grid", "cell"], "left")
    n_blocks = coalesce("n_blocks", lit(1))
    block_pairs = with_block_counts.withColumn(
        "block", pmod(F.hash("fingerprint"), n_blocks)
    ).withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return block_pairs.withColumns(tile_columns).select(
        *_TILE_KEY, "block", "point", "fingerprint"
    )


def _find_skewed_cells(cells: DataFrame, block_points: int) -> Lookup:
    counts = cells.groupBy("grid", "cell").agg(
        ceil(count("*") / block_points).cast("int").alias("n_blocks")
    )
    return materialize_lookup(counts.filter("n_blocks > 1"))


def _split_skewed_cells(cells: DataFrame, skewed_cells: Lookup) -> DataFrame:
    """Split skewed cells by the raw fingerprint bits on their axes. The subcells get a negative grid id.

    Similar fingerprints differ in so few segments that their raw bits also match on the axes of at least one grid.
    Subcells therefore need no cross-comparison, and no point is replicated.
    """
    is_unskewed = isnull("n_blocks")
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    subcell_key = {"grid": -1 - col("grid"), "cell": masked_bits}
    cell_key = {
        name: when(is_unskewed, col(name)).otherwise(value)
        for name, value in subcell_key.items()
    }
    return (
        cells.join(skewed_cells.for_join, ["grid", "cell"], "left")
        .withColumns(cell_key)
        .drop("n_blocks")
    )


def _build_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    return _build_spanning_forests(
        edges
        for rows in _rebatch_by_tile(batches)
        for edges in _find_near_pairs(rows, max_distance)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert Arrow batches to matrices, rebatched so that no tile spans two matrices."""
    carryover = []
    for batch in batches:
        rows = np.vstack([*carryover, np.column_stack(batch.columns)])
        last_tile_start = np.argmax(
            (rows[:, : len(_TILE_KEY)] == rows[-1, : len(_TILE_KEY)]).all(axis=1)
        )
        carryover = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from carryover


def _find_near_pairs(rows: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within `max_distance` in each tile.

    Each row is compared with the later rows of its block or, in a two-block tile, with the rows of the second block.
    """
    *_, low_block, high_block, _, points, fingerprints = np.ascontiguousarray(rows.T)
    points = points.view(np.uint64)
    bits = fingerprints.view(np.uint64)
    left = np.arange(len(rows))
    right = np.where(
        low_block == high_block, left + 1, _run_ends(rows[:, : len(_TILE_KEY) + 1])
    )
    tile_end = _run_ends(rows[:, : len(_TILE_KEY)])
    while (is_active := right < tile_end).any():
        left = left[is_active]
        right = right[is_active]
        tile_end = tile_end[is_active]
        candidates = np.flatnonzero(
            np.bitwise_count(points[left] ^ points[right]) <= max_distance
        )
        matches = candidates[
            np.bitwise_count(bits[left[candidates]] ^ bits[right[candidates]])
            <= max_distance
        ]
        if len(matches):
            yield np.stack([fingerprints[left[matches]], fingerprints[right[matches]]])
        right += 1


def _run_ends(keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal keys."""
    ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _build_spanning_forests(np.stack(batch.columns) for batch in batches)


def _build_spanning_forests(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Reduce edges to spanning forests with the same connected components, using a bounded buffer."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= _MAX_BUFFERED_EDGES:
            buffer = [_build_star_edges(np.hstack(buffer))]
            if buffer[0].shape[1] >= _MAX_BUFFERED_EDGES // 2:
                yield pa.record_batch(list(buffer.pop()), ["one", "other"])
            n_buffered = sum(star_edges.shape[1] for star_edges in buffer)
    if buffer:
        yield pa.record_batch(
            list(_build_star_edges(np.hstack(buffer))), ["one", "other"]
        )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]]).compress(nodes != nodes[roots], axis=1)
