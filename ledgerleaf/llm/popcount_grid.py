"""Link 64-bit fingerprints within a small Hamming distance using a grid range join on popcounts.

Each fingerprint is embedded as a *point* whose coordinates are the popcounts of its segments.
Flipping one bit moves the point by one step, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

A grid line splits one coordinate at a threshold. Points at most ``d`` steps apart have at most
``d`` lines between them. If the lines are distributed across ``d + 1`` staggered grids, such points
therefore share a cell in at least one grid, and neighbouring cells need not be searched. The same
holds within a cell for the lines its grid does not use, so oversized cells are subdivided
recursively. Cells that are still too large for one task are split into tiles, which are compared
pairwise.

A point is stored in 64 bits, with each popcount unary-encoded in its segment's bits. Each bit then
indicates which side of a grid line the point is on, a grid is a bitmask of its lines, and the
Manhattan distance is the number of differing bits.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from ledgerleaf.llm.batches import lengths_to_offsets, map_chunks
from ledgerleaf.operators.skew import salted_join
from ledgerleaf.workspace import materialize, materialize_with_metrics

SEGMENT_BITS = 2
TILE_ROWS = 512

# Subdividing a cell costs an extra pass and replicates its rows, so a few tiles are cheaper.
_MAX_TILES_BEFORE_SPLIT = 8
_MAX_GRIDS = 1024
_CELL_CHUNK_BYTES = 2**19
_EDGE_BATCH_SIZE = 1_000_000


def embed_fingerprint(fingerprint_col: str, segment_bits: int = SEGMENT_BITS) -> Column:
    """Embed a fingerprint column as a point of unary-encoded segment popcounts."""
    if segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError("A segment has 2, 4, 8, 16 or 32 bits.")

    def encode_segment(shift: int) -> str:
        count = f"bit_count(shiftrightunsigned({fingerprint_col}, {shift}) & {2**segment_bits - 1}L)"
        return f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"

    return expr(" | ".join(map(encode_segment, range(0, 64, segment_bits))))


def refine_grid(grid: int, fanout: int, segment_bits: int) -> list[int]:
    """Distribute the unused lines of ``grid`` across ``fanout`` copies of it, evenly per level."""

    def sort_key(line: int) -> tuple[int, int]:
        segment, level = divmod(line, segment_bits)
        return level, (segment + level) % (64 // segment_bits)

    unused = sorted((line for line in range(64) if not grid >> line & 1), key=sort_key)
    return [
        grid | sum(1 << line for line in unused[offset::fanout])
        for offset in range(fanout)
    ]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` between the distinct, non-null values of ``fingerprint``.

    The edges form the same connected components as all pairs within Hamming distance
    ``max_distance``. Tasks reduce their pairs to a spanning forest, so the edge count of a dense
    cluster is linear in its size.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must lie between 0 and 63 bits.")
    fanout = max_distance + 1
    points = fingerprints.select(
        "fingerprint",
        embed_fingerprint("fingerprint", segment_bits).alias("point"),
        lit(0).alias("grid"),
    )
    grids, edge_dfs = [0], []
    while True:
        grids = [
            subgrid
            for grid in grids
            for subgrid in refine_grid(grid, fanout, segment_bits)
        ]
        assigned, max_tiles = _assign_cells(points, grids, fanout, tile_rows)
        if (
            max_tiles <= _MAX_TILES_BEFORE_SPLIT
            or fanout == 1
            or len(grids) * fanout > _MAX_GRIDS
        ):
            return reduce(
                DataFrame.unionByName,
                edge_dfs,
                _find_edges_in_cells(assigned, max_distance),
            )
        is_oversized = col("tiles") > _MAX_TILES_BEFORE_SPLIT
        edge_dfs.append(
            _find_edges_in_cells(assigned.filter(~is_oversized), max_distance)
        )
        points = materialize(assigned.filter(is_oversized).select(*points.columns))


def _assign_cells(
    points: DataFrame, grids: list[int], fanout: int, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return points exploded by subgrid, with ``cell`` and ``tiles``, and the max tile count."""
    masks = ", ".join(f"{mask}L" for mask in np.array(grids, np.uint64).view(np.int64))
    subgrid_ids = expr(f"sequence(grid * {fanout}, grid * {fanout} + {fanout - 1})")
    assigned = points.withColumn("grid", explode(subgrid_ids)).withColumn(
        "cell", expr(f"point & array({masks})[grid]")
    )
    sizes = assigned.groupBy("grid", "cell").agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    large_cells, metrics = materialize_with_metrics(
        sizes.filter("tiles > 1"), total=F.sum("tiles"), most=F.max("tiles")
    )
    large_cell_rows = (metrics["total"] or 0) * tile_rows
    max_tiles = metrics["most"] or 0
    joined = salted_join(
        assigned,
        large_cells,
        ["grid", "cell"],
        large_cell_rows,
        "left",
        max_tiles * tile_rows,
    )
    return joined.fillna({"tiles": 1}), max(max_tiles, 1)


def _find_edges_in_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Find edges in each cell, grouping by tile pair to cap groups at about two tiles of rows."""
    own_tile = pmod(xxhash64("fingerprint"), col("tiles"))
    other_tile = col("other")
    groups = (
        points.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .filter((other_tile != own_tile) | (col("tiles") == 1))
        .groupBy(
            "grid", "cell", least(own_tile, other_tile), greatest(own_tile, other_tile)
        )
        .agg(collect_list(struct("fingerprint", "point")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )
    build_forest = partial(_build_spanning_forest, max_distance=max_distance)
    # A retried task may build a different forest, so materialize before a shuffle can mix the two.
    return materialize(
        map_chunks(groups, build_forest, "a bigint, b bigint", _CELL_CHUNK_BYTES)
    )


def _build_spanning_forest(
    chunk: pa.RecordBatch, max_distance: int
) -> Iterator[list[np.ndarray]]:
    """Yield forest edges by comparing members at lags 1, 2, 3, ..., vectorized across groups."""
    sizes = pc.list_value_length(chunk["members"]).to_numpy()
    order = np.argsort(sizes)
    members = chunk["members"].take(order).flatten()
    sizes = sizes[order]
    fingerprints, points = (
        field.to_numpy().view(np.uint64) for field in members.flatten()
    )
    nodes, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    pending = []
    pending_count = 0

    lags = np.arange(1, sizes[-1])
    for lag, start in zip(
        lags, lengths_to_offsets(sizes)[np.searchsorted(sizes, lags, "right")]
    ):
        manhattan = np.bitwise_count(points[start:-lag] ^ points[start + lag :])
        candidates = start + np.flatnonzero(manhattan <= max_distance)
        if len(candidates):
            hamming = np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + lag]
            )
            matches = candidates[hamming <= max_distance]
            pending.append([node_ids[matches], node_ids[matches + lag]])
            pending_count += len(matches)
        if pending and (pending_count > _EDGE_BATCH_SIZE or lag == lags[-1]):
            roots = _union_components(roots, *np.hstack(pending))
            pending = []
            pending_count = 0
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    yield [nodes[children], nodes[roots[children]]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise; return the smallest node in each node's component."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
