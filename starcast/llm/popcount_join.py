"""Hamming-distance similarity join of 64-bit fingerprints, using a range join on popcounts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one
count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance.
Short segments keep the bound tight: at distance 4, one random pair in 250 would pass the filter
with eight-bit segments, compared with one in 300 million with two-bit segments.

The coordinates are split across several grids, so that two nearby points are within a smaller
radius in at least one of them. In each grid, a point probes the cells within that radius of its
own. Candidate pairs that share a cell are filtered by the full lower bound, then verified by exact
Hamming distance. Larger tables use more coordinates per grid to reduce false-positive candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.shards import explode_shards, shard_count, assign_shard
from starcast.llm.tasks import map_batches, rebatch_by_group
from starcast.operators.skew import lookup_join
from starcast.session import get_block_size, choose_partition_count
from starcast.sources.scratch import materialize

N_SEGMENTS = 32

_LOW_BITS_MASK = 0x5555555555555555
# Probabilities that the popcounts of two random segments differ by 0, 1 and 2.
_GAP_PROBABILITIES = (6 / 16, 8 / 16, 2 / 16)
_COMPARISONS_PER_SHUFFLED_ROW = 100
_PROBES_PER_TASK = 1_000_000
_MAX_AXES = 24
_MAX_CELLS_IN_RANGE = 20_000


@dataclass(frozen=True)
class Grids:
    """A layout of ``count`` grids in which each segment is an axis of ``overlap`` grids.

    The per-grid distances sum to ``overlap`` times the total distance, so a matching pair is within
    ``radius`` in at least one grid. Every layout finds the same matches; only the cost differs.
    """

    count: int
    overlap: int = 1

    def __post_init__(self):
        if not 0 < self.overlap * N_SEGMENTS <= self.count * _MAX_AXES:
            raise ValueError(
                f"A grid takes 1 to {_MAX_AXES} of the {N_SEGMENTS} segments"
            )

    @classmethod
    def cheapest(cls, n_points: int, max_distance: int) -> "Grids":
        """Return the layout with the lowest estimated cost.

        More axes per grid mean more cells to probe, but fewer false positives in each cell.
        """

        def estimate_cost(grids: Grids) -> tuple[bool, float]:
            n_cells = grids.cells_in_range(max_distance)
            n_comparisons = n_points * grids.chance_to_meet(max_distance)
            return (
                n_cells > _MAX_CELLS_IN_RANGE,
                n_cells * _COMPARISONS_PER_SHUFFLED_ROW + n_comparisons,
            )

        candidates = (
            cls(count, overlap)
            for count in range(2, min(2 * max_distance, N_SEGMENTS - 2) + 3)
            for overlap in range(1, count * _MAX_AXES // N_SEGMENTS + 1)
        )
        return min(
            (c for c in candidates if c.radius(max_distance) or max_distance < 2),
            key=estimate_cost,
        )

    def axes(self) -> list[range]:
        """Return each grid's segment indices. Indices past the last segment wrap around."""
        bounds = [
            i * N_SEGMENTS // self.count for i in range(self.count + self.overlap)
        ]
        return [range(*endpoints) for endpoints in zip(bounds, bounds[self.overlap :])]

    def radius(self, max_distance: int) -> int:
        """Return the search radius within each grid."""
        return max_distance * self.overlap // self.count

    def cells_in_range(self, max_distance: int) -> float:
        """Return the number of cells within the radius of a point, summed over all grids."""
        return self._within_radius((1, 2, 2), max_distance)

    def chance_to_meet(self, max_distance: int) -> float:
        """Return the expected number of comparisons between two random fingerprints."""
        return self._within_radius(_GAP_PROBABILITIES, max_distance)

    def _within_radius(self, gap_weights: tuple, max_distance: int) -> float:
        polypow = np.polynomial.polynomial.polypow
        radius = self.radius(max_distance)
        return sum(
            polypow(gap_weights, len(axes))[: radius + 1].sum() for axes in self.axes()
        )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, grids: Grids | None = None
) -> DataFrame:
    """Return edges ``one, other`` spanning the components of all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task
    emits a spanning forest instead of all matching pairs, and skewed cells are split into tiles.
    ``grids`` defaults to the cheapest layout for the size of the table.
    """
    spark = fingerprints.sparkSession
    n_points = fingerprints.count()
    grids = grids or Grids.cheapest(n_points, max_distance)
    offsets = _neighbor_offsets(max(map(len, grids.axes())), grids.radius(max_distance))
    n_partitions = choose_partition_count(
        spark, n_points * grids.count * len(offsets), _PROBES_PER_TASK
    )
    points = fingerprints.select("fingerprint").repartition(n_partitions)
    tiles = _tiles(_build_cell_probes(points, grids, offsets)).repartition(
        n_partitions, "cell", "tile"
    )
    ordered = tiles.sortWithinPartitions("cell", "tile", F.desc("at_home"))
    return map_batches(
        ordered, partial(_find_edges_in_tiles, max_distance), "one long, other long"
    )


def segment_popcounts(fingerprint: Column) -> Column:
    """Return the embedding as a long, with each segment's popcount stored in its two bits."""
    low, high = (
        F.shiftrightunsigned(fingerprint, n).bitwiseAND(_LOW_BITS_MASK) for n in (0, 1)
    )
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _neighbor_offsets(n_axes: int, radius: int) -> list[int]:
    """Return the offsets from a packed cell id to the cells within ``radius``.

    Negative offsets are omitted, so each pair of cells is probed only from the lower one.
    """
    deltas = [0, *(sign * 4**axis for axis in range(n_axes) for sign in (1, -1))]
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _build_cell_probes(
    points: DataFrame, grids: Grids, offsets: list[int]
) -> DataFrame:
    """Emit ``cell, at_home, fingerprint`` for each point's own and neighbouring cells per grid."""
    popcounts = segment_popcounts(F.col("fingerprint"))

    def compute_home_cell(axes: range) -> Column:
        wrapped = F.shiftleft(popcounts, 2 * (N_SEGMENTS - axes.start))
        rotated = F.shiftrightunsigned(popcounts, 2 * axes.start).bitwiseOR(wrapped)
        return rotated.bitwiseAND(4 ** len(axes) - 1)

    home_cells = [
        F.struct(
            F.lit(grid_index * 4**_MAX_AXES).cast("long").alias("grid"),
            F.lit(4 ** len(axes)).cast("long").alias("n_cells"),
            compute_home_cell(axes).alias("home"),
        )
        for grid_index, axes in enumerate(grids.axes())
    ]
    probes = points.select("fingerprint", F.inline(F.array(*home_cells)))
    probes = probes.withColumn("step", F.explode(F.lit(np.array(offsets, np.int64))))
    cell = F.col("home") + F.col("step")
    # An out-of-bounds offset produces a popcount of 3, which is impossible for a two-bit segment.
    in_bounds = cell.bitwiseAND(F.shiftright(cell, 1)).bitwiseAND(_LOW_BITS_MASK) == 0
    return probes.filter(in_bounds & (cell < F.col("n_cells"))).select(
        (F.col("grid") + cell).alias("cell"),
        (F.col("step") == 0).alias("at_home"),
        "fingerprint",
    )


def _tiles(probes: DataFrame) -> DataFrame:
    """Add ``tile``. A normal cell has one tile; a skewed cell has one per pair of shards."""
    shard_counts = probes.groupBy("cell").agg(
        shard_count(F.count("*"), get_block_size(probes.sparkSession)).alias("n_shards")
    )
    skewed_cells = materialize(shard_counts.filter("n_shards > 1"), "crowded_cells")
    n_shards = F.coalesce("n_shards", F.lit(1))
    replicated = lookup_join(probes, skewed_cells, ["cell"], "left").withColumn(
        "partner", explode_shards(n_shards)
    )
    shards = (assign_shard(n_shards, "fingerprint"), "partner")
    tile = F.least(*shards).cast("long") * n_shards + F.greatest(*shards)
    return replicated.select("cell", tile.alias("tile"), "at_home", "fingerprint")


def _find_edges_in_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Compare each ``at_home`` row with the later rows in its tile and yield a spanning forest."""
    for rows, bounds in rebatch_by_group(batches, "cell", "tile"):
        distinct, node_ids = np.unique(
            rows["fingerprint"].to_numpy(), return_inverse=True
        )
        bits = distinct[node_ids].view(np.uint64)
        # With popcounts encoded in unary, Manhattan distance reduces to Hamming distance.
        low = bits & _LOW_BITS_MASK
        high = bits >> 1 & _LOW_BITS_MASK
        unary = (low | high) | (low & high) << 1
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        roots = np.arange(len(distinct))
        anchors = np.flatnonzero(rows["at_home"])
        offset = 1
        while len(anchors := anchors[anchors + offset < tile_end[anchors]]):
            candidates = anchors[
                np.bitwise_count(unary[anchors] ^ unary[anchors + offset])
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            _union_components(roots, node_ids[matches], node_ids[matches + offset])
            offset += 1
        is_non_root = distinct[roots] != distinct
        yield [distinct[is_non_root], distinct[roots[is_non_root]]]


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each ``src, dst`` pair in place, with full path compression."""
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
