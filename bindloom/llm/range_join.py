"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a cosine similarity threshold is equivalent to a radius. Each vector is assigned
to the Voronoi cell of its nearest pivot, its home cell. The segment between two neighbours in
different cells crosses the boundary between their pivots, so by the triangle inequality one of them
is within half the radius of that boundary. Each vector is therefore replicated only to cells whose
boundary is that close, and each cell is joined independently.

The triangle inequality also guarantees some matches. All vectors within half the threshold angle of
a pivot (its core) match each other, so they are counted without pairwise comparison. A large
cluster of near-duplicates gets a pivot at its centroid, and its core is processed in linear time.

Pivots prune well when vectors are clustered or have low intrinsic dimensionality. On uniformly
distributed high-dimensional vectors, any exact join approaches quadratic cost; tiling still bounds
the work per task.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from bindloom.llm.columns import with_struct_fields
from bindloom.llm.components import connected_components, union_labels
from bindloom.llm.tiles import TILE_KEY, deal_to_tiles, get_tile_row_indices
from bindloom.models.arrays import to_matrix
from bindloom.operators.joins import Lookup, salted_join
from bindloom.operators.tasks import make_batch_udf
from bindloom.sources.scratch import materialize

_MIN_PIVOTS = 8
_ROWS_PER_PRODUCT = 256
# Well above the rounding error of a dot product, so rounding never causes a match to be pruned.
_COSINE_TOLERANCE = 1e-9
# Equivalent tolerance for angles, whose error near 0 scales as the square root of the cosine error.
_ANGLE_TOLERANCE = math.sqrt(2 * _COSINE_TOLERANCE)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale as float64 to avoid overflow or underflow when squaring.

    Scaling by a power of two introduces no rounding error.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class Pivots(NamedTuple):
    """Unit pivot vectors of the same dimension, and the angular radius of each pivot's core."""

    centres: np.ndarray
    core_angles: np.ndarray

    @classmethod
    def of(cls, samples: np.ndarray, min_cosine: float) -> "Pivots":
        """Build pivots from sampled unit vectors.

        Samples that match each other indicate a large cluster and are replaced by their centroid.
        Each core stays at least the threshold angle away from its cell boundary, so it cannot match
        vectors replicated from other cells.
        """
        max_angle, centres, is_uncovered = (
            _cosines_to_angles(min_cosine),
            [],
            np.ones(len(samples), bool),
        )
        n_matches = np.array(
            [np.count_nonzero(samples @ sample >= min_cosine) for sample in samples]
        )
        for i in np.argsort(-n_matches, kind="stable"):
            if is_uncovered[i] and n_matches[i] > 1 and min_cosine > 0:
                cluster = samples[samples @ samples[i] >= min_cosine]
                centres.extend(_unit(cluster.sum(axis=0, keepdims=True)))
                is_uncovered &= (
                    _cosines_to_angles(samples @ centres[-1])
                    > 3 * max_angle + _ANGLE_TOLERANCE
                )
        centres = np.array([*centres, *samples[is_uncovered]])
        max_cosines = [
            np.delete(centres @ centre, i).max(initial=-1)
            for i, centre in enumerate(centres)
        ]
        return cls(
            centres,
            np.minimum(max_angle / 2, _cosines_to_angles(max_cosines) / 2 - max_angle)
            - _ANGLE_TOLERANCE,
        )


@dataclass(frozen=True)
class RangeJoin:
    """Matches vectors with similarity >= ``min_cosine``. Other fields only affect partitioning."""

    min_cosine: float = 0.95
    max_pivots: int = 4096
    block_rows: int = 4096

    def place(self, vectors: pa.ListArray, pivots: dict[int, Pivots]) -> pa.StructArray:
        """Return each vector's ``home`` cell, ``in_core`` flag and replica cells (``visits``)."""
        half_radius = math.sqrt(2 - 2 * self.min_cosine + _COSINE_TOLERANCE) / 2
        home_cells = np.zeros(len(vectors), np.int32)
        replica_cells = [[]] * len(vectors)
        dims = vectors.value_lengths().to_numpy()
        in_core = np.zeros(len(vectors), bool)
        for dim in pivots.keys() & set(dims):
            rows, (centres, core_angles) = np.flatnonzero(dims == dim), pivots[dim]
            cosines = _unit(to_matrix(vectors.take(rows))) @ centres.T
            home_cells[rows] = nearest = cosines.argmax(axis=1)
            in_core[rows] = (
                _cosines_to_angles(cosines.max(axis=1)) < core_angles[nearest]
            )
            # Distance to a boundary = cosine margin / distance between the two pivots.
            margins = cosines.max(axis=1, keepdims=True) - cosines
            pivot_distances = np.sqrt(
                2 - 2 * centres[nearest] @ centres.T + _COSINE_TOLERANCE
            )
            is_near = (
                margins <= half_radius * pivot_distances + _COSINE_TOLERANCE
            ) & ~in_core[rows, None]
            is_near[np.arange(len(rows)), nearest] = False
            for row, cell_mask in zip(rows, is_near):
                replica_cells[row] = np.flatnonzero(cell_mask).astype(np.int32)
        fields = [
            pa.array(home_cells),
            pa.array(in_core),
            pa.array(replica_cells, pa.list_(pa.int32())),
        ]
        return pa.StructArray.from_arrays(fields, ["home", "in_core", "visits"])

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return the match count and smallest connected id for each matched vector in the tile."""
        ids, copies, home_cells = (
            tile[name].to_numpy() for name in ("node", "copies", "home")
        )
        vectors = _rescale_vectors(to_matrix(tile["embedding"].combine_chunks()))
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        labels, n_links = ids.copy(), np.zeros_like(ids)

        def add_edges(row: int, neighbours: np.ndarray, cosines: np.ndarray) -> None:
            # Recompute borderline cosines directly so the result does not depend on the tile shape.
            for i in np.flatnonzero(cosines < self.min_cosine + _COSINE_TOLERANCE):
                other = neighbours[i]
                cosines[i] = (vectors[row] * vectors[other]).sum() / (
                    norms[row] * norms[other]
                )
            neighbours = neighbours[cosines >= self.min_cosine]
            # If two vectors are replicated to each other's cells, count the edge in the lower cell.
            replica_cells = tile["visits"][row].values.to_numpy()
            neighbours = neighbours[
                ~np.isin(
                    home_cells[neighbours],
                    replica_cells[replica_cells < home_cells[row]],
                )
            ]
            n_links[row] += copies[neighbours].sum()
            n_links[neighbours] += copies[row]
            union_labels(labels, np.append(neighbours, row))

        probes, candidates = get_tile_row_indices(tile)
        is_self_join = np.array_equal(probes, candidates)
        candidate_matrix = unit_vectors[candidates].T
        for start in range(0, len(probes), _ROWS_PER_PRODUCT):
            rows = probes[start : start + _ROWS_PER_PRODUCT]
            cosines = unit_vectors[rows] @ candidate_matrix
            is_near = cosines >= self.min_cosine - _COSINE_TOLERANCE
            if is_self_join:
                is_near &= rows[:, None] < candidates
            for i in np.flatnonzero(is_near.any(axis=1)):
                add_edges(rows[i], candidates[is_near[i]], cosines[i, is_near[i]])
        return pa.table({"node": ids, "label": labels, "n_links": n_links}).filter(
            n_links > 0
        )


def _sample_pivots(points: DataFrame, range_join: RangeJoin) -> dict[int, Pivots]:
    """Sample at most ``max_pivots`` vectors and return their pivots, keyed by dimension."""
    n_samples = min(
        max(math.isqrt(points.count()) // 8, _MIN_PIVOTS), range_join.max_pivots
    )
    by_dim = {}
    for (vector,) in (
        points.orderBy(xxhash64("node")).select("embedding").take(n_samples)
    ):
        by_dim.setdefault(len(vector), []).append(vector)
    return {
        dim: Pivots.of(_unit(np.array(samples)), range_join.min_cosine)
        for dim, samples in by_dim.items()
    }


def assign_to_pivots(points: DataFrame, range_join: RangeJoin) -> DataFrame:
    """Add the ``RangeJoin.place`` columns to distinct, valid vectors that have a ``node`` id."""
    pivots = _sample_pivots(points, range_join)
    assign_udf = make_batch_udf(
        points.sparkSession,
        lambda vectors: range_join.place(vectors, pivots),
        "home int, in_core boolean, visits array<int>",
        _ROWS_PER_PRODUCT,
    )
    return with_struct_fields(points, assign_udf("embedding"))


def _find_core_edges(assigned: DataFrame) -> DataFrame:
    cores = assigned.where("in_core").select(
        "node", "copies", "home", size("embedding").alias("n")
    )
    totals = cores.groupBy("n", "home").agg(
        F.min("node").alias("label"), F.sum("copies").alias("in_all")
    )
    n_links = (col("in_all") - col("copies")).alias("n_links")
    return Lookup(totals).attach(cores, ["n", "home"]).select("node", "label", n_links)


def _find_tile_edges(assigned: DataFrame, range_join: RangeJoin) -> DataFrame:
    is_home_cell = col("pivot") == col("home")
    replicated = assigned.withColumn(
        "pivot", explode(array_append("visits", col("home")))
    ).select(
        "node",
        "copies",
        "embedding",
        "home",
        (size("embedding").cast("bigint") * range_join.max_pivots + col("pivot")).alias(
            "cell"
        ),
        when(is_home_cell, col("visits")).alias("visits"),
        (is_home_cell & ~col("in_core")).alias("is_probe"),
        lit(1 / range_join.block_rows).alias("load"),
    )
    tiles = deal_to_tiles(replicated, "cell", "node").groupBy("cell", *TILE_KEY)
    schema = "node bigint, label bigint, n_links bigint"
    return tiles.applyInArrow(lambda tile: range_join.link_tile(tile), schema)


def cluster_near_duplicate_vectors(
    vectors: DataFrame, range_join: RangeJoin = RangeJoin()
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``n_links`` counts
    the other rows that meet the cosine threshold, computed in double precision. ``component_id`` is
    the smallest id in the connected component, and ``kept`` marks the row with that id.

    Vectors of different dimensions never match. A vector that is null, empty or zero, or has a null
    or non-finite element, matches nothing. A row with a null id also matches nothing; it is kept
    and has no component. Duplicate rows match each other like any other identical vectors.

    Other columns are ignored, and empty input returns an empty result.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda v: v != 0)
    )
    cleaned = vectors.select(
        col("vec_id").cast("bigint"), when(is_valid, embedding).alias("embedding")
    )
    points = materialize(
        cleaned.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    assigned = materialize(assign_to_pivots(points, range_join))
    edges = materialize(
        _find_tile_edges(assigned, range_join).union(_find_core_edges(assigned))
    )
    clusters = points.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    ).join(connected_components(edges.select("node", "label")), "node", "left")

    component_id = coalesce("component_id", "node", "vec_id")
    return salted_join(cleaned, clusters, ["embedding"]).select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
