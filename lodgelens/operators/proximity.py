"""Single-linkage spatial clustering that avoids enumerating all nearby pairs.

Points are bucketed into 3D grid cells small enough that all points in a cell are connected. Each
pair of neighbouring cells is then checked for an edge between them. One sample point per cell, or
their bounding boxes, is usually enough to decide. Otherwise, points are compared pairwise if
either cell is sparse, and two dense cells are subdivided and checked again. The cost of a dense
area is therefore linear in its number of points rather than quadratic.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from lodgelens.functions import geo
from lodgelens.operators.components import connected_components
from lodgelens.operators.joins import lookup_join
from lodgelens.staging import stage

SPARSE_CELL_THRESHOLD = 32

# An edge is no longer than a cell's diagonal, so it ends at most two cells away on each axis.
_SEARCH_RADIUS_CELLS = 2
# Below this size in metres, the points in a cell differ by no more than floating-point error.
_MIN_CELL_SIZE = 1e-8


def cluster_by_proximity(
    locations: DataFrame,
    max_distance_m: float,
    blocking_key: Column | None = None,
    sparse_cube: int = SPARSE_CELL_THRESHOLD,
) -> DataFrame:
    """Assign each ``hotel_id`` the smallest id in its connected component as ``group_id``.

    Two rows are connected if they share a ``blocking_key`` and are at most ``max_distance_m``
    metres apart. An id may have several rows; all must have valid positions.
    """
    radius = geo.arc_to_chord_m(max_distance_m)
    cell_size = radius / math.sqrt(3)
    blocking_key = lit("") if blocking_key is None else blocking_key
    points = stage(
        locations.select(
            "hotel_id", blocking_key.alias("kind"), geo.point().alias("point")
        )
    ).frame
    cells = _aggregate_cells(points, cell_size)

    hotel_cells = points.select("hotel_id", _cell_key(cell_size).alias("cube"))
    memberships = lookup_join(
        hotel_cells, cells.select("cube", "leader"), "cube", "inner"
    )
    hotel_nodes = memberships.groupBy("hotel_id").agg(F.min("leader").alias("node"))
    same_hotel_edges = lookup_join(
        memberships, hotel_nodes, "hotel_id", "inner"
    ).select("leader", "node")

    edges = _find_edges(
        _find_neighbouring_cells(cells), points, cell_size, radius, sparse_cube
    )
    components = connected_components(
        reduce(DataFrame.union, edges, same_hotel_edges).toDF("a", "b")
    )
    labelled = lookup_join(hotel_nodes, components, "node")
    return labelled.select("hotel_id", coalesce("component", "node").alias("group_id"))


def _cell_key(cell_size: float) -> Column:
    return struct("kind", geo.grid_cell(col("point"), cell_size).alias("at"))


def _aggregate_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Compute each non-empty cell's point count, smallest id, that id's point and bounding box."""
    representative = F.min(struct("hotel_id", "point"))
    return points.groupBy(
        _cell_key(cell_size).alias("cube"), _cell_key(cell_size * 2).alias("parent")
    ).agg(
        count("*").alias("size"),
        representative["hotel_id"].alias("leader"),
        representative["point"].alias("sample"),
        *geo.bounding_box_aggs("point"),
    )


def _find_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return pairs (a, b) of nearby cells, with their representative ids as ``leaders``."""
    cell_coords = col("cube.at")
    block_size = 2 * _SEARCH_RADIUS_CELLS
    nearby_blocks = explode(
        geo.grid_cells_near(cell_coords, _SEARCH_RADIUS_CELLS, block_size)
    )
    probes, grid_index = (
        cells.select(
            "cube.kind", block.alias("block"), struct(*cells.columns).alias(alias)
        )
        for alias, block in (
            ("a", nearby_blocks),
            ("b", geo.grid_cell(cell_coords, block_size)),
        )
    )
    edge = struct(col("a.leader").alias("a"), col("b.leader").alias("b"))
    pairs = probes.join(grid_index, ["kind", "block"]).filter(
        col("a.cube.at") < col("b.cube.at")
    )
    return pairs.select(edge.alias("leaders"), "a", "b")


def _find_edges(
    pairs: DataFrame,
    points: DataFrame,
    cell_size: float,
    radius: float,
    sparse_cube: int,
) -> Iterator[DataFrame]:
    """Yield edges between the representative ids of connected cell pairs."""
    category = col("verdict")
    is_dense = category == "crowded"
    while True:
        classified = stage(
            _classify_cell_pairs(pairs, cell_size, radius, sparse_cube),
            crowded=count_if(is_dense),
        )
        connected = classified.frame.filter(category == "linked").select("leaders")
        yield connected.select("leaders.*")

        sparse_pairs = classified.frame.filter(category == "sparse")
        point_pairs = _expand_cell_pairs(
            sparse_pairs, points.select(_cell_key(cell_size), "point")
        )
        yield point_pairs.filter(
            geo.chord_distance_m(col("a"), col("b")) <= radius
        ).select("leaders.*")

        if not classified.figures["crowded"]:
            return
        cell_size /= 2
        subcells = _aggregate_cells(points, cell_size)
        unresolved = classified.frame.filter(is_dense).join(
            connected, "leaders", "left_anti"
        )
        pairs = _expand_cell_pairs(
            unresolved, subcells.select("parent", struct(*subcells.columns))
        )


def _classify_cell_pairs(
    pairs: DataFrame, cell_size: float, radius: float, sparse_cube: int
) -> DataFrame:
    """Drop pairs beyond ``radius`` and classify the rest as 'linked', 'sparse' or 'crowded'."""
    a, b = col("a"), col("b")
    bbox_gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in geo.AXES
    )
    samples_within_radius = geo.chord_distance_m(a["sample"], b["sample"]) <= radius
    category = (
        when(samples_within_radius | (cell_size < _MIN_CELL_SIZE), "linked")
        .when(least(a["size"], b["size"]) <= sparse_cube, "sparse")
        .otherwise("crowded")
    )
    sort_keys = [struct(cell["size"], cell["cube"].alias("cube")) for cell in (a, b)]
    return pairs.filter(geo.norm(*bbox_gaps) <= radius).select(
        "leaders",
        least(*sort_keys)["cube"].alias("smaller"),
        greatest(*sort_keys)["cube"].alias("larger"),
        category.alias("verdict"),
    )


def _expand_cell_pairs(pairs: DataFrame, cell_items: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of its items. ``cell_items`` has (cell, item) rows."""
    with_a = pairs.join(cell_items.toDF("smaller", "a"), "smaller")
    return with_a.join(cell_items.toDF("larger", "b"), "larger").select(
        "leaders", "a", "b"
    )
