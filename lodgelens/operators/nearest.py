"""Exact k-nearest-neighbour search within a radius, at a cost that doesn't grow with density.

Hotels with identical coordinates form one site and share a single search. Only the lowest k + 1
ids at each site are neighbour candidates. Each site narrows its search radius using a hierarchical
grid, choosing its smallest enclosing cell that still contains enough hotels. The radius stays
large only in sparse areas, so few sites scan the whole of a dense area.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
)

from lodgelens.functions import geo
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import top_per_group
from lodgelens.staging import stage

# Compare distances at millimetre precision so that floating-point error doesn't break ties.
_DECIMAL_PLACES = 3
_TIE_TOLERANCE = 10.0**-_DECIMAL_PLACES
# Each level halves the cell size. Only hotels in dense cells are refined in the next pass.
_LEVELS_PER_PASS = 4
_DENSE_CELL_THRESHOLD = 32
_COORDINATE_COLUMNS = ("latitude", "longitude")
_NEIGHBOUR_COORDINATE_COLUMNS = ("neighbour_latitude", "neighbour_longitude")


def find_nearest_neighbours(
    positions: DataFrame, k: int, max_distance_m: float
) -> DataFrame:
    """Find each hotel's ``k`` nearest neighbours within ``max_distance_m``, breaking ties by id.

    ``positions`` must have one valid position per ``hotel_id``.
    """
    # Keep one extra candidate per site, since each hotel is excluded from its own results.
    required_count = k + 1
    candidates = stage(
        top_per_group(
            positions, _COORDINATE_COLUMNS, ["hotel_id"], required_count
        ).withColumn("point", geo.point())
    ).frame
    max_radius = geo.arc_to_chord_m(max_distance_m) + _TIE_TOLERANCE
    order = [F.round("distance_m", _DECIMAL_PLACES), "neighbour_id"]

    pairs = _find_pairs_within_radius(candidates, required_count, max_radius).filter(
        col("distance_m") <= max_distance_m
    )
    site_neighbours = top_per_group(
        pairs, _COORDINATE_COLUMNS, order, required_count
    ).withColumnRenamed("position", "site_rank")
    neighbours = lookup_join(
        positions, site_neighbours, _COORDINATE_COLUMNS, "inner"
    ).filter("hotel_id != neighbour_id")
    ranked = top_per_group(neighbours, ["hotel_id"], ["site_rank"], k)
    return ranked.select("hotel_id", "position", "neighbour_id", "distance_m")


def _cell_size(max_radius: float) -> Column:
    return max_radius / F.pow(2, "level")


def _compute_search_radii(
    candidates: DataFrame, required_count: int, max_radius: float
) -> DataFrame:
    """Compute each site's grid ``level`` and a radius (``reach``) covering all its neighbours."""
    initial_radii = candidates.withColumns({"level": lit(0), "reach": lit(max_radius)})
    all_radii = reduce(
        DataFrame.unionByName,
        _refine_search_radii(candidates, required_count, max_radius),
        initial_radii,
    )
    return (
        all_radii.groupBy(*_COORDINATE_COLUMNS)
        .agg(F.max("level").alias("level"), F.min("reach").alias("reach"))
        .withColumn("point", geo.point())
    )


def _refine_search_radii(
    candidates: DataFrame, required_count: int, max_radius: float
) -> Iterator[DataFrame]:
    """Yield candidates with a search radius for each level where their cell has enough hotels."""
    max_level = math.ceil(math.log2(max_radius / _TIE_TOLERANCE))
    for start_level in range(1, max_level + 1, _LEVELS_PER_PASS):
        levels = list(
            range(start_level, min(start_level + _LEVELS_PER_PASS, max_level + 1))
        )
        is_dense = (col("level") == levels[-1]) & (
            col("hotels") > _DENSE_CELL_THRESHOLD
        )
        refined = stage(
            _filter_full_cells(candidates, levels, required_count, max_radius),
            crowded=count_if(is_dense),
        )
        yield refined.frame.drop("hotels")
        if not refined.figures["crowded"]:
            return
        candidates = refined.frame.filter(is_dense).select(candidates.columns)


def _filter_full_cells(
    candidates: DataFrame, levels: list[int], required_count: int, max_radius: float
) -> DataFrame:
    """Keep candidates in cells with at least ``required_count`` hotels and add their radius.

    Their search need not extend beyond the farthest corner of the cell's bounding box.
    """
    point = col("point")
    with_levels = candidates.withColumn("level", explode(lit(levels)))
    with_cells = with_levels.withColumn(
        "cell", geo.grid_cell(point, _cell_size(max_radius))
    )
    cell_stats = with_cells.groupBy("level", "cell").agg(
        count("*").alias("hotels"), *geo.bounding_box_aggs("point")
    )
    low, high = col("low"), col("high")
    max_corner_distance = geo.norm(
        *(
            greatest(point[axis] - low[axis], high[axis] - point[axis])
            for axis in geo.AXES
        )
    )
    full_cells = cell_stats.filter(col("hotels") >= required_count)
    return lookup_join(with_cells, full_cells, ["level", "cell"], "inner").select(
        *candidates.columns,
        "level",
        "hotels",
        (max_corner_distance + 2 * _TIE_TOLERANCE).alias("reach"),
    )


def _find_pairs_within_radius(
    candidates: DataFrame, required_count: int, max_radius: float
) -> DataFrame:
    """Pair each site with the candidates within its search radius and compute their distance."""
    radii = stage(
        _compute_search_radii(candidates, required_count, max_radius),
        levels=collect_set("level"),
    )
    point = col("point")
    cell_size = _cell_size(max_radius) * 2
    probes = radii.frame.withColumn(
        "cell", explode(geo.grid_cells_near(point, col("reach"), cell_size))
    )
    levels_in_use = lit(sorted(radii.figures["levels"]) or [0])
    grid_index = candidates.withColumn("level", explode(levels_in_use)).select(
        "level",
        geo.grid_cell(point, cell_size).alias("cell"),
        point.alias("neighbour_point"),
        col("hotel_id").alias("neighbour_id"),
        *(
            col(name).alias(alias)
            for name, alias in zip(_COORDINATE_COLUMNS, _NEIGHBOUR_COORDINATE_COLUMNS)
        ),
    )
    return (
        probes.join(grid_index, ["level", "cell"])
        .filter(geo.chord_distance_m(point, col("neighbour_point")) <= col("reach"))
        .select(
            *_COORDINATE_COLUMNS,
            "neighbour_id",
            geo.distance_m(_COORDINATE_COLUMNS, _NEIGHBOUR_COORDINATE_COLUMNS).alias(
                "distance_m"
            ),
        )
    )
