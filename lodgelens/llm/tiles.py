"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Each ``group`` is split into blocks, and a tile is a single row holding one or two blocks. Tasks
reduce a tile to counts or a spanning forest, so a group's pairs are never materialised as rows.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lodgelens.llm import arrays
from lodgelens.operators.joins import lookup_join
from lodgelens.operators.ranking import SortOrder, with_running_weight


def assign_single_block_tiles(
    members: DataFrame, order_by: SortOrder, weight: Column, block_weight: int
) -> DataFrame:
    """Assign members to single-block tiles, adding ``block`` and the group's ``last_block``."""
    weighted = with_running_weight(members, ["group"], order_by, weight)
    block = floor(col("weight_before") / block_weight)
    return weighted.select(
        *members.columns,
        block.alias("block"),
        floor((col("group_weight") - 1) / block_weight).alias("last_block"),
        block.alias("first_partner"),
        block.alias("last_partner"),
    )


def assign_block_pair_tiles(
    members: DataFrame, order_by: SortOrder, weight: Column, block_weight: int
) -> DataFrame:
    """Assign tiles so each ``is_open`` member is paired with every other in exactly one tile.

    Open members sort first. Block pairs with no open member get no tile, and groups with no open
    member are dropped.
    """
    placed = assign_single_block_tiles(
        members, [desc("is_open"), *order_by], weight, block_weight
    )
    open_weights = (
        members.filter("is_open")
        .groupBy("group")
        .agg(F.sum(weight).alias("open_weight"))
    )
    last_open_block = floor((col("open_weight") - 1) / block_weight)
    last_partner = when(col("block") <= last_open_block, col("last_block")).otherwise(
        last_open_block
    )
    return lookup_join(placed, open_weights, "group", "inner").withColumns(
        {"first_partner": lit(0), "last_partner": last_partner}
    )


def as_tiles(placed: DataFrame, *fields: str) -> DataFrame:
    """Collect the ``fields`` of block-assigned members into one row per tile."""
    partner = explode(sequence("first_partner", "last_partner")).alias("partner")
    block_pair = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return (
        placed.select("group", "block", partner, *fields)
        .groupBy("group", *block_pair)
        .agg(collect_list(struct("block", *fields)).alias("members"))
        .select("low", "high", "members")
    )


def iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's slice of the flattened members and the masks of its low and high blocks."""
    blocks = batch["members"].flatten().field("block").to_numpy()
    bounds = pairwise(
        arrays.lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    )
    for (start, end), low, high in zip(
        bounds, batch["low"].to_pylist(), batch["high"].to_pylist()
    ):
        low_mask = blocks[start:end] == low
        high_mask = blocks[start:end] == high
        if end - start > 1 and (low == high or low_mask.any() and high_mask.any()):
            yield slice(start, end), low_mask, high_mask


def find_component_roots(
    ids: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the minimum id in each member's component. Visited members aren't tested again."""
    roots, unvisited = ids.copy(), np.argsort(ids)
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            member = frontier.pop()
            is_neighbour = is_linked(member, unvisited)
            roots[unvisited[is_neighbour]] = roots[member]
            frontier.extend(unvisited[is_neighbour])
            unvisited = unvisited[~is_neighbour]
    return roots
