"""Exact k-nearest-neighbour search in low dimensions, for groups of any size.

1. Deduplicate items with equal coordinates into one point, keeping only their lowest IDs.
2. Recursively split each group along its axis of greatest spread into cells of bounded size.
3. Search each point's own cell to bound its search radius (the ``reach`` column).
4. Search only those other cells whose bounding box intersects that radius.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from squadlake.functions.numbers import clamp
from squadlake.operators.lookup import join_lookup
from squadlake.operators.ranking import top_rows_per_group
from squadlake.workspace import SizedFrame, materialize_with_size, pin

_PARTS_PER_SPLIT = 10
_POINTS_PER_TASK = 200_000
_QUERIES_PER_BLOCK = 64
# Round distances so that mathematically equal ones tie and are ordered by ID.
_DISTANCE_DECIMALS = 10
_DISTANCE_TOLERANCE = 10.0**-_DISTANCE_DECIMALS
_MATCH_SCHEMA = StructType().add("distance", "double").add("neighbour_id", "long")
_MATCHES_FIELD = StructField("found", ArrayType(_MATCH_SCHEMA))


def nearest_neighbours(
    items: DataFrame,
    id_col: str,
    group_col: str,
    axes: Sequence[str],
    k: int,
    cell_size: int = 2048,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours in its group, by Euclidean distance and then ID.

    Returns ``id_col``, neighbour_rank, neighbour_id and distance. ``items`` is read twice.
    """
    # Search for k + 1 candidates, because an item also matches itself.
    n_candidates, point_keys = k + 1, ["root", *axes]
    items = items.select(id_col, F.to_json(F.array(group_col)).alias("root"), *axes)
    points = materialize_with_size(
        top_rows_per_group(items, point_keys, [id_col], n_candidates)
        .groupBy(*point_keys)
        .agg(F.min(id_col).alias("point"), F.collect_list(id_col).alias("ids"))
    )
    matches = _matches(points, axes, n_candidates, max(cell_size, n_candidates)).select(
        *point_keys, "found"
    )
    neighbours = F.filter("found", lambda match: match["neighbour_id"] != F.col(id_col))
    ranked = join_lookup(items, matches, point_keys).select(
        id_col, F.posexplode(F.slice(neighbours, 1, k))
    )
    return ranked.select(
        id_col,
        (F.col("pos") + 1).alias("neighbour_rank"),
        "col.neighbour_id",
        "col.distance",
    )


def _matches(
    points: SizedFrame, axes: Sequence[str], wanted: int, cell_size: int
) -> DataFrame:
    """Return each point with its ``wanted`` nearest items in ``found``, sorted by distance."""
    n_tasks = points.n_tasks(_POINTS_PER_TASK)
    search = partial(_search_cell, axes=list(axes), wanted=wanted)

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(n_tasks, "cell").groupBy("cell")

    leaf_points, cells, depth = _build_cell_tree(
        points.rows.repartition(n_tasks, "point"), axes, cell_size
    )
    local_matches = pin(
        group_by_cell(leaf_points).applyInArrow(
            lambda cell: search(cell.drop_columns("ids"), cell),
            StructType([*leaf_points.drop("ids").schema, _MATCHES_FIELD]),
        )
    )
    candidate_cells = _find_candidate_cells(local_matches, cells, depth, axes)
    cogrouped = group_by_cell(candidate_cells).cogroup(
        group_by_cell(leaf_points.select("cell", "ids", *axes))
    )
    cross_cell_matches = cogrouped.applyInArrow(
        lambda queries, cell: search(queries, cell),
        StructType([*candidate_cells.schema, _MATCHES_FIELD]),
    )
    top_cross_cell_matches = (
        top_rows_per_group(
            cross_cell_matches.select("point", F.inline("found")),
            ["point"],
            _MATCH_SCHEMA.names,
            wanted,
        )
        .groupBy("point")
        .agg(F.collect_list(F.struct(*_MATCH_SCHEMA.names)).alias("found_away"))
    )
    merged = F.sort_array(F.coalesce(F.concat("found", "found_away"), "found"))
    return local_matches.join(top_cross_cell_matches, "point", "left").withColumn(
        "found", F.slice(merged, 1, wanted)
    )


def _build_cell_tree(
    points: DataFrame, axes: Sequence[str], cell_size: int
) -> tuple[DataFrame, SizedFrame, int]:
    """Return the points assigned to leaf cells, the cells of all levels, and the tree depth.

    A point's initial search radius (``reach``) is the diagonal of its parent cell, which is
    guaranteed to contain enough neighbours.
    """
    points = points.withColumns({"cell": F.col("root"), "reach": F.lit(float("inf"))})
    levels = []
    while True:
        # A cell ID is the root ID followed by one child index digit per split.
        level_points = points.where(F.length("cell") == F.length("root") + len(levels))
        cells = materialize_with_size(
            _compute_cell_stats(level_points, axes, cell_size)
        )
        levels.append(cells.rows)
        if cells.rows.where(F.isnotnull("cut")).isEmpty():
            return (
                points,
                materialize_with_size(reduce(DataFrame.union, levels)),
                len(levels),
            )
        child_cols = {
            "cell": F.concat_ws(
                "", "cell", _child_cell_index(F.get(F.array(*axes), "cut.axis"))
            ),
            "reach": F.coalesce("diagonal", "reach"),
        }
        points = pin(
            join_lookup(points, cells, ["cell"])
            .withColumns(child_cols)
            .select(*points.columns)
        )


def _compute_cell_stats(
    points: DataFrame, axes: Sequence[str], cell_size: int
) -> DataFrame:
    """Compute each cell's bounding box and, for oversized cells, the diagonal and split parameters.

    Child cells are centred around the mean of the axis with the greatest spread and are a third of
    a standard deviation wide. Clamping keeps the axis minimum and maximum in different children
    despite rounding errors.
    """
    extents = [F.max(axis) - F.min(axis) for axis in axes]
    candidate_splits = (
        F.struct(
            (clamp(F.stddev_pop(axis), extent / 1e6, extent / 2) / 3).alias("width"),
            clamp(F.avg(axis), F.min(axis), F.max(axis)).alias("centre"),
            F.lit(index).alias("axis"),
        )
        for index, (axis, extent) in enumerate(zip(axes, extents))
    )
    needs_split = F.count("*") > cell_size
    return points.groupBy("cell").agg(
        F.array(*map(F.min, axes)).alias("low"),
        F.array(*map(F.max, axes)).alias("high"),
        F.when(needs_split, _euclidean_norm(extents)).alias("diagonal"),
        F.when(needs_split, F.array_max(F.array(*candidate_splits))).alias("cut"),
    )


def _find_candidate_cells(
    local_matches: DataFrame, cells: SizedFrame, depth: int, axes: Sequence[str]
) -> DataFrame:
    """Traverse the tree from each point's root to find the other cells within its search radius."""
    frontier = local_matches.selectExpr(
        "root AS cell", "cell AS home", "point", "reach", *axes
    )
    axis_distances = [
        F.greatest(
            F.get("low", i) - F.col(axis), F.col(axis) - F.get("high", i), F.lit(0.0)
        )
        for i, axis in enumerate(axes)
    ]
    radius = F.col("reach") + _DISTANCE_TOLERANCE
    coordinate = F.get(F.array(*axes), "cut.axis")
    child_indices = F.sequence(
        _child_cell_index(coordinate - radius),
        _child_cell_index(coordinate + radius),
        F.lit(1),
    )
    for _ in range(depth):
        within_radius = join_lookup(frontier, cells, ["cell"], "inner").where(
            _euclidean_norm(axis_distances) <= radius
        )
        frontier = (
            within_radius.withColumn("part", F.explode_outer(child_indices))
            .withColumn("cell", F.concat_ws("", "cell", "part"))
            .select(*frontier.columns)
        )
        if not cells.fits_broadcast:
            frontier = pin(frontier)
    return frontier.where(F.col("cell") != F.col("home")).drop("home")


def _child_cell_index(coordinate: Column) -> Column:
    """Return the index of the child cell containing ``coordinate``, or null for a leaf cell."""
    index = (coordinate - F.col("cut.centre")) / F.col(
        "cut.width"
    ) + _PARTS_PER_SPLIT / 2
    return F.when(F.isnotnull("cut"), clamp(index, 0, _PARTS_PER_SPLIT - 1).cast("int"))


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))


def _search_cell(
    queries: pa.Table, cell: pa.Table, axes: list[str], wanted: int
) -> pa.Table:
    """Add each query's nearest items in ``cell`` within its search radius, and tighten the radius."""
    ids = pc.list_flatten(cell["ids"]).to_numpy().astype(np.int64)
    ids_per_point = pc.list_value_length(cell["ids"]).to_numpy()
    item_coords = [np.repeat(cell[axis].to_numpy(), ids_per_point) for axis in axes]
    query_coords = [queries[axis].to_numpy() for axis in axes]
    radii = queries["reach"].to_numpy().copy()

    block_matches = []
    for start in range(0, max(queries.num_rows, 1), _QUERIES_PER_BLOCK):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        sq_distances = sum(
            (query[block, None] - item) ** 2
            for query, item in zip(query_coords, item_coords)
        )
        if len(ids) >= wanted:
            kth_sq_distance = np.partition(sq_distances, wanted - 1)[:, wanted - 1]
            radii[block] = np.minimum(radii[block], np.sqrt(kth_sq_distance))
        query_idx, item_idx = np.nonzero(
            sq_distances <= (radii[block, None] + _DISTANCE_TOLERANCE) ** 2
        )
        block_matches.append(
            (
                start + query_idx,
                np.sqrt(sq_distances[query_idx, item_idx]).round(_DISTANCE_DECIMALS),
                ids[item_idx],
            )
        )

    query_idx, *fields = map(np.concatenate, zip(*block_matches))
    offsets = np.searchsorted(query_idx, np.arange(queries.num_rows + 1)).astype(
        np.int32
    )
    matches = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _MATCH_SCHEMA.names)
    )
    result = queries.set_column(
        queries.schema.get_field_index("reach"), "reach", pa.array(radii)
    )
    return result.append_column(_MATCHES_FIELD.name, matches)
