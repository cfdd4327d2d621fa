"""Exact grid-based DBSCAN for 2D points that avoids pairwise comparisons in dense regions.

Duplicate points are aggregated into one weighted location (a ``spot``), and the plane is divided into grid cells small
enough that all locations in a cell are neighbours. Locations in a dense cell are therefore core without computing any
distances, and only the few in sparse cells need a neighbour search in the surrounding cells. Clusters are the connected
components of cells rather than of points.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from trimeter.arguments import require_positive
from trimeter.operators.clustering.points import validate_points
from trimeter.plans.components import connected_components
from trimeter.plans.ranking import with_global_row_number
from trimeter.plans.scratch import Materializer, materialize, working_tables
from trimeter.plans.sieve import prefilter_by_keys
from trimeter.plans.skew import skew_aware_join, join_summary

# Number of subdivisions per axis when bounding boxes cannot determine whether two cells are connected.
SPLIT_FACTOR = 4

# Bounding box of a group of locations. (low_x, its_y) is an actual location, used as a representative point.
BOUNDING_BOX_SQL = "struct(min(x) AS low_x, min_by(y, x) AS its_y, max(x) AS high_x, min(y) AS low_y, max(y) AS high_y)"


def run_dbscan(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Cluster 2D points with DBSCAN and return each point with its ``role`` and ``cluster_id``.

    A ``core`` point has at least ``min_points`` within ``radius``, including itself. Connected core points form the
    clusters, numbered from 0 in order of their lowest core ``point_id``. A non-core point within ``radius`` of a core
    point is a ``border`` point of the lowest-numbered such cluster. All other points are ``noise`` and have no cluster.
    """
    require_positive(min_points=min_points)
    if not 0 < radius < math.inf:
        raise ValueError(f"radius must be positive and finite, got {radius!r}")
    grid = _Grid(radius)
    xy_points = validate_points(points, 2).selectExpr(
        "point_id", "features", "features[0] AS x", "features[1] AS y"
    )
    with working_tables(points.sparkSession) as store:
        locations = xy_points.groupBy("x", "y").agg(
            count("*").alias("weight"), F.min("point_id").alias("spot")
        )
        locations = store(locations.withColumn("cell", _cell_corner(grid.side)))
        cells = locations.groupBy("cell").agg(F.sum("weight").alias("cell_weight"))
        sparse = join_summary(locations, cells, ["cell"], "cell_weight").filter(
            col("cell_weight") < min_points
        )
        neighbour_counts = (
            grid.neighbours(sparse, locations)
            .groupBy("visitor")
            .agg(F.sum("weight").alias("crowd"))
        )
        non_core_ids = neighbour_counts.filter(col("crowd") < min_points).select(
            col("visitor").alias("spot"), "crowd"
        )
        locations = store(locations.join(non_core_ids, "spot", "left"))
        cores, non_cores = locations.filter("crowd IS NULL"), locations.filter(
            "crowd IS NOT NULL"
        )

        cores = join_summary(
            cores, _cluster_core_cells(cores, grid, store), ["cell"], "n_spots"
        )
        borders = grid.neighbours(non_cores, cores).groupBy(
            col("visitor").alias("spot")
        )
        non_cores = non_cores.join(
            borders.agg(F.min("cluster_id").alias("cluster_id")), "spot", "left"
        )
        labelled = cores.selectExpr(
            "x", "y", "weight", "'core' AS role", "cluster_id"
        ).union(
            non_cores.selectExpr(
                "x",
                "y",
                "weight",
                "if(cluster_id IS NULL, 'noise', 'border')",
                "cluster_id",
            )
        )
        labelled = materialize(labelled, "density-spots")
    return join_summary(xy_points, labelled, ["x", "y"], "weight").select(
        "point_id", "features", "role", "cluster_id"
    )


class _Grid:
    """A grid whose cell diagonal is at most the radius. The side length is a power of two, so corners are exact."""

    def __init__(self, radius: float):
        self.radius = radius
        self.side = 2.0 ** math.floor(math.log2(radius / 1.4143))

    def cells_around(self) -> Column:
        """Explode to one row per cell that may contain a neighbour of a location in ``cell``, with corner ``near``."""
        offsets = range(
            -int(self.radius / self.side) - 1, int(self.radius / self.side) + 2
        )
        corners = [
            f"named_struct('x', cell.x + {i * self.side!r}D, 'y', cell.y + {j * self.side!r}D)"
            for i, j in product(offsets, offsets)
            if math.hypot(max(abs(i) - 1, 0), max(abs(j) - 1, 0)) * self.side
            <= self.radius
        ]
        # Far from the origin, adding a side length is lost to floating-point rounding, so deduplicate the corners.
        corners_sql = f"array({', '.join(corners)})"
        is_far = f"greatest(abs(cell.x), abs(cell.y)) > {2**50 * self.side!r}D"
        return expr(
            f"explode(if({is_far}, array_distinct({corners_sql}), {corners_sql})) AS near"
        )

    def neighbours(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join ``candidates`` to the ``queries`` within the radius, adding the query's id as ``visitor``.

        The number of queries per cell must be small.
        """
        probes = queries.select("spot", "x", "y", self.cells_around()).toDF(
            "visitor", "from_x", "from_y", "cell"
        )
        is_near = expr("hypot(x - from_x, y - from_y)") <= self.radius
        return skew_aware_join(candidates, probes, ["cell"], "inner").filter(is_near)

    def within_reach(self, pairs: DataFrame) -> DataFrame:
        """Keep the ``pairs`` whose bounding boxes ``one`` and ``other`` are within the radius.

        Adds ``touch``, which is true if their representative points prove that the pair is connected.
        """
        gap_template = (
            "greatest(one.low_{0} - other.high_{0}, other.low_{0} - one.high_{0}, 0D)"
        )
        is_candidate = (
            expr(f"hypot({gap_template.format('x')}, {gap_template.format('y')})")
            <= self.radius
        )
        is_connected = (
            expr("hypot(one.low_x - other.low_x, one.its_y - other.its_y)")
            <= self.radius
        )
        return (
            pairs.filter(is_candidate)
            .withColumn("touch", is_connected)
            .drop("one", "other")
        )


def _cell_corner(side: float) -> Column:
    """Return the lower-left corner of the grid cell with the given side length that contains ``(x, y)``."""
    floor_exprs = (
        f"{axis} - {axis} % {side!r}D - if({axis} % {side!r}D < 0, {side!r}D, 0D) AS {axis}"
        for axis in "xy"
    )
    return struct(*map(expr, floor_exprs))


def _cluster_core_cells(
    cores: DataFrame, grid: _Grid, store: Materializer
) -> DataFrame:
    """Return ``cluster_id`` and ``n_spots`` for each cell with core points. Its lowest core point id is its node id."""
    aggregates = (
        F.min("spot").alias("node"),
        count("*").alias("n_spots"),
        expr(BOUNDING_BOX_SQL).alias("bounds"),
    )
    cells = store(cores.groupBy("cell").agg(*aggregates))
    roots = _connect_cells(cores, cells, grid, store)
    cells = cells.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = with_global_row_number(cells.groupBy("root").count(), ["root"])
    ranked_cells = join_summary(cells, clusters, ["root"], "count")
    return store(
        ranked_cells.select(
            "cell", "n_spots", (col("rank") - 1).cast("int").alias("cluster_id")
        )
    )


def _connect_cells(
    cores: DataFrame, cells: DataFrame, grid: _Grid, store: Materializer
) -> DataFrame:
    """Compute the ``connected_components`` of cells that have core points within the radius of each other.

    Whole cells are compared first, at one row per pair, which connects nearly all of a dense region. An unresolved pair
    is refined, at up to ``SPLIT_FACTOR``^4 rows, only if its cells are not already connected transitively.
    """
    probes = cells.select("node", "cell", "bounds", grid.cells_around()).toDF(
        "node", "box", "one", "other_box"
    )
    other_cells = cells.selectExpr(
        "node AS other_node", "cell AS other_box", "bounds AS other"
    )
    pairs = (
        probes.filter("box < other_box")
        .join(other_cells, "other_box")
        .filter("node != other_node")
    )
    pairs = store(grid.within_reach(pairs))
    roots = connected_components(pairs.filter("touch").select("node", "other_node"))

    unresolved = pairs.filter("NOT touch").join(roots, "node", "left")
    unresolved = unresolved.join(
        roots.toDF("other_node", "other_root"), "other_node", "left"
    )
    disconnected = unresolved.filter(
        "coalesce(root, node) != coalesce(other_root, other_node)"
    )
    disconnected = store(disconnected.select("node", "other_node", "box", "other_box"))
    if disconnected.isEmpty():
        return roots
    return connected_components(
        roots.union(_filter_connected_cell_pairs(cores, disconnected, grid, store))
    )


def _filter_connected_cell_pairs(
    cores: DataFrame, pairs: DataFrame, grid: _Grid, store: Materializer
) -> DataFrame:
    """Return the cell ``pairs`` that have core points within the radius of each other.

    A pair of boxes is accepted if their representative points are within the radius, and pruned if their bounds are too
    far apart. Only the remaining pairs are subdivided, so individual locations are aggregated but never joined pairwise.
    """
    locations = store(
        prefilter_by_keys(
            cores.select("cell", "x", "y"),
            pairs.selectExpr("explode(array(box, other_box)) AS cell"),
        )
    )
    side, edges = grid.side, []
    while True:
        boxes = locations.groupBy(
            _cell_corner(side), _cell_corner(side / SPLIT_FACTOR)
        ).agg(expr(BOUNDING_BOX_SQL))
        subcell_pairs = pairs.join(boxes.toDF("box", "part", "one"), "box")
        subcell_pairs = subcell_pairs.join(
            boxes.toDF("other_box", "other_part", "other"), "other_box"
        )
        subcell_pairs = store(grid.within_reach(subcell_pairs).drop("box", "other_box"))
        edges.append(
            subcell_pairs.filter("touch").select("node", "other_node").distinct()
        )
        unresolved = (
            subcell_pairs.filter("NOT touch")
            .drop("touch")
            .join(edges[-1], ["node", "other_node"], "anti")
        )
        pairs = unresolved.withColumnsRenamed(
            {"part": "box", "other_part": "other_box"}
        )
        if pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        side /= SPLIT_FACTOR
