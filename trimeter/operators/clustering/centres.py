"""Point-to-cluster distances computed from cluster moments, avoiding a pairwise self-join.

For a set S of n points with mean m and sum of squared errors sse = sum of |q - m|^2,

    sum over q in S of |p - q|^2  =  n |p - m|^2 + sse.

One summary row per cluster is therefore sufficient, and even the exact silhouette takes time linear in the
number of points. This centred form is numerically stable for data far from the origin.
"""

import json
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    least,
    lit,
    posexplode,
    rint,
    sort_array,
    struct,
    var_pop,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from trimeter.functions.vectors import MAX_UNROLLED_DIMENSION, squared_distance
from trimeter.operators.clustering import nearest
from trimeter.operators.clustering.points import (
    select_cluster_members,
    get_feature_dimension,
)
from trimeter.plans.blocks import join_in_blocks
from trimeter.plans.summaries import KeyedSummary

# At about twice this many centres, the expression's generated method is too large for the JVM to JIT-compile.
MAX_FORMULA_CENTRES = 12

# Maximum size of a centres table that can be inlined in a query as a literal.
MAX_LITERAL_BYTES = 256 * 1024


def moment_aggregates(dimension: int) -> list[Column]:
    """Return ``n_points``, ``centroid`` and ``sse`` of ``features`` as a single, streaming-compatible aggregation."""
    coordinates = [col("features")[index] for index in range(dimension)]
    return [
        count("*").alias("n_points"),
        array(*map(_stable_mean, coordinates)).alias("centroid"),
        (reduce(add, map(var_pop, coordinates)) * count("*")).alias("sse"),
    ]


def compute_cluster_moments(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each cluster's ``n_points``, ``centroid`` and ``sse`` (sum of squared distances to the centroid)."""
    members = select_cluster_members(points, by)
    keys = [*by, "cluster_id"]
    if get_feature_dimension(members) <= MAX_UNROLLED_DIMENSION:
        return members.groupBy(*keys).agg(
            *moment_aggregates(get_feature_dimension(members))
        )
    axis_stats = (
        members.select(*keys, posexplode("features").alias("axis", "x"))
        .groupBy(*keys, "axis")
        .agg(
            count("*").alias("n"),
            _stable_mean(col("x")).alias("mean"),
            var_pop("x").alias("variance"),
        )
    )
    return axis_stats.groupBy(*keys).agg(
        F.max("n").alias("n_points"),
        sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centroid"),
        (F.sum("variance") * F.max("n")).alias("sse"),
    )


def pooled_moments(one: Column, other: Column) -> Column:
    """Merge two structs of ``compute_cluster_moments`` values (Chan, Golub and LeVeque, 1979).

    To subtract ``other`` from ``one`` instead, negate its ``n_points`` and ``sse``. At least one point must remain.
    """
    n_points = one["n_points"] + other["n_points"]
    fraction = other["n_points"] / n_points
    centroid = zip_with(
        one["centroid"],
        other["centroid"],
        lambda own, incoming: own + (incoming - own) * fraction,
    )
    sse = (
        one["sse"]
        + other["sse"]
        + squared_distance(one["centroid"], other["centroid"])
        * one["n_points"]
        * fraction
    )
    return struct(
        n_points.alias("n_points"), centroid.alias("centroid"), sse.alias("sse")
    )


def _stable_mean(x: Column) -> Column:
    """Return a mean that keeps its precision for values with a large offset, and is exact when all values are equal."""
    rounded = rint(x)
    return when(F.min(x) == F.max(x), F.min(x)).otherwise(
        avg(rounded) + avg(x - rounded)
    )


class Centres(KeyedSummary):
    """Cluster summaries that define the distance from a point p as ``weight * |p - centroid|^2 + offset``.

    If the centres are small enough to broadcast, distances are computed map-side with no shuffle. Otherwise blocks
    of centres are streamed against partitions of the points, which gives the same result for any number of clusters.
    """

    def __init__(
        self,
        moments: DataFrame,
        dimension: int,
        weight: Column,
        offset: Column,
        by: Sequence[str] = (),
    ):
        table = moments.withColumns({"weight": weight, "offset": offset})
        super().__init__(table, [*by, "cluster_id"], "n_points", dimension)
        self.by = list(by)
        self.dimension = dimension
        self._label_type = table.schema["cluster_id"].dataType
        if self.local is not None:
            self.local = self.local.sort_by([(key, "ascending") for key in self.keys])

    @classmethod
    def of_members(cls, points: DataFrame, by: Sequence[str] = ()) -> "Centres":
        """Build centres that measure the mean squared distance to all members of a cluster."""
        members = select_cluster_members(points, by)
        return cls.of_moments(
            compute_cluster_moments(members, by), get_feature_dimension(members), by
        )

    @classmethod
    def of_moments(
        cls, moments: DataFrame, dimension: int, by: Sequence[str] = ()
    ) -> "Centres":
        """Build the same centres as ``of_members`` from the output of ``compute_cluster_moments``."""
        return cls(moments, dimension, lit(1.0), col("sse") / col("n_points"), by)

    @classmethod
    def of_sample(
        cls,
        sample: DataFrame,
        sizes: DataFrame,
        t: Column | int,
        by: Sequence[str] = (),
    ) -> "Centres":
        """Build centres that measure the total distance to a cluster's sample, divided by the expected sample size.

        ``sizes`` holds the ``cluster_size`` of every cluster. The distance to a cluster with an empty sample is 0.
        """
        members = select_cluster_members(sample, by)
        dimension = get_feature_dimension(members)
        moments = (
            sizes.join(
                compute_cluster_moments(members, by), [*by, "cluster_id"], "left"
            )
            .fillna(0, ["n_points", "sse"])
            .withColumn(
                "centroid", coalesce("centroid", array_repeat(lit(0.0), dimension))
            )
        )
        expected_size = least(lit(t), "cluster_size")
        return cls(
            moments,
            dimension,
            col("n_points") / expected_size,
            col("sse") / expected_size,
            by,
        )

    @classmethod
    def at_centroids(
        cls, moments: DataFrame, dimension: int, by: Sequence[str] = ()
    ) -> "Centres":
        """Build centres that measure the squared distance to a cluster's centroid."""
        return cls(moments.drop("sse"), dimension, lit(1.0), lit(0.0), by)

    @classmethod
    def at_points(cls, points: DataFrame) -> "Centres":
        """Build one centre per point, labelled with its ``point_id``."""
        centroids = points.withColumnsRenamed(
            {"point_id": "cluster_id", "features": "centroid"}
        )
        return cls.at_centroids(
            centroids.withColumn("n_points", lit(1)), get_feature_dimension(points)
        )

    def compare(
        self,
        points: DataFrame,
        own: str | None = "cluster_id",
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Add the distance ``a`` to the cluster in column ``own``, and ``b`` and ``rival_id`` for the nearest other.

        Ties are broken by lowest label. ``carry`` lists extra columns to include from the nearest other cluster.
        Each added column is null if the corresponding cluster does not exist.
        """
        label = (col(own) if own else lit(None)).cast(self._label_type)
        aliases = {"cluster_id": "rival_id", **{name: name for name in carry}}
        if self.local is None:
            return nearest.measure_by_blocks(
                points, label, self.table, aliases, self.dimension, self.by
            )
        if (
            not self.by
            and 0 < self.local.num_rows <= MAX_FORMULA_CENTRES
            and self.dimension <= MAX_UNROLLED_DIMENSION
        ):
            return nearest.measure_by_expression(points, label, self.local, aliases)
        return nearest.measure_by_matrix_product(
            points, label, self.local, aliases, self.dimension, self.by
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Set each point's ``cluster_id`` to its nearest cluster."""
        distances = self.compare(points.drop("cluster_id"), own=None)
        return distances.drop("a", "b").withColumnRenamed("rival_id", "cluster_id")

    def beside_each(self, points: DataFrame) -> DataFrame:
        """Return one row per (point, cluster) pair, with the cluster's row in the struct column ``target``."""
        if self.local is None or self.local.nbytes > MAX_LITERAL_BYTES or self.by:
            joined = join_in_blocks(points, self.table, self.by, self.dimension)
            return joined.withColumn("target", explode("block")).drop("block")
        centres_array = from_json(
            lit(json.dumps(self.local.to_pylist())), ArrayType(self.table.schema)
        )
        return points.withColumn("target", explode(centres_array))
