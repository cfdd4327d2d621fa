"""Cluster sizes and reproducible stratified samples of about ``t`` points per cluster."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, explode, least, lit

from trimeter.arguments import normalize_positive_ints, require_positive
from trimeter.functions.binding import evaluate_once
from trimeter.functions.draws import DEFAULT_SEED, RandomDraw, portable_draw
from trimeter.operators.clustering.centres import Centres
from trimeter.operators.clustering.points import select_cluster_members
from trimeter.plans.scratch import checkpoint
from trimeter.plans.summaries import KeyedSummary


def count_members(points: DataFrame, by: Sequence[str] = ()) -> KeyedSummary:
    """Compute each cluster's ``cluster_size`` once, as a summary that can be joined back to the points."""
    keys = [*by, "cluster_id"]
    sizes = (
        select_cluster_members(points, by)
        .groupBy(*keys)
        .agg(count("*").alias("cluster_size"))
    )
    return KeyedSummary(sizes, keys, "cluster_size")


def cluster_sizes(points: DataFrame) -> DataFrame:
    """Return each cluster's ``cluster_size`` and its ``share`` of all points."""
    sizes = count_members(points).table
    return sizes.withColumn(
        "share", col("cluster_size") / sizes.agg(F.sum("cluster_size")).scalar()
    )


def inclusion_probability(t: Column | int) -> Column:
    """Return the probability of sampling a point from a cluster with ``cluster_size`` members."""
    return least(lit(t) / col("cluster_size"), lit(1.0))


def explode_parameter_values(
    df: DataFrame, column_name: str, values: Iterable[int]
) -> DataFrame:
    """Replicate each row once per parameter value, storing the value in ``column_name``."""
    return df.withColumn(column_name, explode(lit(list(values))))


def draw_samples(
    members: DataFrame,
    sizes: KeyedSummary,
    t_values: Sequence[int],
    seeds: Sequence[int],
    draw: RandomDraw = portable_draw,
) -> DataFrame:
    """Draw the samples for every ``seed`` and ``t`` in one pass. A point appears once per sample that includes it."""
    with_seeds = explode_parameter_values(sizes.attach(members), "seed", seeds)
    with_draws = with_seeds.withColumn(
        "draw", evaluate_once(draw(col("point_id"), col("seed")))
    )
    return explode_parameter_values(with_draws, "t", t_values).filter(
        col("draw") < inclusion_probability(col("t"))
    )


def stratified_sample(
    points: DataFrame,
    t: int,
    seed: int = DEFAULT_SEED,
    draw: RandomDraw = portable_draw,
) -> DataFrame:
    """Sample each point independently with ``probability`` min(t / cluster size, 1).

    A cluster of at most ``t`` points is kept in full; a larger one may yield more or fewer than ``t``, or even none.
    The draw depends only on seed and id, so the sample for a smaller ``t`` is a subset of that for a larger one.
    Clusters with billions of points need ``fine_portable_draw`` or ``fine_draw`` to match their expected sample size.
    """
    require_positive(t=t)
    members = select_cluster_members(points)
    sample = draw_samples(members, count_members(members), [t], [seed], draw)
    return sample.select(
        *members.columns, inclusion_probability(t).alias("probability")
    )


def sample_sizes(
    points: DataFrame, t: int | Iterable[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the expected and actual sample size for each cluster and ``t``, including empty samples."""
    t_values = normalize_positive_ints("t", t)
    members = select_cluster_members(points)
    with_draws = (
        count_members(members)
        .attach(members)
        .withColumn("draw", portable_draw(col("point_id"), seed))
    )
    is_sampled = col("draw") < inclusion_probability(col("t"))
    counts = checkpoint(
        explode_parameter_values(with_draws, "t", t_values)
        .groupBy("t", "cluster_id", "cluster_size")
        .agg(
            least("t", "cluster_size").alias("expected_size"),
            count_if(is_sampled).alias("sample_size"),
        )
    )
    # Safe to broadcast: one row per requested value of t.
    totals = counts.groupBy("t").agg(F.sum("sample_size").alias("total_sampled"))
    return counts.join(broadcast(totals), "t")


def find_nearest_sample_point(
    points: DataFrame, t: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find each point's nearest sampled point other than itself (ties: lowest id), to measure sample coverage."""
    members = select_cluster_members(points)
    sample = stratified_sample(members, t, seed).withColumnRenamed(
        "cluster_id", "nearest_cluster_id"
    )
    nearest = Centres.at_points(sample).compare(
        members, own="point_id", carry=["nearest_cluster_id"]
    )
    return nearest.withColumnsRenamed(
        {"rival_id": "nearest_id", "b": "sq_dist"}
    ).select("point_id", "cluster_id", "nearest_id", "nearest_cluster_id", "sq_dist")
