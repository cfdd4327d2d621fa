"""Experiments on the silhouette estimate. All trials of an experiment share the same scans of the points."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from trimeter.arguments import normalize_positive_ints, require_positive
from trimeter.functions.draws import DEFAULT_SEED
from trimeter.operators.clustering.centres import Centres
from trimeter.operators.clustering.points import select_cluster_members
from trimeter.operators.clustering.sampling import (
    count_members,
    draw_samples,
    explode_parameter_values,
)
from trimeter.operators.clustering.silhouette import compute_exact_scores, score_points
from trimeter.plans.scratch import checkpoint
from trimeter.plans.summaries import outer_join_summaries

# With this t every cluster is sampled in full, which makes the estimate exact.
UNBOUNDED_SAMPLE_SIZE = 2**62


def silhouette_accuracy_sweep(
    points: DataFrame, t_values: Iterable[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the ``estimate`` for each ``t`` with the ``exact_value``, to help choose a sample size."""
    sample_sizes = [*normalize_positive_ints("t", t_values), UNBOUNDED_SAMPLE_SIZE]
    is_exact = col("t") == UNBOUNDED_SAMPLE_SIZE
    # The unpartitioned window is safe: there is only one row per value of t.
    exact_value = F.max(when(is_exact, col("estimate"))).over(Window.partitionBy())
    return (
        _estimates(
            select_cluster_members(points), sample_sizes, [seed], "t", sample_sizes
        )
        .withColumn("exact_value", exact_value)
        .filter(~is_exact)
        .withColumns(
            {
                "t": col("t").cast("int"),
                "abs_error": F.abs(col("estimate") - col("exact_value")),
            }
        )
    )


def silhouette_seed_spread(
    points: DataFrame, t: int, seeds: Iterable[int]
) -> DataFrame:
    """Compute the ``estimate`` for each ``seed``, with the mean and sample standard deviation across seeds."""
    require_positive(t=t)
    seeds = sorted(set(seeds))
    if not seeds:
        raise ValueError("seeds needs at least one value")
    # The unpartitioned window is safe: there is only one row per seed.
    global_window = Window.partitionBy()
    return _estimates(
        select_cluster_members(points), [t], seeds, "seed", seeds
    ).withColumns(
        {
            "mean_estimate": avg("estimate").over(global_window),
            "stddev_estimate": stddev_samp("estimate").over(global_window),
        }
    )


def silhouette_experiment_table(
    points: DataFrame,
    t_values: Iterable[int],
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the ``silhouette_report`` metrics for each ``t`` and each clustering."""
    t_values = normalize_positive_ints("t", t_values)
    members = select_cluster_members(points, by)
    trial_keys = [*by, "t"]
    sizes = count_members(members, by)
    trial_sizes = explode_parameter_values(sizes.table, "t", t_values)
    samples = checkpoint(
        draw_samples(members, sizes, t_values, [seed]).select("t", *members.columns)
    )
    centres = Centres.of_sample(samples, trial_sizes, col("t"), trial_keys)
    counts = centres.table.groupBy(*trial_keys).agg(
        count("*").alias("n_clusters"),
        F.sum("cluster_size").alias("n_points"),
        F.sum("n_points").alias("n_sampled"),
    )
    scored = score_points(explode_parameter_values(members, "t", t_values), centres)
    estimates = scored.groupBy(*trial_keys).agg(
        avg("silhouette").alias("approx_silh_full")
    )
    exact = (
        compute_exact_scores(samples, trial_keys)
        .groupBy(*trial_keys)
        .agg(avg("silhouette").alias("exact_silh_sample"))
    )
    return outer_join_summaries(counts, estimates, exact, keys=trial_keys)


def _estimates(
    members: DataFrame,
    t_values: Sequence[int],
    seeds: Sequence[int],
    param_name: str,
    param_values: Sequence[int],
) -> DataFrame:
    """Compute ``n_sampled`` and ``estimate`` for each of the ``param_values`` of the swept parameter ``param_name``."""
    sizes = count_members(members)
    trial_sizes = explode_parameter_values(
        explode_parameter_values(sizes.table, "t", t_values), "seed", seeds
    )
    centres = Centres.of_sample(
        draw_samples(members, sizes, t_values, seeds),
        trial_sizes,
        col("t"),
        [param_name],
    )
    scored = score_points(
        explode_parameter_values(members, param_name, param_values), centres
    )
    return outer_join_summaries(
        explode_parameter_values(
            members.sparkSession.range(1, numPartitions=1), param_name, param_values
        ).select(param_name),
        centres.table.groupBy(param_name).agg(F.sum("n_points").alias("n_sampled")),
        scored.groupBy(param_name).agg(avg("silhouette").alias("estimate")),
        keys=[param_name],
    ).fillna(0, ["n_sampled"])
