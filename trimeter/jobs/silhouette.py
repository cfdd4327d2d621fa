"""Jobs that evaluate clustering quality using the silhouette score."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trimeter.arguments import normalize_positive_ints, require_path, require_positive
from trimeter.functions.draws import DEFAULT_SEED, RandomDraw, portable_draw
from trimeter.jobs.ingest import quarantine
from trimeter.jobs.outcome import Outcome, render_report, write_report
from trimeter.operators.clustering.runs import join_run_labels
from trimeter.operators.clustering.silhouette import silhouette_report
from trimeter.operators.clustering.studies import silhouette_experiment_table
from trimeter.plans.scratch import working_tables
from trimeter.sinks.tables import save_table
from trimeter.sources.lines import read_lines
from trimeter.sources.points import accepted_points, parse_point_lines

# One format string per report line.
REPORT_TEMPLATE = (
    "Value of approxSilhFull = {approx_silh_full}",
    "Time to compute approxSilhFull = {approx_ms}ms",
    "Value of exactSilhSample = {exact_silh_sample}",
    "Time to compute exactSilhSample = {exact_ms}ms",
)


def run_silhouette_job(
    spark: SparkSession,
    path: str,
    k: int,
    t: int,
    output: str,
    dimension: int | None = None,
    seed: int = DEFAULT_SEED,
    draw: RandomDraw = portable_draw,
    strict: bool = False,
    file_format: str | None = None,
) -> Outcome:
    """Estimate the silhouette score of the ``k`` clusters at ``path`` by sampling about ``t`` points per cluster.

    Also reports the exact score of the sample and the runtime of each computation. Invalid lines are written to the
    ``rejected`` table in ``output``, or fail the job if ``strict``.
    """
    require_path(path=path, output=output)
    require_positive(k=k, t=t)
    with working_tables(spark) as materialize:
        parsed = materialize(
            parse_point_lines(
                read_lines(spark, path, file_format=file_format), k, dimension, strict
            )
        )
        n_rejected = quarantine(parsed, output).count()
        metrics = silhouette_report(
            accepted_points(parsed), t, seed, timed=True, draw=draw
        )
        summary = save_table(
            metrics.withColumn("n_rejected", lit(n_rejected).cast("long")),
            f"{output}/summary",
        )
    result = summary.select(
        "n_points", "n_rejected", "n_sampled", "approx_silh_full", "exact_silh_sample"
    )
    return write_report(result, render_report(REPORT_TEMPLATE, summary), output)


def run_silhouette_experiments(
    points: DataFrame, label_log: DataFrame, t_values: Iterable[int], output: str
) -> DataFrame:
    """Score each run in ``label_log`` for each ``t``, and write the results to ``experiments`` in ``output``."""
    require_path(output=output)
    t_values = normalize_positive_ints("t", t_values)
    experiments = silhouette_experiment_table(
        join_run_labels(points, label_log), t_values, by=["run_id"]
    )
    return save_table(experiments, f"{output}/experiments")
