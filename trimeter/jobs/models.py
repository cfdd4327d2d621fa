"""Jobs that fit, evaluate or compare models and write supporting artifacts to the output directory."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from trimeter.arguments import require_path
from trimeter.jobs.outcome import Outcome, render_report, write_report
from trimeter.operators.clustering.agreement import (
    compute_agreement_scores,
    count_label_overlaps,
)
from trimeter.operators.clustering.density import run_dbscan
from trimeter.operators.clustering.learning import choose_cluster_count, fit_kmeans
from trimeter.operators.ratings.prediction import (
    compute_held_out_rmse,
    predict_held_out,
)
from trimeter.sinks.tables import save_table
from trimeter.sources.points import format_point_lines

ERROR_REPORT_TEMPLATE = (
    "Held-out ratings = {n_held_out}",
    "RMSE of the model = {model_rmse}",
    "RMSE of the user-mean baseline = {baseline_rmse}",
)


def run_clustering_job(points: DataFrame, k: int, output: str) -> DataFrame:
    """Fit k-means and write the clustered points to ``lines`` in ``output``, in the silhouette job's input format."""
    require_path(output=output)
    clustered_points = fit_kmeans(points, k)
    _save_lines(clustered_points, output)
    return clustered_points


def run_density_job(
    points: DataFrame, radius: float, min_points: int, output: str
) -> DataFrame:
    """Run DBSCAN and write the points as ``run_clustering_job`` does. Noise points are returned but not written."""
    require_path(output=output)
    clustered_points = run_dbscan(points, radius, min_points)
    _save_lines(clustered_points.filter("cluster_id IS NOT NULL"), output)
    return clustered_points


def run_comparison_job(label_log: DataFrame, output: str) -> DataFrame:
    """Score pairwise agreement between the runs in a label log, and write their contingency counts as ``overlaps``."""
    require_path(output=output)
    return compute_agreement_scores(
        save_table(count_label_overlaps(label_log), f"{output}/overlaps")
    )


def run_cluster_count_job(
    points: DataFrame, k_values: Iterable[int], output: str
) -> DataFrame:
    """Return the best clustering across ``k_values``, and write the silhouette score for each k as ``scores``."""
    require_path(output=output)
    selection = choose_cluster_count(points, k_values)
    save_table(selection.scores, f"{output}/scores")
    return selection.points


def run_prediction_job(ratings: DataFrame, cutoff: datetime, output: str) -> Outcome:
    """Write ``predictions`` for the ratings at or after ``cutoff``, and report the model and baseline RMSE."""
    require_path(output=output)
    predictions = save_table(predict_held_out(ratings, cutoff), f"{output}/predictions")
    result = predictions.select("user_id", "product_id", "n_held_out", "prediction")
    return write_report(
        result,
        render_report(ERROR_REPORT_TEMPLATE, compute_held_out_rmse(predictions)),
        output,
    )


def _save_lines(points: DataFrame, output: str) -> None:
    save_table(format_point_lines(points), f"{output}/lines", file_format="text")
