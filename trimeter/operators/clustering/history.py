"""Version history of clusterings as labels are assigned and corrected. See ``runs`` for the label log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit

from trimeter.functions.dates import utc_month
from trimeter.operators.clustering.points import validate_points
from trimeter.operators.clustering.silhouette import exact_silhouette
from trimeter.plans.scratch import checkpoint
from trimeter.plans.versions import join_versions, build_version_history


def build_label_versions(label_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of ``cluster_id`` per run and point. An unchanged label starts no new version."""
    labelled = label_log.filter(col("cluster_id").isNotNull()).select(
        "run_id", "point_id", "cluster_id", "labelled_at"
    )
    return build_version_history(labelled, ["run_id", "point_id"], "labelled_at")


def join_baseline_periods(
    versions: DataFrame, baseline_run: int | None = None
) -> DataFrame:
    """Join each run's label versions to the baseline's by point, returning one row per overlapping validity period.

    ``versions`` is the materialized output of ``build_label_versions``. A label change on either side ends the period.
    The baseline defaults to the lowest ``run_id`` with any labels, and is not compared with itself.
    """
    if baseline_run is None:
        (baseline_run,) = versions.agg(F.min("run_id")).first()
    is_baseline = col("run_id") == lit(baseline_run)
    baseline = (
        versions.filter(is_baseline)
        .drop("run_id")
        .withColumnRenamed("cluster_id", "baseline_cluster_id")
    )
    return join_versions(versions.filter(~is_baseline), baseline, ["point_id"])


def monthly_silhouettes(points: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each run's exact silhouette as of the end of every UTC ``month`` in which any label changed.

    This shows whether corrections improve a clustering. Each version is joined to its feature vector once, however many
    months it spans, and all months are scored in the same two scans.
    """
    start_month = utc_month("valid_from")
    end_month = utc_month("valid_to")
    # Collects only one value per month to the driver.
    months = lit(sorted(versions.agg(collect_set(start_month)).first()[0])).cast(
        "array<date>"
    )
    active_months = F.filter(
        months,
        lambda month: (start_month <= month)
        & (end_month.isNull() | (month < end_month)),
    )
    # At most one version per point, run and month remains, so frequently relabelled points do not skew the join.
    active_versions = versions.select(
        "run_id", "point_id", "cluster_id", active_months.alias("months")
    ).filter("size(months) > 0")
    with_features = checkpoint(
        active_versions.join(
            validate_points(points).select("point_id", "features"), "point_id"
        )
    )
    return exact_silhouette(
        with_features.withColumn("month", explode("months")), by=["run_id", "month"]
    )
