"""Audit jobs for historical data: detect rating bursts and compare cluster labels against a baseline run."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, zeroifnull

from trimeter.arguments import require_path
from trimeter.jobs.outcome import Outcome, render_report, write_report
from trimeter.operators.clustering.history import (
    build_label_versions,
    join_baseline_periods,
)
from trimeter.operators.clustering.runs import join_baseline_labels_as_of
from trimeter.operators.ratings.bursts import BurstRule, summarize_bursts, mark_bursts
from trimeter.sinks.tables import save_table
from trimeter.sources.tables import SCHEMAS

BURST_REPORT_TEMPLATE = (
    "Bursts = {n_bursts}",
    "Products with a burst = {n_products}",
    "Ratings in bursts = {n_ratings}",
)

LABEL_REPORT_TEMPLATE = (
    "Entries in the log = {n_entries}",
    "With a baseline label at their time = {n_matched}",
    "With that same label = {n_equal}",
)

HISTORY_REPORT_TEMPLATE = (
    "Labels that stand = {n_standing}",
    "Labels that were replaced = {n_replaced}",
)


def run_burst_job(
    spark: SparkSession,
    table: str,
    output: str,
    window: timedelta = BurstRule.window,
    min_ratings: int = BurstRule.min_ratings,
    rate_multiple: float = BurstRule.rate_multiple,
) -> Outcome:
    """Detect periods in which a product in the ratings ``table`` is rated far more often than usual.

    Writes ``bursts`` and ``ratings`` to ``output``. Each rating is tagged with its burst's ``started_at``, or null.
    """
    require_path(table=table, output=output)
    rule = BurstRule(window, min_ratings, rate_multiple)
    tagged_ratings = save_table(
        mark_bursts(spark.read.schema(SCHEMAS["ratings"]).parquet(table), rule),
        f"{output}/ratings",
    )
    bursts = save_table(summarize_bursts(tagged_ratings), f"{output}/bursts")
    metrics = count("*"), count_distinct("product_id"), zeroifnull(F.sum("n_ratings"))
    return write_report(
        bursts,
        render_report(
            BURST_REPORT_TEMPLATE,
            bursts.agg(*metrics).toDF("n_bursts", "n_products", "n_ratings"),
        ),
        output,
    )


def run_label_audit_job(
    spark: SparkSession, table: str, output: str, baseline_run: int | None = None
) -> Outcome:
    """As-of join each entry in the label log ``table`` to its baseline label, and write the result as ``audit``."""
    require_path(table=table, output=output)
    label_log = spark.read.schema(SCHEMAS["run_labels"]).parquet(table)
    audit = save_table(
        join_baseline_labels_as_of(label_log, baseline_run), f"{output}/audit"
    )
    metrics = (
        count("*"),
        count("baseline_cluster_id"),
        expr("count_if(cluster_id = baseline_cluster_id)"),
    )
    return write_report(
        audit,
        render_report(
            LABEL_REPORT_TEMPLATE,
            audit.agg(*metrics).toDF("n_entries", "n_matched", "n_equal"),
        ),
        output,
    )


def run_label_history_job(
    spark: SparkSession, table: str, output: str, baseline_run: int | None = None
) -> Outcome:
    """Build an SCD Type 2 history from the label log ``table`` and join its validity intervals to a baseline run.

    Writes ``versions`` and ``periods`` to ``output``. In each period, a point has one label in each of the two runs.
    """
    require_path(table=table, output=output)
    versions = save_table(
        build_label_versions(spark.read.schema(SCHEMAS["run_labels"]).parquet(table)),
        f"{output}/versions",
    )
    periods = save_table(
        join_baseline_periods(versions, baseline_run), f"{output}/periods"
    )
    metrics = versions.selectExpr(
        "count_if(valid_to IS NULL) AS n_standing", "count(valid_to) AS n_replaced"
    )
    return write_report(
        periods,
        [
            *render_report(HISTORY_REPORT_TEMPLATE, metrics),
            f"Periods beside the baseline = {periods.count()}",
        ],
        output,
    )
