"""The result type of reporting jobs, and helpers for rendering and writing their reports."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from trimeter.sinks.files import write_lines


class Outcome(NamedTuple):
    """A job's result DataFrame and the lines of its text report."""

    result: DataFrame
    report: list[str]


def write_report(result: DataFrame, report: list[str], output: str) -> Outcome:
    """Write the report to ``report.txt`` in the output directory."""
    write_lines(result.sparkSession, f"{output}/report.txt", report)
    return Outcome(result, report)


def render_report(template: Iterable[str], metrics_df: DataFrame) -> list[str]:
    """Format each template line with the values of a single-row DataFrame. Nulls are rendered as ``undefined``."""
    metrics = {
        name: "undefined" if value is None else value
        for name, value in metrics_df.first().asDict().items()
    }
    return [line.format(**metrics) for line in template]
