"""Job that ranks products by their maximum normalized rating (the rating minus the user's mean)."""

from pyspark.sql import SparkSession

from trimeter.arguments import require_path, require_positive
from trimeter.jobs.ingest import quarantine
from trimeter.jobs.outcome import Outcome, write_report
from trimeter.operators.ratings.ranking import top_products_report
from trimeter.plans.scratch import working_tables
from trimeter.sinks.tables import save_table
from trimeter.sources.lines import read_lines
from trimeter.sources.ratings import accepted_ratings, parse_rating_lines

# Format strings for the report lines that precede the product list.
REPORT_HEADER = ("INPUT PARAMETERS: K={partitions} T={top_t} file={path}", "", "OUTPUT")


def run_top_products_job(
    spark: SparkSession,
    partitions: int,
    top_t: int,
    path: str,
    output: str,
    strict: bool = False,
    file_format: str | None = None,
) -> Outcome:
    """Report the ``top_t`` products from the rating lines at ``path``.

    The input is read into at least ``partitions`` partitions. Invalid lines are written to the ``rejected`` table in
    ``output``, or fail the job if ``strict``.
    """
    require_path(path=path, output=output)
    require_positive(partitions=partitions, top_t=top_t)
    with working_tables(spark) as materialize:
        parsed = materialize(
            parse_rating_lines(read_lines(spark, path, partitions, file_format), strict)
        )
        quarantine(parsed, output)
        top_products = save_table(
            top_products_report(accepted_ratings(parsed), top_t), f"{output}/summary"
        )
    header = [
        line.format(partitions=partitions, top_t=top_t, path=path)
        for line in REPORT_HEADER
    ]
    return write_report(
        top_products,
        header
        + [line for _, line in sorted(top_products.select("rank", "line").collect())],
        output,
    )
