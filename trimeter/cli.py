"""Command-line interface. Run ``python -m trimeter <job> ...`` or pass the same arguments to ``spark-submit``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from trimeter.functions.draws import DEFAULT_SEED, fine_draw, portable_draw
from trimeter.jobs import ingest
from trimeter.jobs.audits import (
    run_burst_job,
    run_label_audit_job,
    run_label_history_job,
)
from trimeter.jobs.corpus_summary import run_corpus_summary_job
from trimeter.jobs.exports import export_buckets, look_up_keys, run_rater_audit_job
from trimeter.jobs.outcome import Outcome
from trimeter.jobs.silhouette import run_silhouette_job
from trimeter.jobs.top_products import run_top_products_job
from trimeter.jobs.withdrawals import index_ratings, run_withdrawal_job
from trimeter.operators.ratings.bursts import BurstRule
from trimeter.queries import clustering, ratings, text
from trimeter.queries.inputs import resolve_output_dir
from trimeter.sinks.tables import save_table
from trimeter.sources.lines import FORMATS

QUERIES = {
    name: function
    for module in (clustering, ratings, text)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def positive_integer(argument: str) -> int:
    if int(argument) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, got {argument}")
    return int(argument)


def hours(argument: str) -> timedelta:
    return timedelta(hours=float(argument))


ARGUMENTS = {
    "path": {"help": "a file, folder or glob of text, or a Parquet table"},
    "k": {
        "type": positive_integer,
        "help": "number of clusters; labels run from 0 to k-1",
    },
    "t": {"type": positive_integer, "help": "expected sample size per cluster"},
    "partitions": {
        "type": positive_integer,
        "metavar": "K",
        "help": "least number of partitions to read the input in",
    },
    "top_t": {
        "type": positive_integer,
        "metavar": "T",
        "help": "number of products to report",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder with the Parquet tables"},
    "table": {"help": "a Parquet table"},
    "key": {"help": "the column to lay the table out by"},
    "values": {"nargs": "+", "help": "the keys to look up"},
    "index": {"help": "the output folder of index-ratings"},
    "users": {"nargs": "+", "help": "the ids of the raters to leave out"},
    "--window": {
        "type": hours,
        "default": BurstRule.window,
        "metavar": "HOURS",
        "help": "default: %(default)s",
    },
    "--min-ratings": {
        "type": positive_integer,
        "default": BurstRule.min_ratings,
        "help": "fewest ratings in a busy window (default: %(default)s)",
    },
    "--rate-multiple": {
        "type": float,
        "default": BurstRule.rate_multiple,
        "help": "least multiple of the product's daily rate in a busy window (default: %(default)s)",
    },
    "--baseline-run": {
        "type": int,
        "help": "the run to compare with (default: the lowest)",
    },
    "--dimension": {
        "type": positive_integer,
        "help": "coordinates per point (default: what most lines have)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the sample (default: %(default)s)",
    },
    "--fine-draw": {
        "dest": "draw",
        "action": "store_const",
        "const": fine_draw,
        "default": portable_draw,
        "help": "sample by a 53-bit hash instead of MD5, as clusters of billions of points need",
    },
    "--format": {
        "dest": "file_format",
        "choices": FORMATS,
        "help": "how to read the path (default: by its content)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--output": {
        "help": "folder for the tables and the report (default: a new one in spark.checkpoint.dir)"
    },
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query and save its rows as the table ``result`` in ``output``."""
    query = QUERIES[name]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, data_dir, f"{output}/{name}")
        if accepts_output
        else query(spark, data_dir)
    )
    return save_table(result_df, f"{output}/result")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameter names."""
    parser = argparse.ArgumentParser(
        prog="trimeter",
        description="Measure clusterings, ratings and corpora on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Callable, summary: str, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job).replace("``", "'")
        )
        subparser.set_defaults(job=job)
        for argument in (
            *arguments,
            *(["--format"] if "path" in arguments else []),
            "--output",
        ):
            subparser.add_argument(argument, **ARGUMENTS[argument])

    sampling_args = "t", "--seed", "--fine-draw"
    add_command(
        "silhouette",
        run_silhouette_job,
        "score a clustering",
        "path",
        "k",
        *sampling_args,
        "--dimension",
        "--strict",
    )
    add_command(
        "top-products",
        run_top_products_job,
        "rank products",
        "partitions",
        "top_t",
        "path",
        "--strict",
    )
    add_command(
        "corpus-summary",
        run_corpus_summary_job,
        "count documents and words",
        "partitions",
        "path",
    )
    add_command(
        "load-ratings",
        ingest.load_ratings,
        "rating lines to a table",
        "path",
        "--strict",
    )
    add_command(
        "load-clustering",
        ingest.load_clustering,
        "point lines to a table",
        "path",
        "k",
        "--dimension",
        "--strict",
    )
    add_command(
        "load-documents",
        ingest.load_documents,
        "text files to a table of lines",
        "path",
    )
    add_command("check-ratings", ingest.check_ratings, "list bad rating lines", "path")
    add_command(
        "check-clustering",
        ingest.check_clustering,
        "list bad point lines",
        "path",
        "k",
        "--dimension",
    )
    burst_args = "--window", "--min-ratings", "--rate-multiple"
    add_command(
        "rating-bursts",
        run_burst_job,
        "find and mark bursts of ratings",
        "table",
        *burst_args,
    )
    add_command(
        "audit-labels",
        run_label_audit_job,
        "hold a label log against one run",
        "table",
        "--baseline-run",
    )
    add_command(
        "label-history",
        run_label_history_job,
        "turn a label log into periods",
        "table",
        "--baseline-run",
    )
    add_command(
        "audit-raters",
        run_rater_audit_job,
        "list the ratings of those behind the top products",
        "table",
        "top_t",
    )
    add_command(
        "index-ratings",
        index_ratings,
        "lay normalized ratings out by product and by user",
        "table",
    )
    add_command(
        "without-raters",
        run_withdrawal_job,
        "rescore the products of some raters without them",
        "index",
        "users",
    )
    add_command(
        "export-buckets",
        export_buckets,
        "lay a table out in buckets of a key",
        "table",
        "key",
    )
    add_command(
        "look-up", look_up_keys, "read some keys of such a table", "table", "values"
    )
    add_command("query", run_query, "run a ready-made query", "name", "data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its report."""
    arguments = vars(build_parser().parse_args(argv))
    spark = SparkSession.builder.appName("trimeter").getOrCreate()
    job = arguments.pop("job")
    output = resolve_output_dir(spark, arguments.pop("output"))
    try:
        result = job(spark, output=output, **arguments)
    except (
        AnalysisException,
        SparkRuntimeException,
        FileExistsError,
        ValueError,
    ) as error:
        raise SystemExit(f"trimeter: {error}") from error
    print(
        "\n".join(result.report)
        if isinstance(result, Outcome)
        else f"{result.count()} rows written"
    )
    print(f"The output is in {output}", file=sys.stderr)
