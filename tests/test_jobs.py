"""End-to-end tests that run jobs through the CLI on text files. The malformed lines are synthetic."""

import re

import pytest

from tests.support import assert_same_rows, collect_rows, write_table
from trimeter.cli import main
from trimeter.jobs.corpus_summary import run_corpus_summary_job
from trimeter.jobs.silhouette import run_silhouette_job
from trimeter.jobs.top_products import run_top_products_job
from trimeter.plans.scratch import get_application_dir
from trimeter.sinks.files import list_dir
from trimeter.sinks.tables import read_table

POINT_LINES = "x,y,z,label\n0,0,7,0\n0,2,7,0\n4,0,7,1\n4,2,7,1\n1,1,0\n"
RATING_LINES = "p1,u1,5,0\np2,u1,1,0\np3,u1,1,0\np2,u2,5,0,p3,u2,1,0\np4,u2,1,0\np1,u1\np5,u3,4\np3,u4,4,0\np3,u4,2,0\n"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command on a file with the given content and returns its stdout."""

    def run_command(command: str, content: str) -> str:
        (tmp_path / "input.txt").write_text(content, encoding="utf-8")
        args = [arg.format(input=tmp_path / "input.txt") for arg in command.split()]
        main([*args, "--output", str(tmp_path / "out")])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("options", ["", "--dimension 3 --seed 7 --fine-draw"])
def test_silhouette_job(spark, run, tmp_path, options):
    stdout = run(f"silhouette {{input}} 3 2 {options}", POINT_LINES)
    assert re.fullmatch(
        r"Value of approxSilhFull = 0\.888888888888\d+\nTime to compute approxSilhFull = \d+ms\n"
        r"Value of exactSilhSample = 0\.888888888888\d+\nTime to compute exactSilhSample = \d+ms\n",
        stdout,
    )
    assert (tmp_path / "out/report.txt").read_text() == stdout
    rejected_df = read_table(spark, str(tmp_path / "out/rejected"))
    assert_same_rows(
        rejected_df, [(1, "x,y,z,label", "bad_coordinate"), (6, "1,1,0", "field_count")]
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_top_products_job(spark, run, tmp_path, partitions):
    assert run(f"top-products {partitions} 3 {{input}}", RATING_LINES).splitlines() == [
        f"INPUT PARAMETERS: K={partitions} T=3 file={tmp_path / 'input.txt'}",
        "",
        "OUTPUT",
        "Product p1 maxNormRating 2.6666667",
        "Product p2 maxNormRating 2.6666667",
        "Product p3 maxNormRating 1.0",
    ]
    assert collect_rows(read_table(spark, str(tmp_path / "out/rejected"))) == [
        (6, "p1,u1", "short_record")
    ]


def test_corpus_summary_job(run):
    expected = "Number of documents = 3\nNumber of distinct words in the documents = 3\nAverage word length = 1\n"
    assert run("corpus-summary 2 {input}", "a a a\n\na tree\n") == expected
    assert run("corpus-summary 2 {input}", "").endswith(
        "= 0\nAverage word length = undefined\n"
    )


@pytest.mark.parametrize(
    "command, content, table, n_rows",
    [
        ("load-ratings {input}", RATING_LINES, "ratings", 9),
        ("load-clustering {input} 2", POINT_LINES, "points", 4),
        ("load-documents {input}", "a\n\nb", "documents", 3),
        ("check-ratings {input}", RATING_LINES, "rejected", 1),
        ("check-clustering {input} 1", POINT_LINES, "rejected", 4),
    ],
    ids=["ratings", "points", "documents", "bad ratings", "bad points"],
)
def test_load_and_check_commands_are_idempotent(
    spark, run, tmp_path, command, content, table, n_rows
):
    assert run(command, content) == run(command, content)
    assert spark.read.parquet(str(tmp_path / "out" / table)).count() == n_rows


def test_parquet_is_detected_by_content_and_rejected_as_text(spark, tmp_path):
    write_table(
        tmp_path / "my corpus/part-0",
        [(1, "a tree"), (2, "a")],
        "doc_id long, text string",
    )
    args = spark, 1, f"{tmp_path}/my corpus", f"{tmp_path}/out"
    assert run_corpus_summary_job(*args).result.first()[:3] == (2, 2, 2)
    with pytest.raises(ValueError, match="is a Parquet file"):
        run_corpus_summary_job(*args, file_format="text")


def test_job_cleans_up_staged_input(spark, run):
    initial_entries = set(list_dir(spark, get_application_dir(spark)))
    run("top-products 1 3 {input} --format text", RATING_LINES)
    assert not any(
        name.startswith("working")
        for name in set(list_dir(spark, get_application_dir(spark))) - initial_entries
    )


@pytest.mark.parametrize(
    "command",
    [
        "silhouette {input} 3 2",
        "top-products 1 1 {input}",
        "load-ratings {input}",
        "load-clustering {input} 3",
    ],
)
def test_strict_mode_fails_without_writing_output(run, tmp_path, command):
    with pytest.raises(SystemExit, match="rejected line 2"):
        run(f"{command} --strict", "1,2,0\noops\n3,4,1\n")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command",
    ["silhouette {input} 3", "silhouette {input} 0 5", "top-products 4 -1 {input}"],
)
def test_cli_rejects_missing_and_non_positive_arguments(run, command):
    with pytest.raises(SystemExit):
        run(command, "")


@pytest.mark.parametrize(
    "job, arguments",
    [
        (run_silhouette_job, ("in", 3, 0, "out")),
        (run_silhouette_job, ("in", None, 5, "out")),
        (run_silhouette_job, ("", 3, 5, "out")),
        (run_top_products_job, (0, 10, "in", "out")),
        (run_top_products_job, (4, 10, None, "out")),
        (run_corpus_summary_job, (-1, "in", "out")),
    ],
)
def test_jobs_validate_arguments_before_reading_input(spark, job, arguments):
    with pytest.raises(ValueError, match="must be"):
        job(spark, *arguments)


def test_cli_runs_predefined_query(spark, sample_dir, tmp_path):
    main(["query", "predict_ratings", sample_dir, "--output", str(tmp_path)])
    assert read_table(spark, str(tmp_path / "result")).columns == [
        "user_id",
        "product_id",
        "n_held_out",
        "prediction",
    ]
    model_rmse, baseline_rmse = re.findall(
        r"RMSE of .* = (\S+)", (tmp_path / "predict_ratings/report.txt").read_text()
    )
    assert float(model_rmse) < 0.9 * float(baseline_rmse)
