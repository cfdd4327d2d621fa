"""Pipeline stage tests, using synthetic documents and a simulated failure."""

import pytest

from tests.support import assert_same_rows, write_table
from trimeter.llm.queries import SCHEMAS
from trimeter.llm.stages import run_stages


def add_documents(data_dir, *doc_ids: int) -> None:
    rows = [(doc_id, "text", "en", "web", 4) for doc_id in doc_ids]
    write_table(
        data_dir / "documents.parquet" / f"{doc_ids[0]}.parquet",
        rows,
        SCHEMAS["documents"],
    )


def test_run_resumes_after_failure_and_restarts_when_input_changes(spark, tmp_path):
    executed_stages, failing_stages = [], {"small"}

    def make_filter_stage(name: str, condition: str) -> tuple:
        def stage(spark, docs, data_dir):
            executed_stages.append(name)
            return docs.filter(
                "raise_error('stopped') IS NULL"
                if name in failing_stages
                else condition
            )

        return name, stage

    def run():
        executed_stages.clear()
        stages = [
            make_filter_stage("even", "doc_id % 2 = 0"),
            make_filter_stage("small", "doc_id < 5"),
        ]
        return run_stages(
            spark, stages, str(tmp_path), f"{tmp_path}/out", also_read=["labels"]
        )

    add_documents(tmp_path, 1, 2, 6)
    write_table(tmp_path / "labels.parquet", [], SCHEMAS["labels"])
    with pytest.raises(Exception, match="stopped"):
        run()
    failing_stages.clear()

    assert run().report == [
        "Rows in documents = 3",
        "Rows in even = 2",
        "Rows in small = 1",
    ] and executed_stages == ["small"]
    assert (
        run().report == (tmp_path / "out/report.txt").read_text().splitlines()
        and executed_stages == []
    )
    add_documents(tmp_path, 4)
    assert_same_rows(run().result.select("doc_id"), [(2,), (4,)])
    write_table(tmp_path / "labels.parquet", [(1, 1, 0)], SCHEMAS["labels"])
    assert run().result.count() == 2 and executed_stages == ["even", "small"]


def test_rejects_duplicate_stage_names(spark, tmp_path):
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(
            spark,
            [("same", lambda spark, docs, data_dir: docs)] * 2,
            str(tmp_path),
            str(tmp_path),
        )
