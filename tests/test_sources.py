"""Tests for reading and parsing text files. The malformed lines are synthetic test data."""

import gzip

import pytest

from tests.brute_force import POINTS_SCHEMA
from tests.support import assert_same_rows, create_df, collect_rows
from trimeter.settings import temporarily
from trimeter.sources.documents import read_documents, read_file_lines
from trimeter.sources.lines import read_text_files, get_rejected_lines
from trimeter.sources.points import (
    accepted_points,
    format_point_lines,
    parse_point_lines,
    read_clustering,
)
from trimeter.sources.ratings import accepted_ratings, parse_rating_lines, read_ratings


def create_lines_df(spark, lines):
    return create_df(spark, list(enumerate(lines)), "line_id bigint, line string")


def get_rejection_reasons(parsed) -> dict:
    return {
        line: reason for _, line, reason in collect_rows(get_rejected_lines(parsed))
    }


def test_parses_multiple_ratings_per_line(spark):
    parsed = parse_rating_lines(
        create_lines_df(
            spark, ["p2,u2,5,0,p3,u2,1", ',"u", 4.5 ,junk,,,', "a,u,1,0,b,u,five,0"]
        )
    )
    expected = [
        (0, 1, "p2", "u2", 5.0),
        (0, 2, "p3", "u2", 1.0),
        (1, 1, "", '"u"', 4.5),
    ]
    assert_same_rows(accepted_ratings(parsed), expected)


def test_long_line_is_not_truncated(spark):
    line = ",".join(f"p{index},u,3,0" for index in range(100_000))
    ratings = accepted_ratings(
        parse_rating_lines(create_lines_df(spark, [line]).repartition(1))
    )
    assert max(collect_rows(ratings)) == (0, 100_000, "p99999", "u", 3.0)


def test_rating_lines_report_first_matching_rejection_reason(spark):
    expected = {
        **dict.fromkeys([None, "", ",,,"], "blank"),
        **dict.fromkeys(["  ", "p1,u1", "p,u,,", "p,u,five,0,q"], "short_record"),
        **dict.fromkeys(
            ["p1,u1,five,0", "p,u,,0", "product,user,rating,time", "p,u,4,0,q,u,NaN"],
            "bad_rating",
        ),
    }
    assert (
        get_rejection_reasons(
            parse_rating_lines(create_lines_df(spark, [*expected, "p,u,4"]))
        )
        == expected
    )


def test_point_lines_report_first_matching_rejection_reason(spark):
    expected = {
        **dict.fromkeys([None, "", ",,"], "blank"),
        **dict.fromkeys([" ", "1,2,", "x,2,3,0"], "field_count"),
        **dict.fromkeys(["x,y,label", ",2,0", "1,Infinity,9"], "bad_coordinate"),
        **dict.fromkeys(["1,2,2.0", "1,2, 2", "1,2,-"], "bad_label"),
        **dict.fromkeys(["1,2,-1", "1,2,3", "1,2,99999999999"], "label_range"),
    }
    parsed = parse_point_lines(
        create_lines_df(spark, [" 1 ,2e0,+02,,", *expected]), k=3, dimension=2
    )
    assert get_rejection_reasons(parsed) == expected
    assert collect_rows(accepted_points(parsed)) == [(0, [1.0, 2.0], 2)]


def test_strict_readers_report_malformed_line_in_error(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text("1,2,0\n1,2\n3,4,1\n")
    with pytest.raises(Exception, match=r"rejected line 2 \(short_record\): 1,2"):
        read_ratings(spark, str(path)).count()
    with pytest.raises(Exception, match=r"rejected line 2 \(field_count\)"):
        read_clustering(spark, str(path)).count()
    assert read_ratings(spark, str(path), strict=False).count() == 2


@pytest.mark.parametrize("dimension", [1, 7])
def test_points_round_trip_through_text_format(spark, tmp_path, dimension):
    values = [0.1 + 0.2, -1e-300, 1.2e22, 1 / 3, 0.0]
    points = create_df(
        spark,
        [(index, [value] * dimension, index - 1) for index, value in enumerate(values)],
        POINTS_SCHEMA,
    )
    format_point_lines(points).write.text(str(tmp_path / "lines"))
    assert_same_rows(
        read_clustering(spark, str(tmp_path / "lines")).drop("point_id"),
        points.drop("point_id"),
        0,
    )


@pytest.mark.parametrize(
    "splits_per_core", [0, 1000], ids=["read in place", "copied first"]
)
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, monkeypatch, either_plan, splits_per_core
):
    monkeypatch.setattr(
        "trimeter.sources.lines.STABLE_SPLITS_PER_CORE", splits_per_core
    )
    plain_lines = [f"line {number}" for number in range(300)]
    gzip_lines = ["zipped", "", "end"]
    (tmp_path / "a.txt").write_text("\n".join(plain_lines))
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress("\r\n".join(gzip_lines).encode()))
    expected = [(1, n, n, line) for n, line in enumerate(plain_lines, 1)]
    expected += [(2, n, 300 + n, line) for n, line in enumerate(gzip_lines, 1)]
    with temporarily(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_same_rows(read_text_files(spark, str(tmp_path)).drop("file"), expected)


def test_line_numbering_fails_if_input_splits_change_between_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trimeter.sources.lines.STABLE_SPLITS_PER_CORE", 0)
    (tmp_path / "a.txt").write_text("line\n" * 300)
    numbered_lines = read_text_files(spark, str(tmp_path))
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": 500}), pytest.raises(
        Exception, match="differently"
    ):
        numbered_lines.collect()


def test_reads_each_line_as_a_document(spark, tmp_path):
    (tmp_path / "corpus.txt").write_bytes("one\r\n\n two \r\u00e9\n".encode() + b"\xff")
    texts = ["one", "", " two ", "\u00e9", "\ufffd"]
    assert sorted(
        dict(collect_rows(read_documents(spark, str(tmp_path)))).values()
    ) == sorted(texts)
    assert_same_rows(
        read_file_lines(spark, str(tmp_path)),
        [(1, *numbered_line) for numbered_line in enumerate(texts, 1)],
    )
