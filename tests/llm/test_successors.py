import pytest

from tests.llm.support import documents
from tests.support import assert_same_rows
from trimeter.llm.successors import with_next_text


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [4, 1, None, 1, 4, None, 9],
        [None] * 3,
        [2**62 + 1, 2**62, -3],
        list(range(60, 0, -1)),
    ],
)
def test_each_row_gets_next_text_in_sort_order(spark, ids):
    rows = [
        (doc_id, f"text {99 - i}" if i % 4 else None) for i, doc_id in enumerate(ids)
    ]
    rows += rows[:1]
    sorted_rows = [
        row[1:]
        for row in sorted((doc_id is None, doc_id, text or "") for doc_id, text in rows)
    ]
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert_same_rows(with_next_text(documents(spark, rows, clashing=True)), expected)
