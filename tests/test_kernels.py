"""Tests that matrix-product candidate pruning keeps the true nearest centre, even with ties and large offsets."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trimeter.operators.clustering.kernels import CentreArrays

# Few distinct values make ties common; the large ones cause catastrophic cancellation in the expanded squared distance.
vectors = st.lists(
    st.sampled_from([-1.0, 0.0, 0.5, 2.0, 2.0**30, 2.0**30 + 1]), min_size=3, max_size=3
)
centres = st.tuples(
    vectors, st.sampled_from([0.0, 0.5, 1.0]), st.sampled_from([0.0, 3.0])
)
points = st.tuples(vectors, st.none() | st.integers(0, 6), st.integers(0, 2))


def make_centre_arrays(centres_by_key: dict) -> CentreArrays:
    columns = ["group", "cluster_id", "centroid", "weight", "offset"]
    rows = [
        dict(zip(columns, (*key, *centre)))
        for key, centre in sorted(centres_by_key.items())
    ]
    return CentreArrays(pa.Table.from_pylist(rows), 3, ["group"])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 1), st.integers(0, 5)), centres, min_size=1
    ),
    st.lists(points, min_size=1),
)
def test_compare_matches_brute_force(centres_by_key, batch):
    features, labels, groups = zip(*batch)
    actual = make_centre_arrays(centres_by_key).compare(
        pa.array(features), pa.array(labels, pa.int64()), [pa.array(groups)]
    )
    for (vector, label, group), *result in zip(
        batch, *(column.to_pylist() for column in actual)
    ):
        distances = {
            cluster_id: (
                weight * float(np.square(np.subtract(vector, centroid)).sum()) + offset,
                row_index,
            )
            for row_index, (
                (centre_group, cluster_id),
                (centroid, weight, offset),
            ) in enumerate(sorted(centres_by_key.items()))
            if centre_group == group
        }
        intra_cluster_distance, _ = distances.pop(label, (None, None))
        assert result == [
            intra_cluster_distance,
            *min(distances.values(), default=(None, None)),
        ]


def test_compare_breaks_ties_by_lowest_other_label():
    arrays = make_centre_arrays(
        {(0, label): ([1.0, 1.0, 1.0], 1.0, 0.0) for label in range(1000)}
    )
    _, _, nearest_other_indices = arrays.compare(
        pa.array([[0.0, 0.0, 0.0]] * 3), pa.array([0, 1, 999]), [pa.array([0, 0, 0])]
    )
    assert (
        nearest_other_indices.to_pylist() == [1, 0, 0]
        and len(arrays.contenders[0,]) == 2
    )


def test_compare_rejects_dimension_mismatch():
    arrays = make_centre_arrays({(0, 0): ([0.0, 0.0, 0.0], 1.0, 0.0)})
    with pytest.raises(ValueError, match="3 entries"):
        arrays.compare(
            pa.array([[1.0, 2.0], [1.0, 2.0, 3.0, 4.0]]),
            pa.array([0, 0]),
            [pa.array([0, 0])],
        )
