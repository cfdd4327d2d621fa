"""Small edge-case tables. All content, including the malformed lines, is synthetic test data."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, parse_utc
from trimeter.sources.tables import SCHEMAS, table_path

# Timestamps at day and month boundaries, to expose any dependence on the session time zone.
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2025-01-31 23:59:59.999999",
        "2025-02-01",
        "2025-02-01 11:00",
        "2025-04-01",
    )
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def generate_table_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "ratings": _generate_ratings(rng),
        "rating_lines": _add_line_metadata(_generate_rating_lines(rng), rng),
        "point_lines": _add_line_metadata(_generate_point_lines(rng), rng),
        "map_points": [
            (*point, rng.choice([*TIMESTAMPS, None]))
            for point in _generate_points(rng, 2, offset=-128.5)
        ],
        "feature_points": _generate_points(rng, 24, offset=1.2e6),
        "embeddings": _generate_points(rng, 64, offset=0.0),
        "clustering_runs": [
            (1, "a", 2),
            (2, "a", 3),
            (3, None, None),
            (4, "unused", 2),
            (5, "single", 1),
            (6, "z", 0),
        ],
        "run_labels": _generate_run_labels(rng),
        "doc_lines": _generate_doc_lines(rng),
        "documents": _documents(),
    }


def _add_line_metadata(lines: list, rng: random.Random) -> list[tuple]:
    return [
        (5_000_000_000 + 3 * index, line, rng.choice(TIMESTAMPS))
        for index, line in enumerate(lines)
    ]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    products = [
        "",
        "p",
        "P",
        " p",
        "007",
        "7",
        "\u00e9",
        "\U0001f331",
        "\uffee",
        *(f"q{index}" for index in range(12)),
    ]
    users = ["", "u ", "U", *(f"u{index}" for index in range(14)), *["shared"] * 9]
    valid_rows = [
        (
            rng.choice(products),
            rng.choice(users),
            rng.randrange(11) / 2,
            rng.choice([*TIMESTAMPS, TIMESTAMPS[0] - timedelta(seconds=index), None]),
            rng.choice(TIMESTAMPS),
        )
        for index in range(320)
    ]
    timestamps = TIMESTAMPS[1], TIMESTAMPS[1]
    invalid_rows = [("p", "U", rating, *timestamps) for rating in INVALID_NUMBERS]
    invalid_rows += [(None, "U", 3.0, *timestamps), ("p", None, 3.0, *timestamps)]
    edge_cases = [
        ("lone", "once", 4.0, *timestamps),
        ("low", "harsh", -20.0, *timestamps),
        ("p", "harsh", 5.0, *timestamps),
    ]
    return (
        valid_rows
        + valid_rows[:15]
        + [("q1", "shared", 2.0, *timestamps)] * 60
        + invalid_rows
        + edge_cases
    )


def _generate_rating_lines(rng: random.Random) -> list[str | None]:
    valid = [
        f"p{rng.randrange(15)},u{rng.randrange(6)},{rng.randrange(1, 6)},0"
        for _ in range(60)
    ]
    edge_cases = [
        "p,u,4",
        "p,u, +4.0e0 ,,,,",
        ",,.5",
        '"p", u ,5.,x',
        "a,u,1,,b,v,2",
        ",".join(["long,u,3,0"] * 300),
    ]
    malformed = [
        None,
        "",
        ",,,",
        "  ",
        "p,u",
        "p;u;4;0",
        "p,u,NaN,0",
        "p,u,1e999",
        "p,u,4d",
        "p,u,4\n",
        "a,u,1,0,b,v,,0",
    ]
    return valid + edge_cases + malformed + valid[:5]


def _generate_point_lines(rng: random.Random) -> list[str | None]:
    labels = [rng.choice([0, 2, 2, 2]) for _ in range(120)]
    valid = [
        f"{-37.4 + rng.gauss(c / 20, 0.05):.4f},{rng.gauss(-128.6, 0.05):.4f},{c}"
        for c in labels
    ]
    edge_cases = [
        "-37.4, -1.286e2 ,02,,",
        "-37.4,-128.6,-0",
        "-37.4,-128.6,+0000000000000000000002",
    ]
    malformed = [
        None,
        "",
        ",",
        " ",
        "x,y,label",
        "1,2",
        "1,2,3,0",
        ",2,0",
        "1e999,2,0",
        "1\t,2,0",
        "1,2,2.0",
        "1,2, 2",
    ]
    return (
        valid
        + edge_cases
        + malformed
        + ["1,2,-1", "1,2,3", "1,2," + "9" * 50]
        + valid[:5]
    )


def _generate_points(rng: random.Random, dimension: int, offset: float) -> list[tuple]:
    def sample_vector(center: float) -> list[float]:
        return [
            offset + rng.gauss(center, 1),
            *(rng.gauss(center, 1) for _ in range(dimension - 1)),
        ]

    fixed_vector = [offset + 0.1, *[0.7] * (dimension - 1)]
    points = [
        (sample_vector(label / 4), label)
        for label in [0] * 60 + [-1] * 25 + [5] * 8 + [9]
    ]
    points += (
        [(fixed_vector, 2_000_000_000)] * 12
        + [(fixed_vector, -(2**31))] * 3
        + points[:4]
        + [(sample_vector(0), None), (fixed_vector, None)]
    )
    points += [
        (vector, 0) for vector in (None, [], fixed_vector[1:], [*fixed_vector, 1.0])
    ] + [(None, 77)]
    points += [([*fixed_vector[1:], value], 0) for value in INVALID_NUMBERS]
    return [(index - 3, vector, label) for index, (vector, label) in enumerate(points)]


def _generate_run_labels(rng: random.Random) -> list[tuple]:
    labels_by_run = {
        1: [0, 1, 1, None],
        2: [1, 2, 3],
        3: [-(2**31), 0],
        5: [0],
        6: [0, 1],
        99: [0, 1],
    }
    rows = [
        (rng.randrange(-3, 130), run_id, rng.choice(labels), rng.choice(TIMESTAMPS))
        for run_id, labels in labels_by_run.items()
        for _ in range(150)
    ]
    return rows + rows[:20] + [(1, 4, None, TIMESTAMPS[0])]


def _generate_doc_lines(rng: random.Random) -> list[tuple]:
    vocabulary = [
        "a",
        "a",
        "a",
        "A",
        "a.",
        "",
        "\u00e9",
        "e\u0301",
        "\U0001f331",
        "\uffee",
        "x\ty",
        "x\u00a0y",
    ]
    vocabulary += ["w" * 1000, *(f"w{index}" for index in range(25))]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(1, 15))) for _ in range(50)
    ]
    texts += [None, "", "   ", " a", "a  b  ", "\t", texts[0]]
    docs = [
        (text, rng.choice(["news", "News", "", None]), rng.choice(TIMESTAMPS))
        for text in texts
    ]
    docs += [
        (None, "silent", parse_utc("2024-12-31")),
        ("unshared words", "apart", TIMESTAMPS[0]),
    ]
    return [(index, *doc) for index, doc in enumerate(docs)]


def _documents() -> list[tuple]:
    texts = ["a b\nc", "a\r\n\r\nb\r", "\n", "\n\r", "", None]
    texts += [" a\t\U0001f331 \x0b\x85\u2028z\n\n", "a b\nc", "c\u00a0d"]
    docs = [
        (text, ["en", "EN", None][index % 3]) for index, text in enumerate(texts)
    ] + [(" \n", "mute")]
    return [(index, *doc) for index, doc in enumerate(docs)]
