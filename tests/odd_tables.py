"""Small test tables covering edge cases. All data, including malformed lines, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from starsift.sources.tables import SCHEMAS, table_path
from tests.support import create_arrow_table

Tables = dict[str, list[tuple]]

_WORDS = (
    "good bad fine app slow Café don't #fail @Bob 007 null , . ! \" ΟΔΟΣ İyi 👍".split()
)
_SEPARATORS = [" ", "  ", "\n", "\t", " ", "\u3000", "\u0085", "\x1c", "\u200b"]
_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
_JSON_NAMES = (
    "reviewerID",
    "asin",
    "overall",
    "verified",
    "unixReviewTime",
    "reviewText",
)
_INVALID_REVIEW_LINES = [
    "",
    "[]",
    "17",
    "null",
    "{",
    "{}",
    '{"overall": "4.0"}',
    '{"asin": 7}',
    "oops",
]
_AMOUNTS = [
    "40",
    " 1.5 ",
    "+3e2",
    "-.5",
    "0",
    "7.,x",
    "",
    "NaN",
    "1e999",
    "$4",
    '"1"',
    "1_0",
]


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate rows for each table, with enough ratings to pass the default support filters."""
    rng = random.Random(seed)
    review_lines = [
        _to_json_line(rng, review) for review in _generate_reviews(rng, 700)
    ] + _INVALID_REVIEW_LINES * 2
    users = ["", "7", "07", " 7", *(f"user{n}" for n in range(400)), *["hot"] * 200]
    start = datetime(2019, 1, 1)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def generate_array(choices, length_bound):
        return maybe_null(
            [
                maybe_null(rng.choice(choices))
                for _ in range(rng.randrange(length_bound))
            ]
        )

    cell_values = [0.0] * 6 + [-0.0, 1.5, -1.5, 0.1, math.nan, math.inf]
    tables = {
        "review_lines": [
            (f"reviews-{rng.randrange(3)}.json", line) for line in review_lines
        ],
        "target_items": [
            (asin,) for asin in ("I0", "I1", "I1", "I5", "I13", "i0", "", None)
        ],
        "withdrawals": [
            (
                rng.randrange(900),
                maybe_null(start + timedelta(hours=rng.randrange(2500))),
                maybe_null(rng.choice(users)),
                rng.choice([0.0, 0.1, -20.0, *_NOT_FINITE, *range(10, 400, 20)]),
            )
            for _ in range(1500)
        ],
        "withdrawal_lines": [
            (
                f"lines-{n % 3}.csv",
                f"{n},noon,{rng.choice(users)},{rng.choice(_AMOUNTS + [n] * 9)}",
            )
            for n in range(1500)
        ]
        + [
            ("broken.csv", line)
            for line in ("", "1,2,3", "1;2;3;4", "id,time,user,amount")
        ]
        + [("tiny.csv", "1,noon,only,5")],
        "passages": [(n % 30, maybe_null(_generate_text(rng))) for n in range(40)]
        + [(1, ""), (2, " \n")],
        "labelled_sets": [
            (
                maybe_null(rng.choice(["R", "R", "R", "S", "r", "R "])),
                generate_array(range(-9, 200), 12),
            )
            for _ in range(50)
        ]
        + [("R", [2**63 - 1, -(2**63)]), ("apart", [999]), ("hollow", [None])],
        "matrix_rows": [
            (label, i, generate_array(cell_values, 7))
            for label in "ABa"
            for i in range(25)
        ],
        "keyed_vectors": [
            (maybe_null(rng.choice("abcdefgA")), generate_array([0, 1, -5, 2**40], 9))
            for _ in range(25)
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return {
        "reviews": [
            (n, *review) for n, review in enumerate(_generate_reviews(rng, 900))
        ],
        **tables,
    }


def write_tables(data_dir: Path, tables: Tables, part: int = 0) -> str:
    """Write one Parquet part file per table under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), path / f"part-{part}.parquet"
        )
    return str(data_dir)


def _generate_text(rng: random.Random, frequent_word: str = "") -> str:
    words = rng.choices(
        [*_WORDS, *[frequent_word] * 6], k=rng.choice([0, 1, 3, 8, 8, 60])
    )
    return "".join(word + rng.choice(_SEPARATORS) for word in words)


def _generate_reviews(rng: random.Random, count: int) -> list[tuple]:
    reviews = []
    for _ in range(count):
        reviewer = rng.randrange(60)
        item = int(14 * rng.random() ** 1.5)
        affinity = 1.5 if (reviewer + item) % 2 else -1.5
        rating = (
            4.0
            if item == 5
            else float(min(5, max(0, round(rng.gauss(3 + affinity, 0.6)))))
        )
        review = [
            f"U{reviewer}",
            f"I{item}",
            rng.choice(_NOT_FINITE) if rng.random() < 0.03 else rating,
            rng.random() < 0.7,
            1_514_764_799
            + rng.choice([0, 1, -86_400 * 400, 86_400 * 400, -1_600_000_000]),
            _generate_text(rng, "good" if rating > 3 else "bad"),
        ]
        reviews.append(
            tuple(None if rng.random() < 0.02 else value for value in review)
        )
    return reviews + reviews[:40]


def _to_json_line(rng: random.Random, review: tuple) -> str:
    fields = {
        name: value
        for name, value in zip(_JSON_NAMES, review)
        if not (isinstance(value, float) and not math.isfinite(value))
    }
    if rng.random() < 0.2:
        fields["style"] = {"overall": "n/a"}
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)
