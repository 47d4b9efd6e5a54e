import math
from itertools import permutations

import numpy as np
import pytest

from starsift.operators.matrices import to_sparse_matrix, transpose_multiply
from starsift.operators.sets import (
    MAX_BITMASK_LABELS,
    set_difference,
    compute_set_overlaps,
)
from starsift.operators.text import letter_stats, word_count
from starsift.sources.tables import SCHEMAS
from tests.support import assert_rows, create_df, collect_sorted_rows

DOCUMENTS = [(1, "Aa b"), (2, " aa,  B b "), (3, ""), (4, "é 7"), (5, None)]
SETS = [
    ("R", [0, 1, 2, 2, 3, 4, None]),
    ("S", [3, 5]),
    ("r", [4]),
    (None, [1]),
    ("T", None),
]


def test_word_count_preserves_punctuation(spark):
    counts = word_count(create_df(spark, SCHEMAS["passages"], DOCUMENTS))
    assert dict(collect_sorted_rows(counts)) == {
        "b": 3,
        "aa": 1,
        "aa,": 1,
        "é": 1,
        "7": 1,
    }


def test_letter_stats_include_documents_with_zero_occurrences(spark):
    a, b, *rest = collect_sorted_rows(
        letter_stats(create_df(spark, SCHEMAS["passages"], DOCUMENTS))
    )
    assert (a, b) == (("a", 4, 8, 4, 1.0, 1.0), ("b", 3, 5, 4, 0.75, 0.83))
    assert [row[1:] for row in rest] == [(0, 0, 4, 0.0, 0.0)] * 24


def test_squared_letter_counts_may_exceed_32_bits(spark):
    stats = letter_stats(
        create_df(spark, SCHEMAS["passages"], [(1, "z" * 100_000)] * 3)
    )
    assert collect_sorted_rows(stats)[-1] == (
        "z",
        300_000,
        3 * 10**10,
        3,
        100_000.0,
        0.0,
    )


def test_set_difference_keeps_zero_and_can_exclude_repeated_elements(spark):
    sets = create_df(spark, SCHEMAS["labelled_sets"], SETS)
    assert collect_sorted_rows(set_difference(sets)) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(set_difference(sets, only_once=True)) == [(0,), (1,)]
    assert collect_sorted_rows(set_difference(sets, left="S")) == [(5,)]


def test_set_difference_supports_string_elements(spark):
    sets = create_df(
        spark, "label string, elements array<string>", [("R", ["", "a"]), ("S", ["a"])]
    )
    assert collect_sorted_rows(set_difference(sets)) == [("",)]


def test_overlaps_include_disjoint_pairs_and_exclude_empty_sets(spark):
    overlaps = compute_set_overlaps(create_df(spark, SCHEMAS["labelled_sets"], SETS))
    assert collect_sorted_rows(overlaps) == [
        ("R", "S", 5, 1, 4),
        ("R", "r", 5, 1, 4),
        ("S", "R", 2, 1, 1),
        ("S", "r", 2, 0, 2),
        ("r", "R", 1, 1, 0),
        ("r", "S", 1, 0, 1),
    ]


@pytest.mark.parametrize("n_sets", [MAX_BITMASK_LABELS, MAX_BITMASK_LABELS + 1])
def test_overlaps_at_and_above_bitmask_limit(spark, n_sets):
    members = {f"s{n}": set(range(n, 90, n + 1)) for n in range(n_sets)}
    rows = [(label, [*elements, None]) for label, elements in members.items()] * 2
    expected = [
        (
            a,
            b,
            len(members[a]),
            len(members[a] & members[b]),
            len(members[a] - members[b]),
        )
        for a, b in permutations(members, 2)
    ]
    assert_rows(
        compute_set_overlaps(create_df(spark, SCHEMAS["labelled_sets"], rows)), expected
    )


def test_sparse_matrix_preserves_indices_and_deduplicates_cells(spark):
    rows = [("M", 0, [-0.0, None, 2.0, math.nan])] * 2 + [
        ("M", 1, [0.0]),
        ("M", 2, None),
    ]
    cells = to_sparse_matrix(create_df(spark, SCHEMAS["matrix_rows"], rows))
    assert_rows(cells, [("M", 0, 2, 2.0), ("M", 0, 3, math.nan)])


def test_transpose_multiply_matches_dense_product(spark):
    rng = np.random.default_rng(1)
    a, b = (
        rng.normal(size=(30, width)) * (rng.random((30, width)) < 0.2)
        for width in (6, 4)
    )
    rows = [
        (name, i, row)
        for name, m in (("A", a), ("B", b))
        for i, row in enumerate(m.tolist())
    ]
    cells = to_sparse_matrix(create_df(spark, SCHEMAS["matrix_rows"], rows))
    n_terms = (a != 0).T.astype(int) @ (b != 0)
    values = a.T @ b
    expected = [
        (j, k, int(n_terms[j, k]), values[j, k])
        for j, k in np.argwhere(n_terms).tolist()
    ]
    assert_rows(transpose_multiply(cells, "A", "B"), expected)
