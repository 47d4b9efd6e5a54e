import random
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from starsift.operators import backtest, recommend, similarity, top_items
from starsift.operators.graph import connected_components, compute_contraction_steps
from starsift.operators.ratings import Rules, UtilityMatrix, rating_core
from starsift.operators.text_neighbors import find_text_neighbors
from starsift.plans import inputs, neighbors_sql
from starsift.sources.scratch import materialize
from tests.support import (
    assert_rows,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
)

REVIEWS_SCHEMA = (
    "reviewer_id string, asin string, overall double, unix_review_time bigint"
)
MIN_SUPPORT_RULES = Rules(min_item_reviewers=1, min_reviewer_items=1)


def build_utility_matrix(
    spark, ratings_by_item, thresholds=MIN_SUPPORT_RULES, extra_rows=()
):
    rows = [
        (user, item, r, 2)
        for item, ratings in ratings_by_item.items()
        for user, r in ratings.items()
    ]
    return UtilityMatrix.from_reviews(
        create_df(spark, REVIEWS_SCHEMA, [*rows, *extra_rows]), thresholds
    )


@pytest.fixture(scope="module")
def example(spark):
    ratings_by_item = {
        "A": {"u1": 5, "u2": 3, "u3": 1},
        "B": {"u1": 4, "u2": 3, "u3": 2, "u4": 5, "u5": 1},
        "C": {"u1": 5, "u2": 2, "u3": 2, "u4": 1},
        "D": {"u1": 1, "u2": 3, "u3": 5, "u5": 3},
        "E": {"u1": 4, "u2": 4, "u6": 4},
        "F": {"u6": 2},
    }
    ignored_rows = [
        ("u1", "A", 1, 1),
        ("u1", "A", 2, 2),
        ("u2", "A", 5, None),
        (None, "A", 5, 9),
    ]
    return build_utility_matrix(
        spark,
        ratings_by_item,
        Rules(min_item_reviewers=3, min_reviewer_items=2),
        ignored_rows,
    )


@pytest.fixture(scope="module")
def lopsided():
    """Return sparse, skewed ratings: everyone rates one item and two reviewers rate most items."""
    rng = random.Random(5)
    rating_probs = {"busiest": 0.9, "busy": 0.6} | {f"u{n}": 0.12 for n in range(40)}
    return {
        f"i{n}": {
            u: rng.randint(1, 5)
            for u, p in rating_probs.items()
            if rng.random() < p or n == 0
        }
        for n in range(40)
    }


def test_support_filters_run_once_each(example):
    expected = [
        ("A", 3, 3.0),
        ("B", 5, 3.0),
        ("C", 4, 2.5),
        ("D", 4, 3.0),
        ("E", 2, 4.0),
    ]
    assert collect_sorted_rows(example.items) == expected


def test_similarity_centers_on_overall_item_mean(example):
    result_df = similarity.compute_item_similarity(
        similarity.find_co_rated_pairs(example, ["A", "A", "a", None])
    )
    expected = [
        ("A", "B", 3, 1.0),
        ("A", "C", 3, 0.82),
        ("A", "D", 3, -1.0),
        ("A", "E", 2, None),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_predictions_require_two_rated_neighbors_and_unrated_item(example):
    assert collect_sorted_rows(
        recommend.predict_ratings(example, ["A", "unknown"])
    ) == [("A", "u4", 3.2)]
    assert collect_sorted_rows(recommend.complete_targets(example, ["A"])) == [
        ("A", "u1", 5.0, 4.45),
        ("A", "u2", 3.0, 2.55),
        ("A", "u3", 1.0, 2.0),
        ("A", "u4", None, 3.2),
    ]


def test_popular_items_exclude_rated_items_and_are_backtested_on_holdout(
    spark, example
):
    popular_df = backtest.recommend_popular_items(example, k=2)
    expected = [
        ("u3", 1, "E"),
        ("u4", 1, "D"),
        ("u4", 2, "A"),
        ("u5", 1, "C"),
        ("u5", 2, "A"),
    ]
    assert collect_sorted_rows(popular_df) == expected
    holdout_rows = [
        ("u4", "D", 5.0),
        ("u5", "A", 2.0),
        ("u5", "E", 1.0),
        ("new", "B", 1.0),
    ]
    metrics_df = backtest.backtest(
        {"popular": popular_df, "nothing": popular_df.limit(0)},
        create_df(
            spark, "reviewer_id string, asin string, rating double", holdout_rows
        ),
    )
    assert collect_sorted_rows(metrics_df) == [
        ("nothing", 0, 0, None),
        ("popular", 5, 2, 3.5),
    ]


def test_rejects_targets_passed_as_single_string(example):
    with pytest.raises(TypeError, match="one string"):
        recommend.predict_ratings(example, "['A']")


def test_constant_ratings_have_null_similarity_despite_rounding_error(spark):
    matrix = build_utility_matrix(
        spark, {"A": dict.fromkeys("xyz", 0.1), "B": {"x": 1, "y": 2, "w": 5}}
    )
    assert collect_sorted_rows(
        similarity.compute_item_similarity(similarity.find_co_rated_pairs(matrix))
    ) == [
        ("A", "B", 2, None),
        ("B", "A", 2, None),
    ]


def test_top_neighbors_have_positive_similarity_and_break_ties_by_smaller_id(spark):
    similarities = {
        "a": 1.0,
        "b": 0.0,
        "c": None,
        "d": float("nan"),
        "f": 0.5,
        "e": 0.5,
        "g": 0.9,
    }
    schema = "asin string, other_asin string, n_common bigint, sim double"
    df = create_df(
        spark, schema, [("a", other, 2, sim) for other, sim in similarities.items()]
    )
    neighbors_df = similarity.get_top_neighbors(
        similarity.filter_positive_similarities(df), 2
    )
    assert collect_sorted_rows(neighbors_df) == [
        ("a", "e", 2, 0.5, 2),
        ("a", "g", 1, 0.9, 2),
    ]


@pytest.mark.parametrize(
    ("min_co_raters", "targets", "partners"),
    [
        (2, None, None),
        (1, None, None),
        (3, ["i0", "i1", "i2", "i9"], ["i0", "i2", "i3", "i30"]),
    ],
)
def test_tiling_and_skew_handling_preserve_co_rating_sums(
    spark, lopsided, as_if_large, min_co_raters, targets, partners
):
    expected = []
    for a, b in permutations(lopsided, 2):
        co_raters = list(lopsided[a].keys() & lopsided[b].keys())
        if (
            len(co_raters) >= min_co_raters
            and a in (targets or [a])
            and b in (partners or [b])
        ):
            x, y = (
                np.array([ratings[user] for user in co_raters])
                - np.mean(list(ratings.values()))
                for ratings in (lopsided[a], lopsided[b])
            )
            expected.append((a, b, len(co_raters), x @ y, x @ x, y @ y))
    matrix = build_utility_matrix(
        spark, lopsided, replace(MIN_SUPPORT_RULES, min_co_raters=min_co_raters)
    )
    assert expected
    assert_rows(
        similarity.find_co_rated_pairs(matrix, targets, partners, tile_ratings=6),
        expected,
    )


def test_top_items_with_hubs_match_join_based_result(
    spark, lopsided, as_if_large, monkeypatch
):
    monkeypatch.setattr(top_items, "MAX_HUBS", 12)
    matrix = build_utility_matrix(
        spark, lopsided, replace(MIN_SUPPORT_RULES, max_neighbors=10)
    )
    neighbors_df = materialize(similarity.item_neighbors(matrix))
    expected = top_items.get_top_items(
        recommend.predict_missing_ratings(matrix.ratings, neighbors_df), 3
    ).toArrow()
    assert expected.num_rows > 100
    assert_same_rows(
        top_items.recommend_top_items(matrix, 3, neighbors_df, hub_size=2), expected
    )


def test_approx_neighbors_have_exact_similarities_and_are_near_optimal(spark):
    rng = np.random.default_rng(6)
    dense = {
        f"i{n}": dict(zip("abcde", rng.uniform(1, 5, 5).tolist())) for n in range(200)
    }
    sparse = {"x": {"p": 1, "q": 5}, "y": {"p": 2, "q": 4}}
    matrix = build_utility_matrix(
        spark, dense | sparse, replace(MIN_SUPPORT_RULES, max_neighbors=2)
    )
    pairs = collect_sorted_rows(
        similarity.compute_item_similarity(similarity.find_co_rated_pairs(matrix))
    )
    exact_sims = {(a, b): sim for a, b, _, sim in pairs}
    exact_total = sum(
        row[3] for row in collect_sorted_rows(similarity.item_neighbors(matrix))
    )
    approx_sims = {
        (a, b): sim
        for a, b, _, sim, _ in collect_sorted_rows(
            similarity.approx_item_neighbors(matrix)
        )
    }
    assert approx_sims.items() <= exact_sims.items()
    assert ("x", "y") in approx_sims
    assert max(Counter(a for a, _ in approx_sims).values()) == 2
    assert 0.9 * exact_total <= sum(approx_sims.values()) < exact_total


def test_approx_neighbors_sum_fewer_terms_on_sample_data(spark, data_root, monkeypatch):
    term_counts = []
    original_sums = similarity.CoRatings.sums

    def spy_on_sums(*args):
        pairs_df = materialize(original_sums(*args))
        term_counts.append(pairs_df.selectExpr("coalesce(sum(n_common), 0)").first()[0])
        return pairs_df

    monkeypatch.setattr(similarity.CoRatings, "sums", spy_on_sums)
    matrix = inputs.utility_matrix(spark, str(data_root / "sf0.1"))
    exact_total, approx_total = (
        find_neighbors(matrix).selectExpr("sum(sim)").first()[0]
        for find_neighbors in (
            similarity.item_neighbors,
            similarity.approx_item_neighbors,
        )
    )
    assert 0.9 * exact_total <= approx_total <= exact_total
    assert sum(term_counts[1:]) < 0.75 * term_counts[0]


def test_rating_core_converges_after_cascading_removals(spark):
    core = {item: dict.fromkeys(["a", "b"], 3.0) for item in "AB"}
    users = ["a", "t1", "t2", "t3", "t4"]
    chain = {f"T{n}": dict.fromkeys(users[n : n + 2], 1.0) for n in range(4)}
    matrix = build_utility_matrix(
        spark, core | chain, Rules(min_item_reviewers=2, min_reviewer_items=2)
    )
    assert_rows(
        rating_core(matrix), [(user, item, 3.0) for user in "ab" for item in "AB"]
    )


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = [(n + 1, n) for n in range(60)]
    star = [(150, n) for n in range(100, 200)]
    edges_df = create_df(spark, "a bigint, b bigint", chain * 2 + star + [(7, 7)])
    components_df = connected_components(edges_df)
    expected = [(n, 0, 61) for n in range(61)] + [
        (n, 100, 100) for n in range(100, 200)
    ]
    assert_rows(components_df.select("node", "component", "size"), expected)


def test_large_star_graphs_contract_in_two_steps(spark):
    edges_df = spark.range(20_000).selectExpr("id", "id % 8")
    assert len(compute_contraction_steps(edges_df)) == 2


def test_text_neighbors_do_not_depend_on_tiling(spark, odd_dir):
    reviews_df = inputs.load_tokenized_reviews(spark, odd_dir)
    targets = inputs.targets(spark, odd_dir)
    result_df = find_text_neighbors(reviews_df, targets, tile_cells=3000)
    assert_same_rows(result_df, run_sql(neighbors_sql.TEXT_NEIGHBORS, odd_dir))
