"""Top-k search prunes most reviewer-item pairs, so test it against exact brute-force scoring."""

import random
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

import numpy as np
import pytest

from starsift.functions.numeric import round2, round2_array
from starsift.operators import top_items
from starsift.operators.ratings import Rules, UtilityMatrix
from starsift.session import configured
from starsift.sources.scratch import materialize
from tests.support import assert_rows, create_df, recorded_costs

SCALES = [
    [1, 2, 3, 4, 5],
    [4, 5],
    [0],
    [-3, 0, 2.5],
    [4.99, 5, 5.005, 5.01],
    [1000, 1000.01],
]
# Each case is (hub size, minimum rated neighbours, recommendations per reviewer).
SEARCHES = [(0, 2, 1), (5, 2, 4), (5, 1, 2), (3, 3, 1), (99, 2, 3)]
RATINGS_SCHEMA = "reviewer_id string, asin string, rating double, n_rated bigint"
NEIGHBORS_SCHEMA = "asin string, neighbor_asin string, rank int, sim double"


def brute_force_top_items(weights, ratings, min_rated, k):
    for reviewer, item_ratings in ratings.items():
        scores = []
        for target in set(weights) - set(item_ratings):
            terms = [
                (w, Fraction(str(item_ratings[i])))
                for i, w in weights[target].items()
                if i in item_ratings
            ]
            if len(terms) >= min_rated:
                weighted_mean = sum(w * rating for w, rating in terms) / sum(
                    w for w, _ in terms
                )
                scores.append((-float(round(round(weighted_mean, 9), 2)), target))
        for rank, (negated_score, target) in enumerate(sorted(scores)[:k], 1):
            yield reviewer, rank, target, -negated_score


def draw_catalogue(seed):
    """Generate random neighbour weights (in hundredths) and ratings with IDs unique to the seed."""
    rng = random.Random(seed)
    popularity = {f"{seed}i{n:02}": rng.choice([0.05, 0.2, 0.8]) for n in range(25)}
    scale = rng.choice(SCALES)

    def sample_items():
        return [
            item
            for item, probability in popularity.items()
            if rng.random() < probability
        ]

    weights = {
        target: {
            i: rng.choice([1, 1, 2, 50, 99, 100]) for i in sample_items() if i != target
        }
        for target in rng.sample(list(popularity), 22)
    }
    reviewers = [f"{seed}u{n}" for n in range(12)]
    return weights, {
        u: {i: float(rng.choice(scale)) for i in sample_items()} for u in reviewers
    }


def found_and_expected(spark, hub_size, min_rated, k):
    rating_rows, neighbor_rows, expected = [], [], []
    for weights, ratings in map(draw_catalogue, range(80)):
        expected += brute_force_top_items(weights, ratings, min_rated, k)
        for reviewer, item_values in ratings.items():
            rating_rows += [
                (reviewer, item, rating, len(item_values))
                for item, rating in item_values.items()
            ]
        for target, item_values in weights.items():
            neighbor_rows += [
                (target, item, rank, item_values[item] / 100)
                for rank, item in enumerate(item_values, 1)
            ]
    matrix = UtilityMatrix(
        materialize(create_df(spark, RATINGS_SCHEMA, rating_rows)),
        Rules(min_rated_neighbors=min_rated),
    )
    neighbors_df = materialize(create_df(spark, NEIGHBORS_SCHEMA, neighbor_rows))
    return top_items.recommend_top_items(matrix, k, neighbors_df, hub_size), expected


@pytest.fixture(scope="module")
def searches(spark):
    with ThreadPoolExecutor(len(SEARCHES)) as pool:
        return {
            search: pool.submit(found_and_expected, spark, *search)
            for search in SEARCHES
        }


@pytest.mark.parametrize("search", SEARCHES, ids=str)
def test_search_matches_brute_force(searches, search):
    assert_rows(*searches[search].result())


def test_search_matches_brute_force_without_broadcast(spark, as_if_large):
    assert_rows(*found_and_expected(spark, hub_size=5, min_rated=2, k=6))


def test_materialized_rows_per_reviewer_do_not_grow_with_catalogue_size(
    spark, monkeypatch
):
    """Every reviewer rates the same three popular items, which are neighbours of every target."""
    sizes, row_counts = (400, 1600), []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts[-1] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(top_items, "materialize", materialize_and_count)
    for size in sizes:
        row_counts.append(0)
        base_df = spark.range(3 * size).selectExpr(
            "string(id DIV 3) AS name",
            "concat('h', id % 3) AS hub",
            "abs(hash(id)) AS luck",
            "id",
        )
        ratings_df = base_df.selectExpr("name", "hub", "double(1 + luck % 5)", "3L")
        edges_df = base_df.selectExpr(
            "name", "hub", "int(1 + id % 3)", "(1 + luck % 97) / 100"
        )
        matrix = UtilityMatrix(
            ratings_df.toDF("reviewer_id", "asin", "rating", "n_rated")
        )
        neighbors_df = edges_df.toDF("asin", "neighbor_asin", "rank", "sim")
        assert (
            top_items.recommend_top_items(matrix, 3, neighbors_df).count() == 3 * size
        )
    assert row_counts[1] / sizes[1] < 1.3 * row_counts[0] / sizes[0]


def test_search_matches_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_items, "SHELF_PLACES", 8000)
    monkeypatch.setattr(top_items, "BLOCK_RATINGS", 3000)
    assert_rows(*found_and_expected(spark, hub_size=0, min_rated=2, k=2))


def test_ratings_are_not_shuffled_once_per_neighbor_list(spark):
    """Each of the 6,000 ratings is for an item that appears in 50 neighbour lists."""
    ratings_df = spark.range(6000).selectExpr(
        "string(id DIV 20)",
        "string(id * 7 % 199)",
        "double(1 + pmod(hash(id), 5))",
        "20L",
    )
    edges_df = spark.range(199 * 50).selectExpr(
        "string(id DIV 50)",
        "string((id DIV 50 + id % 50 + 1) % 199)",
        "int(1 + id % 50)",
        "0.5D",
    )
    matrix = UtilityMatrix(ratings_df.toDF("reviewer_id", "asin", "rating", "n_rated"))
    neighbors_df = edges_df.toDF("asin", "neighbor_asin", "rank", "sim")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with recorded_costs(spark) as metrics:
            assert (
                top_items.recommend_top_items(matrix, 3, neighbors_df).count()
                == 3 * 300
            )
    assert 6000 <= metrics["rows"] < 3 * 6000


def test_numpy_rounding_matches_spark(spark):
    values = [
        0.125,
        0.135,
        4.994999999999,
        -0.001,
        2.675,
        1e6 + 0.005,
        1e6 + 0.015,
        -1e300,
        np.inf,
    ]
    rounded = (
        create_df(spark, "x double", [(x,) for x in values])
        .select("x", round2("x"))
        .collect()
    )
    assert dict(rounded) == dict(zip(values, round2_array(np.array(values))))
