"""Test backtest shuffle and write volume, which correctness tests cannot detect."""

import random
from collections import Counter

from starsift.operators import top_items
from starsift.operators.backtest import recommend_popular_items
from starsift.operators.ratings import UtilityMatrix
from starsift.plans.neighbors import backtest_recommendations
from starsift.session import configured
from starsift.sources.scratch import materialize
from starsift.sources.tables import SCHEMAS
from tests.odd_tables import write_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_rows,
    create_df,
    recorded_costs,
    collect_sorted_rows,
)

RATINGS_SCHEMA = "reviewer_id string, asin string, rating double, n_rated bigint"


def test_backtest_does_not_shuffle_ratings_per_neighbor_list(spark, tmp_path):
    """Use 6,000 synthetic ratings, with each item appearing in about 40 neighbor lists."""
    rng = random.Random(3)
    pairs = [(f"u{u}", f"i{i}") for u in range(1000) for i in rng.sample(range(100), 6)]
    reviews = [
        (n, *pair, float(rng.randint(1, 5)), True, 0, None)
        for n, pair in enumerate(pairs)
    ]
    data_dir = write_tables(
        tmp_path, {**dict.fromkeys(SCHEMAS, []), "reviews": reviews}
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with recorded_costs(spark) as metrics:
            results = backtest_recommendations(spark, data_dir).toArrow()
    assert_rows(results, [("neighbors", 10_000, 0, None), ("popular", 10_000, 0, None)])
    assert metrics["rows"] < 40 * 6000


def test_search_shuffle_volume_stays_bounded_as_partition_count_grows(
    spark, monkeypatch
):
    ratings = spark.range(3000).selectExpr(
        "string(id DIV 10)",
        "string(id * 7 % 199)",
        "double(1 + pmod(hash(id), 5))",
        "10L",
    )
    edges = spark.range(199 * 50).selectExpr(
        "string(id DIV 50)",
        "string((id DIV 50 + id % 50 + 1) % 199)",
        "int(1 + id % 50)",
        "0.5D",
    )
    matrix = UtilityMatrix(ratings.toDF("reviewer_id", "asin", "rating", "n_rated"))
    neighbors = edges.toDF("asin", "neighbor_asin", "rank", "sim")
    results, rows_written = {}, {}
    for n_parts in (1, 6, 12):
        monkeypatch.setattr(top_items, "SHELF_PLACES", 10_000 // n_parts)
        monkeypatch.setattr(top_items, "BLOCK_RATINGS", 3000 // n_parts)
        with recorded_costs(spark) as metrics:
            results[n_parts] = collect_sorted_rows(
                top_items.recommend_top_items(matrix, 10, neighbors)
            )
        rows_written[n_parts] = metrics["rows"]
    assert len(results[1]) == 3000
    assert results[1] == results[6] == results[12]
    assert rows_written[6] < 1.05 * rows_written[1]
    assert rows_written[12] < 1.5 * rows_written[1]


def test_recommends_popular_items_without_shuffling_candidates(spark):
    """Include one synthetic reviewer who rated every item and one who rated all but three."""
    rng = random.Random(5)
    items = [f"i{n}" for n in range(60)]
    sizes = [60, 57, *[8] * 998]
    items_by_reviewer = {
        f"u{n}": rng.sample(items, size) for n, size in enumerate(sizes)
    }
    ratings = [
        (reviewer, item, 3.0, len(rated_items))
        for reviewer, rated_items in items_by_reviewer.items()
        for item in rated_items
    ]
    counts = Counter(item for _, item, _, _ in ratings)
    ranked_items = sorted(items, key=lambda item: (-counts[item], item))
    expected = [
        (reviewer, rank, item)
        for reviewer, rated_items in items_by_reviewer.items()
        for rank, item in enumerate(
            [item for item in ranked_items if item not in rated_items][:10], 1
        )
    ]
    ratings_df = materialize(create_df(spark, RATINGS_SCHEMA, ratings))
    with recorded_costs(spark) as metrics:
        assert_rows(recommend_popular_items(UtilityMatrix(ratings_df)), expected)
    assert metrics["rows"] < 5 * len(items_by_reviewer)
    with configured(spark, LARGE_INPUT_SETTINGS):
        assert_rows(recommend_popular_items(UtilityMatrix(ratings_df)), expected)
