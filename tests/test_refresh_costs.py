"""Check table scans during a neighbor refresh, since results alone do not reveal read costs."""

import json
import random
import re

from starsift.jobs import ratings
from starsift.jobs.support import RATING_COUNTS
from starsift.operators.ratings import Rules, UtilityMatrix
from starsift.operators.similarity import item_neighbors
from starsift.session import configured
from starsift.sources.store import Store
from tests.support import (
    assert_rows,
    assert_same_rows,
    create_df,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
)

REVIEWS_SCHEMA = (
    "reviewer_id string, asin string, overall double, unix_review_time bigint"
)
FIELDS = ("reviewerID", "asin", "overall", "unixReviewTime")


def test_merge_reads_new_and_replaced_ratings_in_one_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    batch_rows = [
        ("p", "A", 4, 1),
        ("p", "A", 4, 1),
        ("q", "A", 5, 1),
        ("r", "", 3, None),
    ]
    with store.commit():
        ratings.seed_ratings(
            store,
            create_df(spark, REVIEWS_SCHEMA, [("p", "A", 1, None), ("q", "A", 2, 9)]),
        )
        changes_df = ratings.merge_ratings(
            store, create_df(spark, REVIEWS_SCHEMA, batch_rows)
        )
    assert get_physical_plan(changes_df).count("FileScan") == 1
    assert_rows(
        changes_df, [("p", "A", 4.0, 1), ("p", "A", 1.0, -1), ("r", "", 3.0, 1)]
    )


def test_refresh_merges_batch_with_stored_ratings_once(spark, tmp_path):
    """Use synthetic reviews with nulls and duplicates. Targets gain support or get no new ratings."""
    rng = random.Random(6)
    thresholds = Rules(5, 2)
    output_dir = str(tmp_path / "output")
    rows_with_nulls = [
        (None, "i0", 3, 1),
        ("u0", None, 3, 1),
        ("u1", "i0", None, 9),
        ("u2", "i1", 2, None),
    ]

    def generate_duplicate_reviews(items, n_copies, timestamp):
        return [
            (f"u{rng.randrange(25)}", rng.choice(items), rng.randint(1, 5), timestamp)
        ] * n_copies

    archive_rows = [
        row
        for _ in range(60)
        for row in generate_duplicate_reviews(["i0", "i1", "i2", "quiet"], 2, 1)
    ]
    archive_rows += [(f"u{n}", "", 1 + n, 1) for n in range(4)] + rows_with_nulls
    batch_rows = [
        row
        for _ in range(70)
        for row in generate_duplicate_reviews(["i0", "i1", "", "new"], 2, 2)
    ]
    batch_rows += [("u0", "", 5, 3), *rows_with_nulls]
    targets = ["i0", "i0", "", "new", "quiet", "unknown", None]
    (feed_path := tmp_path / "feed.json").write_text(
        "\n".join(json.dumps(dict(zip(FIELDS, row))) for row in batch_rows)
    )
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": 10_000}
    ), recorded_plans() as plans:
        archive_df = create_df(spark, REVIEWS_SCHEMA, archive_rows)
        ratings.refresh_item_neighbors(
            archive_df, str(feed_path), targets, output_dir, thresholds
        )
    assert sum(bool(re.search("tables/ratings/0+2-", plan)) for plan in plans) == 1

    store = Store(spark, output_dir)
    expected_matrix = UtilityMatrix.from_reviews(
        create_df(spark, REVIEWS_SCHEMA, archive_rows + batch_rows), thresholds
    )
    assert collect_sorted_rows(store.read(ratings.NEIGHBORS))
    assert_same_rows(
        store.read(ratings.NEIGHBORS),
        item_neighbors(expected_matrix, targets).drop("n_common"),
    )
    assert_rows(
        store.read(RATING_COUNTS),
        collect_sorted_rows(expected_matrix.ratings.groupBy("asin", "rating").count()),
    )
