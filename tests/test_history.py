import random
from fractions import Fraction

import pytest

from starsift import cli
from starsift.jobs.ratings import read_ratings_as_of, store_rating_history
from starsift.operators.ratings import latest_ratings
from starsift.session import configured
from tests.support import (
    LARGE_INPUT_SETTINGS,
    NO_COALESCE_SETTINGS,
    assert_rows,
    assert_same_rows,
    create_df,
)

SCHEMA = "reviewer_id string, asin string, overall double, unix_review_time bigint"


def generate_reviews():
    """Generate reviews with a hot key, tied and null timestamps, and superseded outlier ratings."""
    rng = random.Random(3)
    times = [None, -(2**63), 2**63 - 1, *range(-3, 9)]
    base_rows = [
        (
            f"u{rng.randrange(9)}",
            f"i{rng.randrange(5)}",
            rng.randint(0, 50) / 10,
            rng.choice(times),
        )
        for _ in range(300)
    ]
    hot_key_rows = [("u0", "i0", float(time % 5), time) for time in range(-80, 80)]
    outlier_rows = [
        ("x", "i1", rating, time)
        for time, rating in enumerate([1e300, -3e17, 1e-30, 2.0])
    ]
    return base_rows + hot_key_rows + outlier_rows + base_rows[:20]


REVIEWS = generate_reviews()


def compute_expected_history():
    def time_sort_key(time):
        return time is not None, time or 0

    versions_by_pair = {}
    for reviewer, item, rating, time in sorted(
        REVIEWS, key=lambda row: (time_sort_key(row[3]), row[2])
    ):
        versions_by_pair.setdefault((reviewer, item), {})[time] = rating

    def compute_prior_stats(key_index, key, cutoff):
        histories = (
            [
                rating
                for time, rating in versions.items()
                if time_sort_key(time) < time_sort_key(cutoff)
            ]
            for pair, versions in versions_by_pair.items()
            if pair[key_index] == key
        )
        latest = [Fraction(history[-1]) for history in histories if history]
        return len(latest), float(sum(latest) / len(latest)) if latest else None

    for (reviewer, item), versions in versions_by_pair.items():
        end_times = [*versions][1:] + [None]
        for version, ((time, rating), end_time) in enumerate(
            zip(versions.items(), end_times), 1
        ):
            prior_stats = *compute_prior_stats(1, item, time), *compute_prior_stats(
                0, reviewer, time
            )
            yield reviewer, item, version, rating, time, end_time, *prior_stats


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    history_dir = str(tmp_path_factory.mktemp("history"))
    with configured(spark, LARGE_INPUT_SETTINGS | NO_COALESCE_SETTINGS):
        return history_dir, store_rating_history(
            create_df(spark, SCHEMA, REVIEWS), history_dir
        )


def test_history_rows_have_point_in_time_stats(stored):
    assert_rows(stored[1], list(compute_expected_history()))


@pytest.mark.parametrize("time", [-100, 0, 5, 2**63 - 1])
def test_as_of_read_matches_latest_ratings_up_to_cutoff(spark, stored, time):
    reviews_df = create_df(spark, SCHEMA, REVIEWS).filter(
        f"unix_review_time > {time} IS NOT TRUE"
    )
    assert_same_rows(
        read_ratings_as_of(spark, stored[0], time), latest_ratings(reviews_df)
    )


def test_cli_exports_ratings_as_of_time(spark, stored, tmp_path):
    cli.main(["ratings-at", stored[0], "--time", "2", "--output", str(tmp_path)])
    exported_df = spark.read.parquet(str(tmp_path / "ratings"))
    assert_same_rows(exported_df, read_ratings_as_of(spark, stored[0], 2))
