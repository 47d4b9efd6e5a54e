"""Compare plans with Python and NumPy reference implementations independent of their SQL."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict, namedtuple
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from decimal import Decimal

import numpy as np
import pytest

from starsift.plans import feeds, neighbors, ratings, samples, streams, words
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows

TABLES = generate_edge_case_tables()
Review = namedtuple("Review", "reviewer asin overall verified time text")
FIELD_TYPES = {
    "reviewerID": (str,),
    "asin": (str,),
    "overall": (int, float),
    "verified": (bool,),
    "unixReviewTime": (int,),
    "reviewText": (str,),
}


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return {
        group_key: group for group_key, group in groups.items() if group_key is not None
    }


def is_finite(number):
    return number is not None and math.isfinite(number)


def key_hash(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:15], 16)


def round2(number):
    return float(round(round(Decimal(number), 9), 2))


def compute_summary_stats(amounts):
    if not amounts:
        return 0, None, None
    return len(amounts), float(np.mean(amounts)), float(np.std(amounts))


def parse_review(line):
    try:
        fields = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    for name, types in FIELD_TYPES.items():
        if fields.get(name) is not None and type(fields[name]) not in types:
            return "mistyped"
    return Review(*map(fields.get, FIELD_TYPES))


ARCHIVE = [Review(*row[1:]) for row in TABLES["reviews"]]
FEED = [
    one
    for _, line in TABLES["review_lines"]
    if isinstance(one := parse_review(line), Review)
]
TARGETS = {asin for (asin,) in TABLES["target_items"]} - {None}
VALID_TRANSACTIONS = [
    row[1:] for row in TABLES["withdrawals"] if row[2] is not None and is_finite(row[3])
]


def tokens(review):
    pattern = r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?"""
    return re.findall(pattern, (review.text or "").lower())


# These reviews have fewer than 1,000 distinct tokens, so every token is in the vocabulary.
USABLE_REVIEWS = [
    review for review in ARCHIVE if tokens(review) and is_finite(review.overall)
]
WORD_COUNTS = Counter(token for review in USABLE_REVIEWS for token in tokens(review))


def compute_relative_frequencies(word, reviews):
    return np.array(
        [tokens(review).count(word) / len(tokens(review)) for review in reviews]
    )


def get_ratings(reviews):
    return np.array([review.overall for review in reviews])


def correlation(x, y):
    return (
        float(np.corrcoef(x, y)[0, 1]) if len(x) and np.ptp(x) and np.ptp(y) else None
    )


def beta(word, reviews):
    return correlation(
        compute_relative_frequencies(word, reviews), get_ratings(reviews)
    )


def get_latest_reviews(reviews):
    valid = [
        r for r in reviews if None not in (r.reviewer, r.asin) and is_finite(r.overall)
    ]
    oldest_first = sorted(valid, key=lambda r: (r.time is not None, r.time, r.overall))
    return list({(r.reviewer, r.asin): r for r in oldest_first}.values())


def supported(rows):
    for key, min_support in ((lambda r: r.asin, 25), (lambda r: r.reviewer, 5)):
        rows = [
            r
            for group in group_by_key(rows, key).values()
            if len(group) >= min_support
            for r in group
        ]
    return rows


def by_item(rows):
    groups = group_by_key(rows, lambda r: r.asin).items()
    return defaultdict(
        dict, {asin: {r.reviewer: r.overall for r in group} for asin, group in groups}
    )


SUPPORTED_REVIEWS = supported(get_latest_reviews(ARCHIVE))
MATRIX = by_item(SUPPORTED_REVIEWS)


def find_nearest_neighbors(matrix, item, k=50):
    sims = {}
    for other in set(matrix) - {item}:
        co_raters = list(matrix[item].keys() & matrix[other].keys())
        if len(co_raters) >= 2:
            x, y = (
                np.array([row[reviewer] for reviewer in co_raters])
                - np.mean(list(row.values()))
                for row in (matrix[item], matrix[other])
            )
            if x.any() and y.any():
                sims[other] = round2(x @ y / math.sqrt((x @ x) * (y @ y)))
    top_k = sorted(sims, key=lambda other: (-sims[other], other))[:k]
    return {other: sims[other] for other in top_k if sims[other] > 0}


def get_neighbor_ratings(matrix, sims, reviewer):
    neighbor_ratings = [
        (item, matrix[item][reviewer], sim)
        for item, sim in sims.items()
        if reviewer in matrix[item]
    ]
    return neighbor_ratings if len(neighbor_ratings) >= 2 else []


def weighted_mean(neighbor_ratings):
    _, values, sims = zip(*neighbor_ratings)
    return round2(np.average(values, weights=sims))


def iter_prediction_candidates():
    for target in TARGETS:
        sims = find_nearest_neighbors(MATRIX, target)
        for reviewer in sorted(
            {r.reviewer for r in SUPPORTED_REVIEWS} - set(MATRIX[target])
        ):
            if neighbor_ratings := get_neighbor_ratings(MATRIX, sims, reviewer):
                yield target, reviewer, neighbor_ratings


def feed_audit():
    for file_name, rows in group_by_key(
        TABLES["review_lines"], lambda row: row[0]
    ).items():
        parsed = [parse_review(line) for _, line in rows]
        valid = [record for record in parsed if isinstance(record, Review)]
        invalid_counts = parsed.count("mistyped"), parsed.count("malformed")
        missing_counts = sum(r.text is None for r in valid), sum(
            None in r[:3] for r in valid
        )
        yield file_name, len(rows), len(valid), *invalid_counts, *missing_counts, len(
            rows
        ) - len(set(rows))


def vocabulary_coverage():
    cumulative_count = 0
    for rank, word in enumerate(
        sorted(WORD_COUNTS, key=lambda w: (-WORD_COUNTS[w], w)), 1
    ):
        cumulative_count += WORD_COUNTS[word]
        n_reviews = sum(word in tokens(review) for review in USABLE_REVIEWS)
        yield word, rank, WORD_COUNTS[
            word
        ], n_reviews, cumulative_count / WORD_COUNTS.total()


def observations():
    for word in WORD_COUNTS:
        pairs = zip(
            compute_relative_frequencies(word, USABLE_REVIEWS).tolist(), USABLE_REVIEWS
        )
        for observation, n in Counter(
            (x, int(bool(r.verified)), r.overall) for x, r in pairs
        ).items():
            yield word, *observation, n


def associations_by_item():
    for item, reviews in group_by_key(USABLE_REVIEWS, lambda r: r.asin).items():
        betas = {
            word: b for word in WORD_COUNTS if (b := beta(word, reviews)) is not None
        }
        for direction, sign in (
            (("positive", -1), ("negative", 1)) if len(reviews) >= 25 else ()
        ):
            ranked = sorted((sign * round(b, 9), word) for word, b in betas.items())
            for rank, (_, word) in enumerate(ranked[:20], 1):
                yield item, direction, rank, word, betas[word]


def effects_by_year():
    dated_reviews = [review for review in USABLE_REVIEWS if review.time is not None]
    reviews_by_year = group_by_key(
        dated_reviews, lambda r: datetime.fromtimestamp(r.time, timezone.utc).year
    )
    for year, reviews in reviews_by_year.items():
        for word in WORD_COUNTS:
            mean = float(compute_relative_frequencies(word, reviews).mean())
            yield word, year, len(reviews), mean, beta(word, reviews)


def effects_within_items():
    item_groups = group_by_key(USABLE_REVIEWS, lambda r: r.asin).values()
    y = np.concatenate(
        [get_ratings(group) - get_ratings(group).mean() for group in item_groups]
    )
    dof = len(y) - len(item_groups) - 1
    for word in WORD_COUNTS:
        frequencies = [
            compute_relative_frequencies(word, group) for group in item_groups
        ]
        r = correlation(np.concatenate([x - x.mean() for x in frequencies]), y)
        yield word, r, dof, r * math.sqrt(dof / (1 - r * r))


def sampled_effects():
    sample = [
        r
        for r in USABLE_REVIEWS
        if r.reviewer is not None and key_hash(r.reviewer) % 50 == 0
    ]
    for word in WORD_COUNTS:
        yield word, len(sample), beta(word, sample), beta(word, USABLE_REVIEWS)


def text_neighbours():
    def compute_mean_frequencies(reviews):
        return np.array(
            [compute_relative_frequencies(word, reviews).mean() for word in WORD_COUNTS]
        )

    global_means = compute_mean_frequencies(
        [review for review in USABLE_REVIEWS if review.asin is not None]
    )
    profiles = {
        asin: compute_mean_frequencies(group) - global_means
        for asin, group in group_by_key(USABLE_REVIEWS, lambda r: r.asin).items()
    }
    unit_vectors = {
        item: profile / np.linalg.norm(profile) for item, profile in profiles.items()
    }
    for target in TARGETS & set(unit_vectors):
        sims = [
            (float(unit_vectors[target] @ unit_vectors[other]), other)
            for other in set(unit_vectors) - {target}
        ]
        for rank, (sim, other) in enumerate(sorted(sims, reverse=True), 1):
            if sim > 0:
                yield target, rank, other, sim


def explanations():
    for target, reviewer, neighbor_ratings in iter_prediction_candidates():
        for neighbor, rating, sim in neighbor_ratings:
            yield target, reviewer, neighbor, rating, sim, sim / sum(
                row[2] for row in neighbor_ratings
            )


def nested_predictions():
    for target, candidates in group_by_key(
        iter_prediction_candidates(), lambda row: row[0]
    ).items():
        yield target, 0, [
            {"reviewer_id": u, "prediction": weighted_mean(r)} for _, u, r in candidates
        ]


def still_open_predictions():
    feed_ratings = by_item(get_latest_reviews(FEED))
    return [
        (item, u, weighted_mean(r))
        for item, u, r in iter_prediction_candidates()
        if u not in feed_ratings[item]
    ]


def held_out_errors():
    histories = group_by_key(SUPPORTED_REVIEWS, lambda r: r.reviewer).values()
    held_out = {
        max(history, key=lambda r: (r.time is not None, r.time, r.asin))
        for history in histories
    }
    train_matrix = by_item([r for r in SUPPORTED_REVIEWS if r not in held_out])
    for k in (10, 25, 50, 100):
        sims = {
            item: find_nearest_neighbors(train_matrix, item, k)
            for item in {r.asin for r in held_out}
        }
        neighbor_ratings = {
            r: get_neighbor_ratings(train_matrix, sims[r.asin], r.reviewer)
            for r in held_out
        }
        errors = np.abs(
            [
                weighted_mean(rows) - r.overall
                for r, rows in neighbor_ratings.items()
                if rows
            ]
        )
        yield k, len(held_out), len(errors), math.sqrt(np.mean(errors**2)), float(
            errors.mean()
        )


def coverage():
    for target in TARGETS:
        n_reviewers = len(by_item(get_latest_reviews(ARCHIVE))[target])
        n_neighbors = len(find_nearest_neighbors(MATRIX, target))
        status_flags = {
            "unknown": n_reviewers == 0,
            "too_few_reviewers": n_reviewers < 25,
            "too_few_neighbors": n_neighbors < 2,
        }
        yield target, n_reviewers, len(MATRIX[target]), n_neighbors, next(
            filter(status_flags.get, status_flags), "ready"
        )


def reviewer_profiles():
    for reviewer, reviews in group_by_key(
        SUPPORTED_REVIEWS, lambda r: r.reviewer
    ).items():
        yield reviewer, len(reviews), [
            {"asin": r.asin, "rating": r.overall} for r in sorted(reviews)
        ]


def item_means():
    for item, item_ratings in by_item(get_latest_reviews(FEED)).items():
        yield item, len(item_ratings), sum(item_ratings.values()) / len(
            item_ratings
        ), len(item_ratings) >= 25


def sampler_estimates():
    number_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = [
        (file_name, *f"{line},,,".split(",")[2:4])
        for file_name, line in TABLES["withdrawal_lines"]
    ]
    valid = [
        row
        for row in parsed
        if re.fullmatch(number_pattern, row[2]) and is_finite(float(row[2]))
    ]
    for file_name, rows in group_by_key(valid, lambda row: row[0]).items():
        users = sorted({user for _, user, _ in rows}, key=key_hash)
        population_stats = compute_summary_stats(
            [float(amount) for _, _, amount in rows]
        )[1:]
        for fraction, n_buckets in ((0.02, 50), (0.005, 200)):
            hash_sample = [user for user in users if key_hash(user) % n_buckets == 0]
            for sampler, sampled_users in (
                ("exact", users[: len(users) // n_buckets]),
                ("hash", hash_sample),
            ):
                amounts = [
                    float(amount) for _, user, amount in rows if user in sampled_users
                ]
                yield file_name, fraction, sampler, *compute_summary_stats(
                    amounts
                ), *population_stats


def monthly_stats():
    panel = [row for row in VALID_TRANSACTIONS if row[0] and key_hash(row[1]) % 50 == 0]
    for month, rows in group_by_key(panel, lambda row: f"{row[0]:%Y-%m}").items():
        _, users, amounts = zip(*rows)
        yield month, len(set(users)), *compute_summary_stats(amounts), 50.0 * sum(
            amounts
        )


def first_hundred_users():
    transactions_by_user = group_by_key(VALID_TRANSACTIONS, lambda row: row[1])
    for user in sorted(transactions_by_user, key=key_hash)[:100]:
        yield user, *compute_summary_stats(
            [amount for _, _, amount in transactions_by_user[user]]
        )


EXPECTED = {
    feeds.review_feed_audit: feed_audit,
    words.top_vocabulary: vocabulary_coverage,
    words.term_observations: observations,
    words.word_associations_by_item: associations_by_item,
    words.word_effects_by_year: effects_by_year,
    words.word_effects_within_item: effects_within_items,
    words.sampled_word_effects: sampled_effects,
    neighbors.text_item_neighbors: text_neighbours,
    neighbors.explain_predictions: explanations,
    neighbors.predictions_by_item: nested_predictions,
    neighbors.still_open_predictions: still_open_predictions,
    neighbors.evaluate_predictions: held_out_errors,
    neighbors.target_coverage: coverage,
    ratings.user_profiles: reviewer_profiles,
    streams.stream_item_means: item_means,
    samples.sampler_comparison: sampler_estimates,
    samples.monthly_sample_stats: monthly_stats,
    streams.stream_fixed_size_sample: first_hundred_users,
}


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    with ThreadPoolExecutor(6) as pool:
        return {
            plan: pool.submit(lambda plan_fn: plan_fn(spark, odd_dir).toArrow(), plan)
            for plan in EXPECTED
        }


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_plan_matches_python_reference(plan, results):
    expected = list(EXPECTED[plan]())
    assert expected
    assert_rows(results[plan].result(), expected)
