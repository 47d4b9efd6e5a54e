import hashlib

import numpy as np
import pytest

from starsift.jobs.samples import extract_weighted_sample
from starsift.operators import priority_sampling, sampling
from starsift.operators.sample_error import (
    estimate_bootstrap_error,
    compute_bucket_estimates,
    estimate_mean_confidence_interval,
)
from starsift.operators.sampling import (
    Design,
    exact_sample_stats,
    hash_sample_stats,
    filter_by_sampled_keys,
    sample_by_key_hash,
    sample_keys_exact,
)
from tests.support import assert_rows, create_df, collect_sorted_rows

SCHEMA = "user_id string, amount double"
TRANSACTIONS = list(zip("u1 u2 u1 u3 u4 u2 u3 u4".split(), range(10, 90, 10)))
FULL_SAMPLE_DESIGN = Design("user_id", 1.0)


@pytest.mark.parametrize("fraction", [0, -0.1, 1.01, float("nan")])
def test_fractions_outside_the_unit_interval_are_rejected(fraction):
    with pytest.raises(ValueError, match="fraction"):
        Design("user_id", fraction)


def test_bucket_counts_round_down_without_floating_point_error():
    counts = [
        Design("k", fraction).n_buckets
        for fraction in (1, 0.6, 0.03, 0.02, 1 / 49, 1e-5)
    ]
    assert counts == [1, 1, 33, 50, 49, 100_000]
    with pytest.raises(ValueError, match="bucket"):
        Design("k", 0.5, bucket=2)


def test_exact_sampler_matches_worked_example(spark):
    designs = [Design("user_id", fraction) for fraction in (1, 0.5, 0.1)]
    expected = [
        ("user_id", 1.0, 4, 8, 45.0, 22.912878),
        ("user_id", 0.5, 2, 4, 30.0, 18.708287),
        ("user_id", 0.1, 0, 0, None, None),
    ]
    stats_df = exact_sample_stats(
        create_df(spark, SCHEMA, [*TRANSACTIONS, (None, 5)]), designs
    )
    assert_rows(stats_df, expected, tolerance=1e-6)


@pytest.mark.parametrize(("bucket", "mean"), [(0, 52.5), (1, 37.5)])
def test_hash_sampler_matches_worked_example(spark, bucket, mean):
    stats_df = hash_sample_stats(
        create_df(spark, SCHEMA, TRANSACTIONS), [Design("user_id", 0.5, bucket=bucket)]
    )
    assert_rows(stats_df, [("user_id", 0.5, 2, 4, mean, 21.650635)], tolerance=1e-6)


@pytest.mark.parametrize("sampler", [exact_sample_stats, hash_sample_stats])
def test_duplicate_designs_are_rejected(spark, sampler):
    with pytest.raises(ValueError, match="differ in key or fraction"):
        sampler(
            create_df(spark, SCHEMA, TRANSACTIONS),
            [FULL_SAMPLE_DESIGN, FULL_SAMPLE_DESIGN],
        )


@pytest.mark.parametrize("range_keys", [1, 40, 10_000])
def test_exact_sampler_keeps_all_rows_of_keys_with_smallest_hashes(
    spark, monkeypatch, range_keys
):
    monkeypatch.setattr(sampling, "RANGE_KEYS", range_keys)
    transactions = [(user, 1.0) for user in [*range(500), *[7] * 300, None]]
    df = create_df(spark, "user_id bigint, amount double", transactions)
    design = Design("user_id", 0.3, 5)
    expected = sorted(
        range(500), key=lambda user: hashlib.md5(b"5:%d" % user).hexdigest()
    )[:150]
    sampled_keys_df = sample_keys_exact(df, design)
    assert_rows(sampled_keys_df, [(user,) for user in expected])
    assert_rows(
        filter_by_sampled_keys(df, sampled_keys_df, design),
        [r for r in transactions if r[0] in expected],
    )


def test_buckets_partition_the_users(spark):
    df = create_df(spark, SCHEMA, [(f"u{n % 40}", n) for n in range(100)] + [(None, 1)])
    designs = [Design("user_id", 0.3, bucket=bucket) for bucket in range(3)]
    samples = [
        collect_sorted_rows(sample_by_key_hash(df, design)) for design in designs
    ]
    bucket_sizes = [
        (n, len(dict(sample)), len(sample)) for n, sample in enumerate(samples)
    ]
    assert np.sum(bucket_sizes, axis=0)[1:].tolist() == [40, 100]
    assert (
        collect_sorted_rows(
            compute_bucket_estimates(df, designs[0]).select(
                "bucket", "n_keys", "n_rows"
            )
        )
        == bucket_sizes
    )


def test_full_sample_has_no_sampling_error(spark):
    interval_df = estimate_mean_confidence_interval(
        create_df(spark, SCHEMA, TRANSACTIONS), FULL_SAMPLE_DESIGN
    )
    assert collect_sorted_rows(interval_df) == [(4, 8, 45.0, 0.0, 45.0, 45.0)]


def test_error_estimates_require_at_least_two_users(spark):
    single_user_df = create_df(spark, SCHEMA, [("u", 1), ("u", 3)])
    assert collect_sorted_rows(
        estimate_mean_confidence_interval(single_user_df, FULL_SAMPLE_DESIGN)
    ) == [(1, 2, 2.0, None, None, None)]
    assert collect_sorted_rows(
        estimate_bootstrap_error(single_user_df, FULL_SAMPLE_DESIGN)
    ) == [(1, 2.0, 1.0, None, None)]
    assert collect_sorted_rows(
        estimate_bootstrap_error(single_user_df.limit(0), FULL_SAMPLE_DESIGN)
    ) == [(0, None, None, None, None)]


@pytest.mark.parametrize("hot_rows", [1, 200])
def test_bootstrap_matches_user_level_resampling(spark, hot_rows):
    rng = np.random.default_rng(2)
    row_counts = [hot_rows, *rng.integers(1, 5, 29)]
    amounts_by_user = [
        1e6 + rng.lognormal(rng.normal(4), 0.5, n_rows) for n_rows in row_counts
    ]
    df = create_df(
        spark,
        SCHEMA,
        [(f"u{n}", x) for n, amounts in enumerate(amounts_by_user) for x in amounts],
    )
    resample_indices = rng.integers(0, 30, (8000, 30))
    resamples = [
        np.concatenate([amounts_by_user[n] for n in indices])
        for indices in resample_indices
    ]
    (actual,), all_amounts = collect_sorted_rows(
        estimate_bootstrap_error(df, FULL_SAMPLE_DESIGN)
    ), np.concatenate(amounts_by_user)
    assert actual[:3] == pytest.approx(
        (30, all_amounts.mean(), all_amounts.std()), rel=1e-9
    )
    standard_errors = np.std(
        [(amounts.mean(), amounts.std()) for amounts in resamples], axis=0
    )
    assert actual[3:] == pytest.approx(standard_errors, rel=0.12)


@pytest.mark.parametrize(
    ("fraction", "bins"), [(0.25, 1), (0.25, 4096), (1.0, 1), (0.001, 1)]
)
def test_priority_sample_includes_hot_keys_and_reweights_other_keys(
    spark, tmp_path, as_if_large, monkeypatch, fraction, bins
):
    monkeypatch.setattr(priority_sampling, "BINS_PER_DOUBLING", bins)
    row_counts = {"hot": 200, "": 2} | {f"u{n}": 1 + n % 3 for n in range(198)}
    hashes = {
        key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:15], 16) + 1
        for key in row_counts
    }
    ranked = sorted(
        ((n * 2**60 / hashes[key], key) for key, n in row_counts.items()), reverse=True
    )
    k = int(len(row_counts) * fraction)
    threshold = ranked[k][0] if k < len(ranked) else 0
    weights = {key: max(threshold / row_counts[key], 1.0) for _, key in ranked[:k]}

    rows = [(key, 2.0) for key, n in row_counts.items() for _ in range(n)]
    transactions_df = create_df(
        spark, "user_id string, amount double", [*rows, (None, 1.0), ("hot", None)]
    )
    sampled_keys_df = extract_weighted_sample(
        transactions_df, Design("user_id", fraction), str(tmp_path)
    )
    assert_rows(
        sampled_keys_df,
        [
            (key, row_counts[key], 2.0 * row_counts[key], w)
            for key, w in weights.items()
        ],
    )
    sampled_rows_df = spark.read.parquet(str(tmp_path / "sampled_rows"))
    assert_rows(
        sampled_rows_df, [(*row, weights[row[0]]) for row in rows if row[0] in weights]
    )
