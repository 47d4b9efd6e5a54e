import math

import numpy as np
import pytest

from starsift.operators.regression import (
    apply_bonferroni_correction,
    fit_grouped_ols,
    fit_grouped_ols_controlled,
    fit_grouped_trend,
    with_slope_t_test,
    standardize,
)
from tests.support import assert_rows, assert_same_rows, create_df, collect_sorted_rows

SCHEMA = "key string, x double, y double, z double"


def fit_least_squares(y, *predictors):
    """Return the first standardized coefficient and its t-statistic using matrix-form OLS."""
    y, *columns = ((v - v.mean()) / v.std() for v in (y, *predictors))
    design = np.column_stack([*columns, np.ones(len(y))])
    betas, (squared_error,), *_ = np.linalg.lstsq(design, y)
    variance = (
        squared_error
        / (len(y) - design.shape[1])
        * np.linalg.inv(design.T @ design)[0, 0]
    )
    return betas[0], betas[0] / math.sqrt(variance)


def test_grouped_ols_matches_matrix_least_squares(spark):
    rng = np.random.default_rng(3)
    groups = {key: rng.normal(size=(3, 3)) @ rng.normal(size=(3, 25)) for key in "abc"}
    rows = [(key, *row) for key, values in groups.items() for row in values.T]
    df = create_df(
        spark, SCHEMA, [*rows, ("a", None, 1.0, 1.0), ("a", 1.0, math.nan, 1.0)]
    )
    simple_df = with_slope_t_test(fit_grouped_ols(df, ["key"], "x", "y"))
    controlled_df = with_slope_t_test(
        fit_grouped_ols_controlled(df, ["key"], "x", "y", "z")
    )
    expected = [(key, *fit_least_squares(y, x)) for key, (x, y, _) in groups.items()]
    assert_rows(simple_df.select("key", "beta", "t"), expected)
    expected = [(key, *fit_least_squares(y, x, z)) for key, (x, y, z) in groups.items()]
    assert_rows(controlled_df.select("key", "beta", "t"), expected)


def test_degenerate_fits_return_null_instead_of_nan(spark):
    groups = {
        "constant x": [(0.1, y, y % 2) for y in range(49)],
        "constant y": [(x, 0.1, x % 2) for x in range(49)],
        "constant z": [(x, x % 3, 1) for x in range(9)],
        "collinear": [(x, x % 3, 3 * x) for x in range(9)],
        "perfect": [(x, -0.3 * x, x % 2) for x in range(9)],
        "no freedom": [(0, 0, 0), (1, 1, 1), (2, 2, 0)],
    }
    df = create_df(
        spark, SCHEMA, [(key, *row) for key, rows in groups.items() for row in rows]
    )
    result_df = with_slope_t_test(
        fit_grouped_ols_controlled(df, ["key"], "x", "y", "z")
    )
    expected = dict.fromkeys(groups, (None, None, None))
    expected |= {"perfect": (-1.0, None, 0.0), "no freedom": (1.0, None, None)}
    assert_rows(
        result_df.select("key", "beta", "t", "p"),
        [(k, *v) for k, v in expected.items()],
    )


def test_trend_is_invariant_to_time_offset(spark):
    def fit_trends(offset):
        rows = [
            (key, offset + n * n, float(n * key % 5))
            for key in (1, 2)
            for n in range(9)
        ]
        df = create_df(spark, "key bigint, time bigint, y double", rows)
        return fit_grouped_trend(df, "key", "time", "y", ["time"])

    assert_same_rows(fit_trends(2**62), fit_trends(0))


def test_trend_supports_full_int64_time_range(spark):
    df = create_df(
        spark,
        "key bigint, time bigint, y double",
        [(1, -(2**63), 1), (1, 2**63 - 1, 2)],
    )
    assert_rows(
        fit_grouped_trend(df, "key", "time", "y", ["time"]).select("beta"), [(1.0,)]
    )


def test_z_scores_use_population_std_and_are_null_for_constant_values(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", math.inf), (None, 1.0), *[("b", 0.1)] * 3]
    scores_df = standardize(
        create_df(spark, "key string, y double", rows), "y", "key", ["y"]
    )
    assert_rows(scores_df, [("a", 1.0, -1.0), ("a", 3.0, 1.0), *[("b", 0.1, None)] * 3])


@pytest.mark.parametrize(
    ("options", "expected"),
    [({}, [0.02, 1.0]), ({"n_tests": 1000, "cap": False}, [10.0, 750.0])],
)
def test_bonferroni_excludes_null_p_values_from_test_count(spark, options, expected):
    corrected_df = apply_bonferroni_correction(
        create_df(spark, "p double", [(0.01,), (0.75,), (None,)]), **options
    )
    assert [row[1] for row in collect_sorted_rows(corrected_df)] == [*expected, None]
