"""Closed-form standardised OLS regression and t-tests per group.

With all variables standardised, a fit depends only on their correlations: ``r_xy`` between predictor
and outcome and, given a control z, ``r_xz`` and ``r_yz``. These are plain aggregates, so a group's
rows are never collected. Correlation with a constant is null, which propagates to dependent results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.distributions import two_sided_t_pvalue
from starsift.functions.numeric import is_finite
from starsift.operators.skew import with_key_stats
from starsift.sources.scratch import materialize

# A squared correlation this close to 1 counts as a perfect fit, or as collinear predictors.
NEAR_ONE = 1 - 1e-9


def standardize(
    df: DataFrame, value_col: str, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``z``, the per-key z-score using the population std; null if a key's values are all equal.

    Rows with a null key or non-finite value are dropped. ``spread_by`` names the columns used to
    salt hot keys across tasks; they should vary within a key.
    """
    std = F.when(F.min(value_col) < F.max(value_col), F.stddev_pop(value_col)).alias(
        "_std"
    )
    valid_df = df.filter(is_finite(value_col))
    stats_df = with_key_stats(
        valid_df, key, F.avg(value_col).alias("_mean"), std, spread_by=spread_by
    )
    return stats_df.select(
        *df.columns, F.expr(f"try_divide(`{value_col}` - _mean, _std) AS z")
    )


def correlation_sql(cross_product: str, sum_sq_x: str, sum_sq_y: str) -> str:
    """Build a SQL correlation from expressions for the centred cross product and sums of squares."""
    ratio = f"try_divide({cross_product}, sqrt({sum_sq_x}) * sqrt({sum_sq_y}))"
    return f"IF(abs({ratio}) > 1, signum({cross_product}), {ratio})"


def simple_fit() -> list[Column]:
    """Return ``beta, df, r_squared, tolerance`` for y on x, from the columns ``n`` and ``r_xy``."""
    return _build_fit_columns(
        beta="r_xy", df="n - 2", r_squared="r_xy * r_xy", tolerance="1D"
    )


def controlled_fit() -> list[Column]:
    """Return the ``simple_fit`` columns adjusted for a control; also requires ``r_xz`` and ``r_yz``."""
    tolerance = f"IF(r_xz * r_xz > {NEAR_ONE}D, NULL, 1 - r_xz * r_xz)"
    return _build_fit_columns(
        beta=f"(r_xy - r_xz * r_yz) / {tolerance}",
        df="n - 3",
        r_squared=f"r_yz * r_yz + pow(r_xy - r_xz * r_yz, 2) / {tolerance}",
        tolerance=tolerance,
    )


def fit_grouped_ols(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress y on x in each group, over the ``n`` rows where both are finite."""
    return _compute_correlations(df, group_cols, r_xy=(x, y)).select(
        *group_cols, "n", *simple_fit()
    )


def fit_grouped_ols_controlled(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str, control: str
) -> DataFrame:
    """Regress y on x and a control in each group; ``beta`` is the coefficient of x."""
    correlations = _compute_correlations(
        df, group_cols, r_xy=(x, y), r_xz=(x, control), r_yz=(y, control)
    )
    return correlations.select(*group_cols, "n", *controlled_fit())


def fit_grouped_trend(
    df: DataFrame, key: str, time_col: str, y: str, spread_by: Sequence[str]
) -> DataFrame:
    """Regress y on an integer time column for each key.

    Each key's earliest time is subtracted before casting to double. Epoch timestamps are so much
    larger than their differences that the fit would otherwise lose most of its precision.
    """
    valid_df = df.filter(F.col(time_col).isNotNull() & is_finite(y))
    with_start_time = with_key_stats(
        valid_df, key, F.min(time_col).alias("_first"), spread_by=spread_by
    )
    elapsed = F.expr(
        f"coalesce(double(try_subtract(`{time_col}`, _first)), double(`{time_col}`) - _first)"
    )
    return fit_grouped_ols(
        with_start_time.withColumn("_elapsed", elapsed), [key], "_elapsed", y
    )


def t_statistic() -> Column:
    """Return the coefficient's ``t`` statistic; null with no degrees of freedom or a perfect fit."""
    return F.expr(
        f"IF(df < 1 OR r_squared > {NEAR_ONE}D, NULL, "
        "beta * sqrt(df * tolerance / (1 - r_squared))) AS t"
    )


def with_slope_t_test(fits: DataFrame) -> DataFrame:
    """Add each fit's ``t`` and two-sided ``p``. For a perfect fit, t is null and p is 0."""
    is_perfect_fit = F.expr(f"beta IS NOT NULL AND df >= 1 AND r_squared > {NEAR_ONE}D")
    p_value = F.when(is_perfect_fit, 0.0).otherwise(two_sided_t_pvalue("t", "df"))
    return (
        fits.select("*", t_statistic())
        .withColumn("p", p_value)
        .drop("r_squared", "tolerance")
    )


def apply_bonferroni_correction(
    tests: DataFrame, n_tests: int | None = None, cap: bool = True
) -> DataFrame:
    """Add ``p_corrected``: ``p`` times ``n_tests``, which defaults to the count of non-null p-values."""
    if n_tests is None:
        tests = materialize(tests)
        corrected = F.col("p") * tests.agg(F.count("p")).scalar()
    else:
        corrected = F.col("p") * n_tests
    if cap:
        corrected = F.when(F.col("p").isNotNull(), F.least(corrected, F.lit(1.0)))
    return tests.withColumn("p_corrected", corrected)


def _build_fit_columns(**formulas: str) -> list[Column]:
    return [F.expr(f"{formula} AS {name}") for name, formula in formulas.items()]


def _compute_correlations(
    df: DataFrame, group_cols: Sequence[str], **pairs: tuple[str, str]
) -> DataFrame:
    def variance_sql(name: str) -> str:
        return f"IF(min(`{name}`) < max(`{name}`), var_pop(`{name}`), NULL)"

    for name in sorted({name for pair in pairs.values() for name in pair}):
        df = df.filter(is_finite(F.col(name).cast("double")))
    aggregates = [
        F.expr(
            f"{correlation_sql(f'covar_pop(`{a}`, `{b}`)', variance_sql(a), variance_sql(b))} AS {name}"
        )
        for name, (a, b) in pairs.items()
    ]
    return df.groupBy(*group_cols).agg(F.count("*").alias("n"), *aggregates)
