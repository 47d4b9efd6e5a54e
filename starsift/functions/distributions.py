"""Tail probabilities computed with the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
_ERFC = "'org.apache.commons.math3.special.Erf', 'erfc'"
_LARGE_DF = 100_000


def two_sided_t_pvalue(t_col: str, dof_col: str) -> Column:
    """Return the two-sided Student's t p-value from the t-statistic and degrees-of-freedom columns.

    The standard formula is the incomplete beta function at ``dof / (dof + t^2)``. That argument
    loses precision near 1, so small t uses the complement, and large dof uses the normalising
    transformation of Hill (1970, Algorithm 395), whose error in that range is below double
    precision. The calls use JVM reflection: evaluate this once per test, not once per observation.
    """
    t2 = f"pow(`{t_col}`, 2)"
    nu = f"double(`{dof_col}`)"
    z = f"sqrt(({nu} - 0.5D) * log1p({t2} / {nu}))"
    corrected_z = f"{z} * (1 + (pow({z}, 2) + 3) / (48 * pow({nu} - 0.5D, 2)))"
    return F.expr(f"""CASE
            WHEN {t2} IS NULL OR {nu} IS NULL OR {nu} < 1 THEN NULL
            WHEN {nu} > {_LARGE_DF} THEN double(reflect({_ERFC}, {corrected_z} / {math.sqrt(2)}D))
            WHEN {t2} < 1 THEN 1 - double(reflect({_BETA}, {t2} / ({nu} + {t2}), 0.5D, {nu} / 2))
            ELSE double(reflect({_BETA}, {nu} / ({nu} + {t2}), {nu} / 2, 0.5D))
        END""")
