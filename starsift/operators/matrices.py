"""Labeled matrices, read as dense ``(label, i, cells)`` rows and processed in sparse COO format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numeric import is_finite


def to_sparse_matrix(rows: DataFrame) -> DataFrame:
    """Return ``label, i, j, value`` for each non-null, non-zero entry, with zero-based ``j``.

    Duplicate rows count once. Zeros are filtered out before deduplication, so only non-zero entries
    are shuffled.
    """
    entries = rows.selectExpr("label", "i", "posexplode(cells) AS (j, value)")
    return entries.filter("value != 0").distinct()


def transpose_multiply(entries: DataFrame, left: str, right: str) -> DataFrame:
    """Multiply the transpose of the matrix labeled ``left`` by the matrix labeled ``right``.

    Returns ``j, k, n_terms, value`` for each column pair with finite entries in a common row. The
    cost per row is bounded by the matrix widths, and terms are partially summed before the shuffle.
    """
    finite = entries.filter(is_finite("value"))
    a = finite.filter(F.col("label") == left).selectExpr("i", "j", "value AS a")
    b = finite.filter(F.col("label") == right).selectExpr("i", "j AS k", "value AS b")
    terms = a.join(b, "i").groupBy("j", "k")
    return terms.agg(F.count("*").alias("n_terms"), F.expr("sum(a * b) AS value"))
