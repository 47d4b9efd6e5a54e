"""Convert a stream of ratings into a changelog of each item's current ratings.

A streaming aggregate can keep the latest rating per (reviewer, item) pair, but does not emit the
replaced rating, so a stateful function tracks the pairs instead. It is called per hash bucket of
pairs, not per pair, and a batch reads and writes only the buckets that it touches.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starsift.functions.exact import ALL_TIERS, mean_from_tier_sums, tier_contribution
from starsift.functions.hashing import hash_slot
from starsift.operators.ratings import RATING_KEYS

PAIRS_PER_BUCKET = 1000
MAX_BUCKETS = 2**31 - 1
# Spark's correctness check assumes a stateful function may emit rows behind the watermark of a
# downstream aggregate. These streams have no watermark, so no row is ever late.
CHAINED_STATEFUL_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# The key columns, followed by the ordering columns. "dated" flags non-null times, because pandas
# would cast an integer column with nulls to float.
_FIELDS = {
    "reviewer_id": "string",
    "asin": "string",
    "dated": "boolean",
    "time": "bigint",
    "rating": "double",
}


def compute_rating_changes(ratings: DataFrame, expected_pairs: int) -> DataFrame:
    """Emit a row when a ``rating`` of an ``asin`` is added (``sign`` is 1) or retracted (-1).

    ``expected_pairs`` sets the bucket count and must not change across restarts. With more pairs
    the result is still exact, but each bucket update costs more.
    """
    n_buckets = min(max(math.ceil(expected_pairs / PAIRS_PER_BUCKET), 1), MAX_BUCKETS)
    state_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in _FIELDS.items()
    )
    buckets = ratings.select(
        hash_slot(n_buckets, *RATING_KEYS).alias("bucket"),
        *RATING_KEYS,
        F.isnotnull("unix_review_time").alias("dated"),
        F.coalesce("unix_review_time", F.lit(0)).alias("time"),
        "rating",
    ).groupBy("bucket")
    output_schema = "asin string, rating double, sign int"
    return buckets.applyInPandasWithState(
        _update_rating_state,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def compute_running_item_means(changes: DataFrame) -> DataFrame:
    """Compute ``n_reviewers`` and ``mean`` for each ``asin``, using fixed-size state per item.

    The sums are exact, so retracting even an extreme rating leaves no rounding error.
    """
    signed_df = changes.withColumn("signed", F.col("sign") * F.col("rating"))
    sums = {tier: F.sum(tier_contribution("signed", tier)) for tier in ALL_TIERS}
    n = F.sum("sign")
    return signed_df.groupBy("asin").agg(
        n.alias("n_reviewers"), mean_from_tier_sums(sums, n).alias("mean")
    )


def _update_rating_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_by_key = {row[:2]: row[2:] for row in zip(*state.getOption or ())}
    changes = Counter()
    for frame in frames:
        for row in zip(*(frame[name].tolist() for name in _FIELDS)):
            key, version = row[:2], row[2:]
            if version > (current := latest_by_key.get(key, ())):
                latest_by_key[key] = version
                changes[key[1], version[-1]] += 1
                if current:
                    changes[key[1], current[-1]] -= 1
    if changes:
        state.update(
            tuple(
                map(
                    list,
                    zip(*(key + version for key, version in latest_by_key.items())),
                )
            )
        )
    rows = [
        (*item_rating, 1 if n > 0 else -1)
        for item_rating, n in changes.items()
        for _ in range(abs(n))
    ]
    if rows:
        yield pd.DataFrame(rows, columns=["asin", "rating", "sign"])
