"""Hash expressions for key sampling and row partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42
KEY_HASH_BITS = 60


def key_hash(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Return the first 15 hex digits of the MD5 of ``"<seed>:<key>"`` as a bigint.

    Null keys return null. Every database supports MD5, so samples are reproducible outside Spark.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, KEY_HASH_BITS // 4), 16, 10).cast("bigint")


def hash_slot(n_slots: Column | int, *columns: ColumnOrName) -> Column:
    """Hash the columns to a slot in ``[0, n_slots)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_slots)).cast("int")


def explode_slots(n_slots: Column | int) -> Column:
    """Return a generator that replicates a row once for each slot in ``[0, n_slots)``."""
    return F.explode(F.sequence(F.lit(0), (F.lit(n_slots) - 1).cast("int")))
