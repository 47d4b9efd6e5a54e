"""Read and validate transactions from comma-separated lines with no header or quoting."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import select_without_pushdown
from starsift.functions.numeric import is_finite
from starsift.sources.lines import Paths, read_lines, stream_lines
from starsift.sources.quarantine import get_valid_rows

# Zero-based field positions in a transaction line.
RECORD_POSITION = 0
USER_POSITION = 2
AMOUNT_POSITION = 3
KEY_POSITIONS = MappingProxyType(
    {"record_key": RECORD_POSITION, "user_id": USER_POSITION}
)
TRANSACTION_SCHEMA = "record_key string, user_id string, amount double"

TOO_FEW_FIELDS = "too few fields"
BAD_AMOUNT = "amount is not a finite number"

_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def read_transactions(
    spark: SparkSession, paths: Paths, keys: Mapping[str, int] = KEY_POSITIONS
) -> DataFrame:
    """Read transactions from plain or gzipped text files, skipping invalid lines."""
    return get_valid_rows(parse_transactions(read_lines(spark, paths), keys))


def stream_transactions(
    spark: SparkSession,
    path: str,
    keys: Mapping[str, int] = KEY_POSITIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream valid transactions from files arriving in a directory."""
    return get_valid_rows(
        parse_transactions(stream_lines(spark, path, files_per_batch), keys)
    )


def parse_transactions(
    lines: DataFrame,
    keys: Mapping[str, int] = KEY_POSITIONS,
    amount_position: int = AMOUNT_POSITION,
) -> DataFrame:
    """Parse each ``line`` into key columns and ``amount``, setting ``reason`` on invalid lines.

    ``keys`` maps column names to field positions. Keys are kept verbatim, so ``7``, ``07`` and
    the empty string are all distinct. Extra fields are ignored, and other columns pass through.
    """
    positions = [*keys.values(), amount_position]
    if min(positions) < 0:
        raise ValueError(f"field positions count from 0, got {min(positions)}")
    min_fields = max(positions) + 1
    passthrough_cols = [name for name in lines.columns if name != "line"]
    raw_amount = F.get("_fields", amount_position)
    amount = F.when(raw_amount.rlike(_DECIMAL_PATTERN), raw_amount.try_cast("double"))
    reason = (
        F.when(F.size("_fields") < min_fields, TOO_FEW_FIELDS)
        .when(is_finite("amount"), None)
        .otherwise(BAD_AMOUNT)
    )
    validated_df = (
        lines.select("*", F.split("line", ",", min_fields + 1).alias("_fields"))
        .select("*", amount.alias("amount"))
        .select("*", reason.alias("reason"))
    )
    key_cols = [
        F.get("_fields", position).alias(name) for name, position in keys.items()
    ]
    invalid_line = F.expr("IF(reason IS NOT NULL, line, NULL) AS line")
    return validated_df.select(
        *passthrough_cols,
        select_without_pushdown(*key_cols, "amount", invalid_line, "reason"),
    )
