"""Jobs that compute amount statistics over key-based samples of transaction files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import DEFAULT_SEED
from starsift.operators import sampling
from starsift.operators.priority_sampling import priority_sample
from starsift.operators.sampling import DEFAULT_FRACTION, Design
from starsift.operators.skew import KeySplit
from starsift.sources.lines import Paths, read_lines
from starsift.sources.quarantine import quarantining
from starsift.sources.sinks import write_results
from starsift.sources.transactions import RECORD_POSITION, parse_transactions

_FIELD_PREFIX = "field_"


def make_field_design(
    key_position: int = RECORD_POSITION,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    bucket: int = 0,
) -> Design:
    """Create a sample design keyed on the field at a zero-based position in each line."""
    return Design(f"{_FIELD_PREFIX}{key_position:d}", fraction, seed, bucket)


def parse_lines_for_designs(designs: Sequence[Design], lines: DataFrame) -> DataFrame:
    """Parse transaction lines into the amount and the keys of ``make_field_design`` designs."""
    return parse_transactions(
        lines, {d.key: int(d.key.removeprefix(_FIELD_PREFIX)) for d in designs}
    )


def parse_hash_samples(designs: Sequence[Design], lines: DataFrame) -> DataFrame:
    """Like ``parse_lines_for_designs``, but keep only invalid lines and those any design samples."""
    is_sampled = F.array_contains(
        F.array(*(design.takes_row() for design in designs)), True
    )
    return parse_lines_for_designs(designs, lines).filter(
        F.col("reason").isNotNull() | is_sampled
    )


def exact_sample_stats(
    spark: SparkSession,
    paths: Paths,
    output: str,
    designs: Sequence[Design],
    strict: bool = False,
) -> DataFrame:
    """Write the mean and std of amounts over an exact fraction of the keys to ``sample_stats``."""
    with quarantining(
        parse_lines_for_designs(designs, read_lines(spark, paths)), output, strict
    ) as valid_df:
        stats_df = sampling.exact_sample_stats(valid_df, designs)
    return write_results(with_key_position(stats_df), output, "sample_stats")


def hash_sample_stats(
    spark: SparkSession,
    paths: Paths,
    output: str,
    designs: Sequence[Design],
    strict: bool = False,
) -> DataFrame:
    """Write the mean and std of amounts over the keys in one hash bucket to ``sample_stats``.

    The files are read once, and nothing outside the sample is cached or shuffled.
    """
    parsed_df = parse_hash_samples(designs, read_lines(spark, paths))
    with quarantining(parsed_df, output, strict) as valid_df:
        stats_df = sampling.hash_sample_stats(valid_df, designs)
        return write_results(with_key_position(stats_df), output, "sample_stats")


def compare_samplers(
    spark: SparkSession,
    paths: Paths,
    output: str,
    designs: Sequence[Design],
    strict: bool = False,
) -> DataFrame:
    """Write per-file population statistics and both samplers' estimates to ``sampler_comparison``."""
    with quarantining(
        parse_lines_for_designs(designs, read_lines(spark, paths)), output, strict
    ) as valid_df:
        comparison_df = sampling.compare_samplers(valid_df, designs, ["source_file"])
        return write_results(
            with_key_position(comparison_df), output, "sampler_comparison"
        )


def extract_exact_sample(df: DataFrame, design: Design, output: str) -> DataFrame:
    """Write an exact fraction of the keys to ``sampled_keys`` and their rows to ``sampled_rows``."""
    sampled_keys_df = write_results(
        sampling.sample_keys_exact(df, design), output, "sampled_keys"
    )
    return write_results(
        sampling.filter_by_sampled_keys(df, sampled_keys_df, design),
        output,
        "sampled_rows",
    )


def extract_hash_sample(df: DataFrame, design: Design, output: str) -> DataFrame:
    """Write the rows whose keys fall in one hash bucket to ``sampled_rows``."""
    return write_results(
        sampling.sample_by_key_hash(df, design), output, "sampled_rows"
    )


def extract_weighted_sample(df: DataFrame, design: Design, output: str) -> DataFrame:
    """Write priority-sampled keys to ``sampled_keys`` and their weighted rows to ``sampled_rows``.

    Returns the sampled keys.
    """
    sampled_keys_df = write_results(priority_sample(df, design), output, "sampled_keys")
    valid_df = sampling.filter_valid_rows(df, design.key)
    key_split = KeySplit.measure(sampled_keys_df, design.key, df.columns, "n_rows")
    weighted_df = key_split.join(valid_df, sampled_keys_df.select(design.key, "weight"))
    write_results(weighted_df.select(*df.columns, "weight"), output, "sampled_rows")
    return sampled_keys_df


def with_key_position(stats_df: DataFrame) -> DataFrame:
    """Replace the ``key`` column with ``key_position`` for ``make_field_design`` designs."""
    position = F.expr(f"int(replace(key, '{_FIELD_PREFIX}'))")
    return stats_df.withColumn("key", position).withColumnRenamed("key", "key_position")
