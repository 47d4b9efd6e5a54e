"""Mine the top collocations for each language using best-first branch and bound.

Split a phrase with count ``a`` into a prefix with count ``l`` and a suffix with count ``r``. Given
``n`` total words, the split scores floor(1000 * a * n / (l * r)). A phrase's score is the minimum
over its splits.

Since a <= r, no extension of a prefix can score above 1000 * n / l. That bound is tightest for the
first word, so phrases are extended from the rarest words first. The most frequent words are the
most expensive to count, and are extended only if they can still reach the language's top-k cutoff.

Each iteration scans the materialized tokens once. It extends the best prefixes in the frontier by
one word and verifies the best unresolved candidates. All counts stay in Spark tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.phrase_counts import (
    count_around,
    count_words,
    materialize_token_blocks,
)
from starsift.operators.relational import get_top_k_per_group
from starsift.operators.skew import join_skewed
from starsift.session import configured
from starsift.sources.scratch import (
    materialize,
    drop_scratch_tables,
    eager_shuffle_cleanup,
)

SCALE = 1000
STEP_PHRASES = 500_000
# Each iteration widens the search to prefixes whose upper bound is lower by this factor.
BAND_RATIO = 32
# Up to this rank threshold, Spark applies a partial group limit per task before the full ranking.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class PhraseRules:
    """Criteria for selecting the ``top`` phrases of each language.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is subsumed
    if it is contained in a longer candidate that has at least ``absorb_percent`` of its count.
    """

    top: int = 2000
    min_count: int = 100
    max_words: int = 5
    absorb_percent: int = 100

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.max_words - 1, self.absorb_percent) < 1:
            raise ValueError(
                f"max_words must be at least 2 and the others at least 1: {self}"
            )


def mine_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    step_phrases: int = STEP_PHRASES,
) -> DataFrame:
    """Return the top non-subsumed candidates per ``lang``, exactly matching an exhaustive count.

    Texts are ASCII-lowercased, and phrases never cross a line break or any of ``.,;:!?``.
    Output columns are ``lang``, a 1-based ``rank``, ``phrase``, and ``a, l, r, n, score`` of the
    lowest-scoring split (the earliest if tied). Ranking ties are broken by count descending, then
    phrase ascending.

    Each iteration extends at most ``step_phrases`` phrases and verifies at most as many, which
    limits the broadcast size. The rest are deferred, so this setting does not affect the result.

    A null language is treated as ``und`` and null text as empty. Texts are not truncated, and rows
    are not deduplicated. Other columns are ignored regardless of name. Empty input, or a language
    without candidates, produces no rows.
    """
    if step_phrases < 1:
        raise ValueError(f"a step must take at least one phrase, not {step_phrases}")
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks = materialize_token_blocks(docs)
        totals = materialize(blocks.groupBy("lang").agg(F.sum("n").alias("n")))
        counts = count_words(blocks, rules.min_count)
        phrase_stats, band, shortlist_size = (
            _merge_phrase_counts(counts),
            0,
            min(4 * rules.top, step_phrases),
        )
        while True:
            scored = materialize(_score_phrases(phrase_stats, totals, rules))
            top_candidates = _materialize_top_candidates(
                scored, max(shortlist_size, rules.top)
            )
            cutoffs = top_candidates.filter(f"settled AND rank = {rules.top:d}")
            cutoffs = cutoffs.selectExpr("lang", "score AS bar")
            frontier = _filter_by_cutoff(scored.filter("can_grow"), "bound", cutoffs)
            prefixes, band, has_prefixes = _select_prefixes_to_extend(
                frontier, band, rules.min_count, step_phrases
            )
            unresolved = _filter_by_cutoff(
                top_candidates.filter("NOT settled"), "score", cutoffs
            )
            unresolved = unresolved.orderBy("rank", "lang").limit(step_phrases)
            requests = materialize(
                _build_count_requests(prefixes, False).union(
                    _build_count_requests(unresolved, True)
                )
            )
            if not has_prefixes and requests.isEmpty():
                break
            stale_tables = counts, phrase_stats, scored, top_candidates, requests
            counts = count_around(blocks, requests, rules.max_words, rules.min_count)
            processed = requests.selectExpr(
                "lang", "phrase", "true AS grown", "verify AS verified"
            )
            phrase_stats = _merge_phrase_counts(counts, phrase_stats, processed)
            drop_scratch_tables(*stale_tables)
            shortlist_size = (
                shortlist_size
                if has_prefixes
                else min(4 * shortlist_size, step_phrases)
            )
    drop_scratch_tables(blocks, totals, counts, phrase_stats, scored, requests)
    return top_candidates.filter(f"settled AND rank <= {rules.top:d}").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def split_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute floor(1000 * a * n / (left * right)), exactly for up to 10 ** 17 words."""
    a, n, left, right = (count.cast("decimal(18, 0)") for count in (a, n, left, right))
    return F.call_function("div", a * n * SCALE, left * right)


def _merge_phrase_counts(counts: DataFrame, *previous_stats: DataFrame) -> DataFrame:
    """Merge new counts with previous phrase statistics and materialize the result.

    ``longer`` is the maximum count among a phrase's extensions. Checking one-word extensions is
    sufficient, because longer ones cannot be more frequent.
    """
    n_words = "size(split(phrase, ' '))"
    subphrases = F.expr(
        f"explode(array(substring_index(phrase, ' ', {n_words} - 1),"
        f" substring_index(phrase, ' ', 1 - {n_words}))) AS phrase"
    )
    stats = counts.selectExpr(
        "*", "0L AS longer", "false AS grown", "false AS verified"
    )
    extension_counts = counts.filter(f"{n_words} > 2").select(
        "lang", subphrases, F.col("a").alias("longer")
    )
    for df in (extension_counts, *previous_stats):
        stats = stats.unionByName(df, allowMissingColumns=True)
    max_aggs = (
        F.max(name).alias(name) for name in ("a", "longer", "grown", "verified")
    )
    return materialize(
        stats.groupBy("lang", "phrase").agg(*max_aggs).filter("a IS NOT NULL")
    )


def _score_phrases(
    phrase_stats: DataFrame, totals: DataFrame, rules: PhraseRules
) -> DataFrame:
    """Compute each phrase's lowest-scoring split and the upper ``bound`` on its extensions' scores.

    An uncounted subphrase is assumed to occur only within the phrase. Until a phrase is
    ``settled``, its score is therefore an upper bound and its ``contender`` flag is provisional.
    """
    counts = phrase_stats.selectExpr("array(lang, phrase) AS part", "a AS part_count")
    splits = (
        phrase_stats.withColumn("n_words", F.size(F.split("phrase", " ")))
        .withColumn("k", F.expr("explode(sequence(1, greatest(n_words - 1, 1)))"))
        .withColumn("exact", F.lit(True))
    )
    for name, index_expr in {"l": "k", "r": "k - n_words"}.items():
        parts = splits.selectExpr(
            "*", f"array(lang, substring_index(phrase, ' ', {index_expr})) AS part"
        )
        updated_columns = {
            name: F.coalesce("part_count", "a"),
            "exact": F.expr("exact AND part_count > 0"),
        }
        joined = join_skewed(parts, counts, "part", ["phrase"], "left")
        splits = joined.withColumns(updated_columns).drop("part", "part_count")
    a, n = F.col("a"), F.col("n")
    score = split_score(a, n, F.col("l"), F.col("r")).alias("score")
    return (
        join_skewed(splits, totals, "lang", ["phrase"])
        .groupBy(*phrase_stats.columns, "n_words", "n")
        .agg(
            F.min(F.struct(score, "k", "l", "r")).alias("cut"),
            F.max("l").alias("first_count"),
            F.expr("every(exact <=> true) AS exact"),
        )
        .withColumn("bound", split_score(a, n, F.col("first_count"), a))
        .selectExpr(
            *"lang phrase a cut.l cut.r n cut.score n_words first_count bound".split(),
            f"n_words > 1 AND 100 * longer < {rules.absorb_percent:d} * a AS contender",
            f"verified OR (exact AND n_words = {rules.max_words:d}) AS settled",
            f"NOT grown AND n_words < {rules.max_words:d} AS can_grow",
        )
    )


def _materialize_top_candidates(scored: DataFrame, k: int) -> DataFrame:
    """Materialize the top k ``settled`` and the top k unresolved candidates for each language."""
    order = F.desc("score"), F.desc("a"), "phrase"
    with configured(scored.sparkSession, {GROUP_LIMIT_SETTING: k}):
        return materialize(
            get_top_k_per_group(
                scored.filter("contender"), ["lang", "settled"], order, k
            )
        )


def _filter_by_cutoff(
    phrases: DataFrame, score_column: str, cutoffs: DataFrame
) -> DataFrame:
    """Drop phrases whose ``score_column`` is below their language's top-k cutoff, if it has one."""
    with_cutoffs = join_skewed(phrases, cutoffs, "lang", ["phrase"], "left")
    return with_cutoffs.filter(f"bar IS NULL OR {score_column} >= bar")


def _select_prefixes_to_extend(
    frontier: DataFrame, band: int, min_count: int, max_prefixes: int
) -> tuple[DataFrame, int, bool]:
    """Return the prefixes to extend, the next frequency band, and whether any were selected.

    Within a language, a rarer first word means a higher upper bound. Prioritizing by first-word
    count also treats languages equally regardless of corpus size.
    """
    prefix_band = F.floor(F.log(float(BAND_RATIO), F.col("first_count") / min_count))
    band_sizes = dict(frontier.groupBy(prefix_band).count().collect())
    band = max(band, min(band_sizes, default=0))
    eligible = frontier.filter(prefix_band <= band)
    n_eligible = sum(n for band_id, n in band_sizes.items() if band_id <= band)
    if n_eligible <= max_prefixes:
        return eligible, band + 1, n_eligible > 0
    (max_count,) = eligible.approxQuantile(
        "first_count", [max_prefixes / n_eligible], max_prefixes / n_eligible / 10
    )
    selected = eligible.filter(F.col("first_count") <= max_count)
    return (
        selected.orderBy("first_count", F.desc("n_words"), "lang", "phrase").limit(
            max_prefixes
        ),
        band,
        True,
    )


def _build_count_requests(phrases: DataFrame, verify: bool) -> DataFrame:
    return phrases.select("lang", "phrase", F.lit(verify).alias("verify"))
