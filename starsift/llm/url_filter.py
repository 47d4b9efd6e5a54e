"""URL filtering: allow or block pages by explicit rules, falling back to a weighted vocabulary.

The rules table can be any size. Pages are matched to it with two joins: the first looks up rule
path lengths by host suffix, and the second looks up rules by the path prefixes of those lengths.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from pathlib import Path
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import select_without_pushdown
from starsift.llm.arrays import bind
from starsift.llm.frames import (
    SOURCE_PARTITION_COLUMN,
    with_struct_fields,
    join_findings,
    unique_column_name,
    with_source_partition,
)
from starsift.llm.text import ascii_lower, to_valid_utf8
from starsift.operators.skew import join_skewed
from starsift.sources.scratch import materialize, drop_scratch_tables

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
RULE_COLUMNS = ("verdict", "host", "path")
TERMS_FILE = Path(__file__).with_name("url_terms.tsv")
WEIGHT_LIMIT = 4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms for URL filtering.

    A URL is blocked if it contains any ``strict`` term, or if the weights of its distinct ``soft``
    terms sum to at least ``limit``. Each weight must be below the limit and may be negative. A term
    in both lists is treated as strict.
    """

    strict: Sequence[str]
    soft: Mapping[str, int]
    limit: int = WEIGHT_LIMIT

    def __post_init__(self) -> None:
        if max(self.soft.values(), default=0) >= self.limit:
            raise ValueError(
                "the limit must be positive and above the weight of every soft term"
            )

    @classmethod
    def read(
        cls, path: str | Path = TERMS_FILE, limit: int = WEIGHT_LIMIT
    ) -> "UrlVocabulary":
        """Read a local file where each line has ``strict`` or a weight, followed by terms."""
        strict, soft = [], {}
        for line in Path(path).read_text(encoding="utf-8").splitlines():
            weight, *terms = line.partition("#")[0].split() or [""]
            if weight == "strict":
                strict += terms
            else:
                soft |= {term: int(weight) for term in terms}
        return cls(strict, soft, limit)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Iterable[UrlRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Add an allow or block ``verdict`` for each ``url``, with columns that explain it.

    ``rules`` is a list, or a table of ``verdict, host, path`` in which a null path means ``/``.
    ``vocabulary`` defaults to the one bundled with this package. The added columns are:

    * ``host`` (lowercased) and ``path``. Both are empty if the URL is null or has no ``://``.
    * ``rule``: host and path of the longest matching rule, or null. Ties prefer block rules, then
      the longer host.
    * ``strict_terms``, ``soft_terms`` and the soft terms' total ``term_weight``. Terms are matched
      against the full percent-decoded, lowercased URL, and must not be adjacent to a letter.
    * ``verdict``: taken from the matching rule, or else the vocabulary. A null URL is allowed.

    URLs are never truncated. Every row is classified independently, including duplicates, and empty
    input returns no rows. Existing columns with these names are replaced; the rest are preserved.
    """
    vocabulary = vocabulary or UrlVocabulary.read()
    url = to_valid_utf8("url")
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    parsed_url = F.struct(bind(host, ascii_lower).alias("host"), path.alias("path"))
    parsed_urls = pages.select(select_without_pushdown(parsed_url.alias("document")))
    joined, rule_col = join_findings(
        pages, _match_longest_rules(parsed_urls, rules), parsed_url
    )

    terms_col = unique_column_name(joined, "_terms")
    rule, terms = F.col(rule_col), F.col(terms_col)
    is_flagged = (F.size(terms["strict"]) > 0) | (terms["weight"] >= vocabulary.limit)
    results = F.struct(
        parsed_url["host"].alias("host"),
        parsed_url["path"].alias("path"),
        rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(is_flagged, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        terms["strict"].alias("strict_terms"),
        terms["soft"].alias("soft_terms"),
        terms["weight"].alias("term_weight"),
    )
    return with_struct_fields(
        joined.withColumn(terms_col, _find_url_terms(url, vocabulary)), results
    ).drop(rule_col, terms_col)


def _materialize_rules(
    spark: SparkSession, rules: DataFrame | Iterable[UrlRule]
) -> DataFrame:
    """Materialize one ``verdict`` per ``host`` and ``path``, dropping rules with a null host."""
    if not isinstance(rules, DataFrame):
        records = [dict(zip(RULE_COLUMNS, astuple(rule))) for rule in rules]
        schema = pa.schema(dict.fromkeys(RULE_COLUMNS, pa.string()))
        rules = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    if invalid := rules.filter(
        ~F.col("verdict").isin(ALLOW, BLOCK) | F.isnull("verdict")
    ).first():
        raise ValueError(
            f"a verdict is {ALLOW!r} or {BLOCK!r}, not {invalid.verdict!r}"
        )
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit("/"))
    grouped = rules.filter("host IS NOT NULL").groupBy(
        host.alias("host"), path.alias("path")
    )
    return materialize(grouped.agg(F.max("verdict").alias("verdict")))


def _match_longest_rules(
    parsed_urls: DataFrame, rules: DataFrame | Iterable[UrlRule]
) -> DataFrame:
    """Materialize the longest matching ``rule`` and its ``verdict`` for each URL with a match."""
    rules = _materialize_rules(parsed_urls.sparkSession, rules)
    hosts = materialize(
        rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    )
    max_labels = hosts.selectExpr("max(size(split(host, '[.]')))").first()[0] or 1
    n_labels = f"least(size(split(document.host, '[.]')), {max_labels:d})"
    host_suffixes = (
        with_source_partition(parsed_urls)
        .withColumn("n_labels", F.expr(f"explode(sequence(1, {n_labels}))"))
        .withColumn("host", F.expr("substring_index(document.host, '.', -n_labels)"))
    )
    path_prefixes = (
        join_skewed(host_suffixes, hosts, "host", ["document", SOURCE_PARTITION_COLUMN])
        .withColumn("length", F.explode("lengths"))
        .filter("length <= length(document.path)")
        .selectExpr(
            "document",
            SOURCE_PARTITION_COLUMN,
            "array(host, left(document.path, length)) AS scope",
        )
    )
    scopes = rules.selectExpr(
        "array(host, path) AS scope", "concat(host, path) AS rule", "verdict"
    )
    best_matches = materialize(
        join_skewed(
            path_prefixes, scopes, "scope", ["document", SOURCE_PARTITION_COLUMN]
        )
        .groupBy("document")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                "max(struct(length(rule), verdict, length(scope[0]), rule)) AS best"
            ),
        )
        .select("document", "n", "best.rule", "best.verdict")
    )
    drop_scratch_tables(rules, hosts)
    return best_matches


def _find_url_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    """Find the distinct strict and soft terms in a URL with a single Aho-Corasick pass."""
    automaton = ahocorasick.Automaton()
    for term, weight in vocabulary.soft.items():
        automaton.add_word(term.lower(), ("soft", term.lower(), weight))
    for term in map(str.lower, vocabulary.strict):
        automaton.add_word(term, ("strict", term, 0))
    automaton.make_automaton()
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {"strict": terms_type, "soft": terms_type, "weight": pa.int32()}
    )

    def match_terms(raw_url: str) -> tuple[list[str], list[str], int]:
        padded = f" {unquote(raw_url).lower()} "
        matches = {"strict": {}, "soft": {}}
        for end, (level, term, weight) in (
            automaton.iter(padded) if len(automaton) else ()
        ):
            if not (
                padded[end - len(term)].isalpha() or padded[end + 1 : end + 2].isalpha()
            ):
                matches[level][term] = weight
        return (
            sorted(matches["strict"]),
            sorted(matches["soft"]),
            sum(matches["soft"].values()),
        )

    @F.arrow_udf("struct<strict: array<string>, soft: array<string>, weight: int>")
    def find_terms(urls: pa.Array) -> pa.Array:
        return pa.array(map(match_terms, urls.to_pylist()), result_type)

    return find_terms(url)
