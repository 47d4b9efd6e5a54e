"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from starsift.llm.frames import BROADCAST_BYTES_SETTING
from starsift.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlVocabulary, classify_urls
from starsift.session import configured
from tests.support import create_df, collect_sorted_rows

SOFT_TERMS = {"bet": 2, "free": 1, "win": 2, "warez": 1, "news": -2}
VOCABULARY = UrlVocabulary(strict=["Warez", "free-money"], soft=SOFT_TERMS)


def run_url_filter(spark, urls, *columns, **options):
    urls_df = create_df(spark, "url string", [(url,) for url in urls])
    rows = collect_sorted_rows(
        classify_urls(urls_df, **options).select("url", *columns)
    )
    return {url: tuple(values) for url, *values in rows}


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.example/WAREZ": (BLOCK, ["warez"], []),
        "warez2024": (BLOCK, ["warez"], []),
        "http://a.example/?q=%77arez": (BLOCK, ["warez"], []),
        "http://softwarezone.example/éwarez": (ALLOW, [], []),
        "http://free-money.example": (BLOCK, ["free-money"], ["free"]),
        "http://bet.example/😀win": (BLOCK, [], ["bet", "win"]),
        "http://bet.example/bet/bet": (ALLOW, [], ["bet"]),
        "http://alphabet.example/winter/free": (ALLOW, [], ["free"]),
        "http://a.example/%ff"
        + "x" * 100_000
        + "/bet_win": (BLOCK, [], ["bet", "win"]),
        "http://bet.example/free": (ALLOW, [], ["bet", "free"]),
        "http://news.example/bet-win": (ALLOW, [], ["bet", "news", "win"]),
        "http://news.example/warez": (BLOCK, ["warez"], ["news"]),
        "": (ALLOW, [], []),
        None: (ALLOW, [], []),
    }
    columns = "verdict", "strict_terms", "soft_terms"
    assert run_url_filter(spark, expected, *columns, vocabulary=VOCABULARY) == expected


def test_longest_matching_rule_overrides_shorter_rules_and_vocabulary(spark):
    rules = [
        UrlRule(BLOCK, "a.example"),
        UrlRule(ALLOW, "a.example", "/ok/"),
        UrlRule(ALLOW, "b.example"),
        UrlRule(BLOCK, "b.example"),
    ]
    expected = {
        "http://www.a.example/": ("a.example/", BLOCK),
        "http://A.example/ok/warez": ("a.example/ok/", ALLOW),
        "http://aa.example/": (None, ALLOW),
        "http://b.example/": ("b.example/", BLOCK),
    }
    actual = run_url_filter(
        spark, expected, "rule", "verdict", rules=rules, vocabulary=VOCABULARY
    )
    assert actual == expected


def test_empty_vocabulary_blocks_nothing(spark):
    verdicts = run_url_filter(
        spark, ["warez"], "verdict", vocabulary=UrlVocabulary([], {})
    )
    assert verdicts == {"warez": (ALLOW,)}


def test_default_vocabulary_allows_benign_uses_of_its_terms(spark):
    benign_paths = "free-adult-education sport/track/win pharmacy/free-prescriptions essex/casino-law"
    harmful_paths = (
        "casino-bonus buy-cheap-pills free-torrent-download photo-editor-keygen"
    )
    expected = {
        f"https://a.example/{path}": (verdict,)
        for verdict, paths in ((ALLOW, benign_paths), (BLOCK, harmful_paths))
        for path in paths.split()
    }
    assert run_url_filter(spark, expected, "verdict") == expected


def test_joins_rules_table_too_large_to_broadcast(spark, as_if_large):
    rules = spark.range(100_000).selectExpr(
        "IF(id % 2 = 0, 'block', 'allow') AS verdict",
        "IF(id % 3 = 0, 'hot.example', concat('S', nullif(id, 1), '.example')) AS host",
        "IF(id % 3 = 0, concat('/', id), NULL) AS path",
    )
    expected = {
        "http://a.b.s99998.example/x": ("s99998.example/", BLOCK),
        "http://s99999.example/x": (None, ALLOW),
        "http://hot.example/12": ("hot.example/12", BLOCK),
        "http://hot.example/1234": ("hot.example/123", ALLOW),
        "http://hot.example/1": (None, ALLOW),
        **{
            f"http://www.hot.example/6/{n}": ("hot.example/6", BLOCK) for n in range(30)
        },
    }
    with configured(spark, {BROADCAST_BYTES_SETTING: 1}):
        assert (
            run_url_filter(spark, expected, "rule", "verdict", rules=rules) == expected
        )


def test_rejects_invalid_verdict_and_excessive_soft_term_weight(spark):
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], rules=[UrlRule("deny", "a.example")])
    with pytest.raises(ValueError, match="soft term"):
        UrlVocabulary([], {"bet": 4})
