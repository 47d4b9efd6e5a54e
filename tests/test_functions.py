import hashlib
import math
import re
import sys
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions.distributions import two_sided_t_pvalue
from starsift.functions.hashing import key_hash
from starsift.functions.numeric import (
    is_finite,
    month_label,
    month_start,
    round2,
    utc_year,
)
from starsift.functions.text import (
    LETTERS,
    TOKEN_PATTERN,
    count_letters,
    has_token,
    split_words,
    tokenize,
)
from starsift.session import configured
from tests.support import create_df


def evaluate(spark, expression, value_type, values):
    df = create_df(spark, f"x {value_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_tokenize_keeps_tags_and_contractions_and_drops_non_ascii(spark):
    text = "Don't buy #Fail v2.0, @Bob's café-bar: o'clock!"
    expected = "don't buy #fail v2 . 0 , @bob's caf -bar o'clo ck !".split()
    assert evaluate(spark, tokenize("x"), "string", [text, "***", None]) == [
        expected,
        [],
        None,
    ]


def test_split_words_splits_on_all_unicode_whitespace(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [f"{space}A{space}{space}b," for space in spaces]
    assert evaluate(spark, split_words("x"), "string", texts) == [["a", "b,"]] * len(
        spaces
    )
    assert evaluate(spark, split_words("x"), "string", ["a\u200bb"]) == [["a\u200bb"]]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aZ9 '#@_-.\"\n éİıΣK👍", max_size=30), min_size=20, max_size=40)
)
def test_text_functions_match_python(spark, texts):
    df = create_df(spark, "x string", [(text,) for text in texts]).withColumn(
        "low", F.lower("x")
    )
    actual_df = df.select(
        tokenize("x"), has_token("x"), split_words("x"), count_letters("low")
    )
    for text, row in zip(map(str.lower, texts), actual_df.collect(), strict=True):
        tokens = re.findall(TOKEN_PATTERN, text)
        assert tuple(row) == (
            tokens,
            bool(tokens),
            text.split(),
            [text.count(c) for c in LETTERS],
        )


def test_round2_rounds_half_to_even_despite_float_error(spark):
    values = [0.125, 0.135, 2.675, 1.005, 0.125 + 1e-13, 0.1251, -0.125, 1e300, None]
    expected = [0.12, 0.14, 2.68, 1.0, 0.12, 0.13, -0.12, 1e300, None]
    assert evaluate(spark, round2("x"), "double", values) == expected
    assert repr(evaluate(spark, round2("x"), "double", [-0.001])) == "[0.0]"


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    expected = [True, True, False, False, False, None]
    assert evaluate(spark, is_finite("x"), "double", values) == expected


@pytest.mark.parametrize("seed", [42, -1])
def test_key_hash_matches_seeded_md5_prefix(spark, seed):
    keys = ["7", "07", "", " 7", "é👍"]
    expected = [
        int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:15], 16) for key in keys
    ]
    assert evaluate(spark, key_hash("x", seed), "string", [*keys, None]) == [
        *expected,
        None,
    ]
    assert evaluate(spark, key_hash("x", seed), "bigint", [7]) == expected[:1]


def test_date_functions_ignore_session_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        timestamps = [1_546_300_799, 1_546_300_800, -1, 2**63 - 1]
        assert evaluate(spark, utc_year("x"), "bigint", timestamps) == [
            2018,
            2019,
            1969,
            None,
        ]
        month = month_label(month_start("x"))
        assert evaluate(spark, month, "timestamp_ntz", [datetime(2019, 3, 1)]) == [
            "2019-03"
        ]


def compute_p_values(spark, points):
    points_df = create_df(spark, "t double, df bigint", points)
    return [row[0] for row in points_df.select(two_sided_t_pvalue("t", "df")).collect()]


def test_p_values_match_published_critical_values(spark):
    points = [
        (12.706204736, 1),
        (-2.228138852, 10),
        (2.749995654, 30),
        (1.959963985, 10**12),
    ]
    assert compute_p_values(spark, points) == pytest.approx(
        [0.05, 0.05, 0.01, 0.05], rel=1e-8
    )


def test_p_values_match_cauchy_and_normal_closed_forms(spark):
    t_stats = [0.0, 1e-7, 0.5, 1.0, 4.0, 30.0]
    cauchy = [2 / math.pi * math.atan2(1, t) for t in t_stats]
    normal = [math.erfc(t / math.sqrt(2)) for t in t_stats]
    assert compute_p_values(spark, [(t, 1) for t in t_stats]) == pytest.approx(
        cauchy, rel=1e-12
    )
    assert compute_p_values(spark, [(t, 10**15) for t in t_stats]) == pytest.approx(
        normal, rel=1e-9, abs=0
    )


def test_p_values_are_continuous_at_approximation_threshold(spark):
    before, at, after = compute_p_values(
        spark, [(5.0, 99_999), (5.0, 100_000), (5.0, 100_001)]
    )
    assert after == pytest.approx(2 * at - before, rel=1e-9, abs=0)


def test_p_value_is_null_without_statistic_or_degrees_of_freedom(spark):
    assert compute_p_values(spark, [(None, 5), (1.0, 0), (1.0, None)]) == [None] * 3
