import random

import pytest

from starsift.llm.frames import BROADCAST_BYTES_SETTING
from starsift.llm.line_dedup import (
    MIN_COMMON,
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from starsift.session import configured
from tests.llm import brute_force
from tests.llm.corpora import FOOTER, documents
from tests.support import assert_rows, collect_sorted_rows


def test_first_document_keeps_all_occurrences_of_duplicate_line(spark):
    first_text = f"{FOOTER}\n{FOOTER}\n123456789"
    texts = [first_text, f"new\n\t{FOOTER.upper()} \r\n123456789\n", FOOTER, None]
    expected = [first_text, "new\n123456789\n", "", None]
    assert collect_sorted_rows(drop_repeated_lines(documents(spark, texts))) == list(
        enumerate(expected)
    )


def test_bitmaps_omit_words_with_all_bits_set(spark):
    lines = ["short"] * 1000
    lines[63] = lines[640] = lines[642] = FOOTER
    bitmaps = build_keep_bitmaps(
        documents(spark, [FOOTER, "\n".join(lines), "untouched document"])
    )
    expected_words = [{"skip": 0, "bits": 2**63 - 1}, {"skip": 9, "bits": ~0b101}]
    assert collect_sorted_rows(bitmaps.select("document.doc_id", "keep")) == [
        (1, expected_words)
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 1])
def test_dedup_of_skewed_lines_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)
    line_pool = [
        *(f"line number {n}" for n in range(2000)),
        *[FOOTER] * 1000,
        "",
        "É short",
    ]
    doc_ids = [None, None, 3, 3, *range(40)]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.choice([1, 64, 65, 200]))))
        for i in doc_ids
    ]
    rows.append((None, "only without an id\n" * 2 * MIN_COMMON))
    assert sum(text.count(FOOTER) for _, text in rows) > 5 * MIN_COMMON
    docs = documents(spark, rows).repartition(5)
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result_df = apply_bitmaps(docs, build_keep_bitmaps(docs)).drop("text")
        assert_rows(result_df, list(brute_force.remove_repeated_lines(rows)))
