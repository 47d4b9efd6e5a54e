import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift.session import configured
from starsift.sources import lines, scratch
from starsift.sources.quarantine import InvalidLineError, quarantining
from starsift.sources.reviews import parse_reviews, read_reviews
from starsift.sources.sinks import FORMATS, write_results
from starsift.sources.tables import LINES_SCHEMA
from starsift.sources.transactions import (
    BAD_AMOUNT,
    TOO_FEW_FIELDS,
    parse_transactions,
    read_transactions,
)
from tests.support import assert_rows, create_df, collect_sorted_rows

# Synthetic lines mapped to their expected rejection reason. Most are intentionally invalid.
REVIEW_REASONS = {
    "{}": None,
    ' {"asin": "A"}\t': None,
    '{"asin": "0123", "reviewText": "true", "reviewerID": "[1]"}': None,
    '{"asin": null, "overall": null, "verified": null, "style": {}}': None,
    '{"overall": 4, "style": {"overall": "n/a"}}': None,
    '{"overall": 1e999}': None,
    '{"Overall": "x", "vote": 1, "vote": 2}': None,
    '{"reviewText": "a } b", "unixReviewTime": -9223372036854775808}': None,
    "": "malformed",
    "  ": "malformed",
    "null": "malformed",
    "17": "malformed",
    '"text"': "malformed",
    "[]": "malformed",
    '[{"asin": "A"}]': "malformed",
    '{"asin": "A"': "malformed",
    '{"style": {"a": 1}': "malformed",
    '{"reviewText": "cut }': "malformed",
    '{"asin": "A",}': "malformed",
    '{"asin": "A"} trailing': "malformed",
    '{"asin": "A"}{"asin": "B"}': "malformed",
    '{"asin": "A"},{"asin": "B"}': "malformed",
    '{"asin": "A"}]}': "malformed",
    '{"asin": "A"},{"_closes_pair": 1}]} junk': "malformed",
    '{"asin": "A"},{"_line_hash": "00"}]} junk': "malformed",
    "{'asin': 'A'}": "malformed",
    '{"overall": NaN}': "malformed",
    '{"overall": 04}': "malformed",
    '{"overall": "five", "asin": ': "malformed",
    '{"overall": "4.0"}': "mistyped overall",
    '{"overall": "NaN"}': "mistyped overall",
    '{"overall": ""}': "mistyped overall",
    '{"overall": [5]}': "mistyped overall",
    '{"overall": true}': "mistyped overall",
    '{"asin": 123}': "mistyped asin",
    '{"asin": -1e999}': "mistyped asin",
    '{"reviewerID": false}': "mistyped reviewerID",
    '{"reviewText": ["a"]}': "mistyped reviewText",
    '{"reviewText": {}}': "mistyped reviewText",
    '{"verified": 1}': "mistyped verified",
    '{"verified": "true"}': "mistyped verified",
    '{"unixReviewTime": 1.0}': "mistyped unixReviewTime",
    '{"unixReviewTime": "5"}': "mistyped unixReviewTime",
    '{"unixReviewTime": 9223372036854775808}': "mistyped unixReviewTime",
}


def create_lines_df(spark, raw_lines):
    """Create a DataFrame of lines, using each line as its own source_file for traceability."""
    return create_df(spark, LINES_SCHEMA, [(line, line) for line in raw_lines])


def test_review_lines_are_validated_without_type_coercion(spark):
    parsed_df = parse_reviews(create_lines_df(spark, REVIEW_REASONS))
    assert (
        dict(collect_sorted_rows(parsed_df.select("source_file", "reason")))
        == REVIEW_REASONS
    )


def test_review_fields_are_decoded_without_normalization(spark, tmp_path):
    line = (
        r'{"reviewText": " Café\n\"👍\"", "asin": "0123 ", "overall": 4, '
        r'"reviewerID": "u", "verified": false, "unixReviewTime": 9223372036854775807}'
    )
    (tmp_path / "one.json").write_text(line)
    reviews_df = read_reviews(spark, str(tmp_path)).drop("source_file")
    assert collect_sorted_rows(reviews_df) == [
        ("u", "0123 ", 4.0, False, 2**63 - 1, ' Café\n"👍"')
    ]


def test_amounts_must_be_finite_decimal_numbers(spark):
    valid_amounts = {
        "40": 40.0,
        " -1.5 ": -1.5,
        "+3e2": 300.0,
        ".5": 0.5,
        "7.": 7.0,
        "1E-2,more,": 0.01,
    }
    invalid_amounts = [
        "",
        " ",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "$4",
        '"4"',
        "1.2.3",
        "4d",
        "0x1",
        "٤",
    ]
    raw_lines = [f"1,t,u,{amount}" for amount in [*valid_amounts, *invalid_amounts]]
    parsed_rows = parse_transactions(
        create_lines_df(spark, [*raw_lines, "", "1,t,u", "1;t;u;4"])
    ).collect()
    assert [row.amount for row in parsed_rows[: len(valid_amounts)]] == list(
        valid_amounts.values()
    )
    expected_reasons = (
        [None] * len(valid_amounts)
        + [BAD_AMOUNT] * len(invalid_amounts)
        + [TOO_FEW_FIELDS] * 3
    )
    assert [row.reason for row in parsed_rows] == expected_reasons


def test_key_field_can_follow_amount_field(spark):
    parsed_df = parse_transactions(
        create_lines_df(spark, ["1,t,u,4,desk,x", "1,t,u,4"]), {"place": 4}
    )
    assert_rows(
        parsed_df.select("place", "reason"), [("desk", None), (None, TOO_FEW_FIELDS)]
    )
    with pytest.raises(ValueError, match="count from 0"):
        parse_transactions(parsed_df, {"place": -1})


@pytest.mark.parametrize("large_gzip", [1, lines.LARGE_GZIP_BYTES])
def test_plain_and_gzip_files_are_read_with_keys_verbatim(
    spark, tmp_path, monkeypatch, large_gzip
):
    monkeypatch.setattr(lines, "LARGE_GZIP_BYTES", large_gzip)
    (tmp_path / "a.csv").write_bytes(b"1,t,07,1\r\n2,t,,2\r\nbad")
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "b.csv.gz").write_bytes(gzip.compress(b'"3,t, 7,3\n'))
    actual = collect_sorted_rows(read_transactions(spark, str(tmp_path)))
    assert [(Path(file).name, *fields) for file, *fields in actual] == [
        ("a.csv", "1", "07", 1.0),
        ("a.csv", "2", "", 2.0),
        ("b.csv.gz", '"3', " 7", 3.0),
    ]


def test_text_and_parquet_inputs_cannot_be_mixed(spark):
    with pytest.raises(ValueError, match="either text files or Parquet"):
        lines.read_lines(spark, ["a.json", "b.parquet"])


def test_every_line_is_either_valid_or_quarantined(spark, tmp_path):
    with quarantining(
        parse_reviews(create_lines_df(spark, REVIEW_REASONS)), str(tmp_path)
    ) as valid_df:
        valid_lines = dict.fromkeys(row.source_file for row in valid_df.collect())
    quarantined_lines = dict(
        collect_sorted_rows(
            pq.read_table(tmp_path / "quarantine", columns=["line", "reason"])
        )
    )
    assert valid_lines | quarantined_lines == REVIEW_REASONS


def test_strict_mode_raises_before_writing_output(spark, tmp_path):
    parsed_df = parse_transactions(create_lines_df(spark, ["1,t,u,4", "1,t,u,n/a"]))
    with pytest.raises(InvalidLineError, match="n/a"), quarantining(
        parsed_df, str(tmp_path), True
    ):
        pass
    assert not any(tmp_path.iterdir())
    assert not parsed_df.is_cached


@pytest.mark.parametrize("file_format", FORMATS)
def test_edge_case_strings_round_trip_in_every_format(spark, tmp_path, file_format):
    texts = [
        ",",
        '"',
        "007",
        "null",
        "",
        None,
        " a ",
        "a\nb",
        "a\r\nb",
        "\\",
        '\\"',
        "#x",
        "é👍",
    ]
    rows = list(zip(texts, [2**63 - 1, None, *range(len(texts))]))
    df = create_df(spark, "token string, n bigint", rows)
    assert_rows(write_results(df, str(tmp_path), "t", file_format=file_format), rows)


def test_output_is_globally_sorted_and_rerun_overwrites_only_target_table(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for n_rows in (900, 500):
            numbers_df = spark.range(n_rows).repartition(3)
            write_results(numbers_df, str(tmp_path), "numbers", sort_by=["id"])
    part_files = sorted((tmp_path / "numbers").glob("part-*"))
    assert len(part_files) > 1
    assert [
        n for path in part_files for n in pq.read_table(path)["id"].to_pylist()
    ] == list(range(500))
    assert (tmp_path / "notes.txt").exists()


def test_write_results_does_not_overwrite_unrelated_paths(spark, tmp_path):
    (tmp_path / "json").mkdir()
    for path in (tmp_path / "json" / "mine.json", tmp_path / "csv"):
        path.write_text("kept")
        with pytest.raises(FileExistsError):
            write_results(
                spark.range(1), str(tmp_path), path.relative_to(tmp_path).parts[0]
            )
        assert path.read_text() == "kept"


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="table name"):
        write_results(spark.range(1), str(tmp_path), name)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    scratch_df = scratch.materialize(spark.range(3))
    assert collect_sorted_rows(scratch_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.starsift.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_dir(spark)
