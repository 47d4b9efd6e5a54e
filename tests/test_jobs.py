"""Test incremental jobs by ingesting real files in multiple batches."""

import gzip
import json
import random
import re
from collections import defaultdict

import pytest

from starsift.jobs import intake, ratings, words
from starsift.operators.ratings import Rules, UtilityMatrix
from starsift.operators.similarity import item_neighbors
from starsift.plans import feeds_sql, inputs, neighbors_sql, ratings_sql, words_sql
from starsift.session import configured
from starsift.sources import files
from starsift.sources.quarantine import InvalidLineError
from starsift.sources.store import Store
from starsift.sources.tables import read_table, table_path
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    create_df,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
)


def write_gzip_files(directory, table):
    """Write a table of lines as gzip files, and return their paths, newest first."""
    text_by_path = defaultdict(str)
    for name, line in generate_edge_case_tables()[table]:
        text_by_path[directory / f"{name}.gz"] += f"{line}\n"
    for path, text in text_by_path.items():
        path.write_bytes(gzip.compress(text.encode()))
    return sorted(map(str, text_by_path), reverse=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def archive(spark, odd_dir):
    return read_table(spark, odd_dir, "reviews")


@pytest.mark.parametrize(
    ("load", "table", "sql"),
    [
        (intake.load_reviews, "review_lines", feeds_sql.VALID_REVIEWS),
        (intake.load_transactions, "withdrawal_lines", feeds_sql.VALID_TRANSACTIONS),
    ],
    ids=["reviews", "transactions"],
)
def test_file_load_is_idempotent(spark, odd_dir, tmp_path, output, load, table, sql):
    paths = write_gzip_files(tmp_path, table)
    for batch in (paths[:2], paths[1:], paths):
        loaded_df = load(spark, batch, output)
    assert_same_rows(loaded_df, run_sql(sql, odd_dir))
    store = Store(spark, output)
    assert store.version == 2
    assert loaded_df.count() + store.read(intake.QUARANTINED).count() == len(
        generate_edge_case_tables()[table]
    )


def test_already_loaded_files_are_not_reread(spark, tmp_path, output):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "old 100%.gz").write_bytes(gzip.compress(b"1,t,u,1"))
    intake.load_transactions(spark, str(input_dir), output)
    # Corrupt the loaded file so that any attempt to read it again fails.
    (input_dir / "old 100%.gz").write_bytes(b"not gzip")
    (input_dir / "new.csv").write_text("2,t,u,2")
    loaded_df = intake.load_transactions(spark, str(input_dir), output)
    assert collect_sorted_rows(loaded_df) == [("1", "u", 1.0), ("2", "u", 2.0)]


def test_loads_archives_with_duplicate_file_names(spark, tmp_path, output):
    for amount, (name, part) in enumerate([("a", 0), ("b", 0), ("b", 1)]):
        tables = {"withdrawal_lines": [("day.csv", f"1,t,u,{amount}")]}
        path = table_path(
            write_tables(tmp_path / name, tables, part), "withdrawal_lines"
        )
        intake.load_transactions(spark, path, output)
    loaded_df = intake.load_transactions(spark, path, output)
    assert collect_sorted_rows(loaded_df.select("amount")) == [(0.0,), (1.0,), (2.0,)]


def test_loads_all_new_files_when_max_named_files_is_exceeded(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(intake, "MAX_NAMED_FILES", 1)
    paths = write_gzip_files(tmp_path, "withdrawal_lines")
    for batch in (paths[0], paths):
        loaded_df = intake.load_transactions(spark, batch, output)
    assert_same_rows(loaded_df, run_sql(feeds_sql.VALID_TRANSACTIONS, odd_dir))


def test_strict_load_commits_nothing_on_invalid_line(spark, tmp_path, output):
    with pytest.raises(InvalidLineError):
        intake.load_reviews(
            spark, write_gzip_files(tmp_path, "review_lines"), output, strict=True
        )
    assert Store(spark, output).version == 0


def test_interrupted_upsert_leaves_table_unchanged(
    spark, odd_dir, archive, tmp_path, output
):
    def raise_interrupted(*_):
        raise InterruptedError

    paths = write_gzip_files(tmp_path, "review_lines")
    rows_before = collect_sorted_rows(
        ratings.upsert_latest_ratings(archive, paths[0], output)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_json", raise_interrupted)
        ratings.upsert_latest_ratings(archive, paths, output)
    assert (
        collect_sorted_rows(Store(spark, output).read(ratings.RATINGS)) == rows_before
    )

    merged_df = ratings.upsert_latest_ratings(archive, paths, output)
    assert_same_rows(merged_df, run_sql(ratings_sql.MERGED_RATINGS, odd_dir))


def test_word_effects_refresh_without_rereading_archive(
    odd_dir, archive, tmp_path, output
):
    paths = write_gzip_files(tmp_path, "review_lines")
    words.refresh_word_effects(archive, paths[0], output)
    for _ in range(2):
        refreshed_df = words.refresh_word_effects(archive.limit(0), paths, output)
    assert_same_rows(refreshed_df, run_sql(words_sql.WORD_EFFECT_CHANGES, odd_dir))


def test_neighbors_refresh_incrementally(spark, odd_dir, archive, tmp_path, output):
    paths = write_gzip_files(tmp_path, "review_lines")
    targets = inputs.targets(spark, odd_dir)
    ratings.refresh_item_neighbors(archive, paths[0], targets, output)
    for _ in range(2):
        refreshed_df = ratings.refresh_item_neighbors(
            archive.limit(0), paths, targets, output
        )
    assert_same_rows(refreshed_df, run_sql(neighbors_sql.NEIGHBOR_CHANGES, odd_dir))
    assert Store(spark, output).version == 3
    assert not [
        path for path in Store(spark, output).unused_paths() if "/ratings/" in path
    ]


def test_refresh_adds_newly_supported_ratings_in_three_scans_per_batch(
    spark, as_if_large, tmp_path, output
):
    rng = random.Random(4)
    thresholds = Rules(6, 3)
    targets = ["i0", "i1", "i9"]
    reviews = [("u0", "i0", 1e100, -1)] + [
        (
            f"u{rng.randrange(20)}",
            f"i{int(12 * rng.random() ** 2)}",
            rng.randint(1, 5),
            time % 90,
        )
        for time in range(220)
    ]
    reviews[150] = ("u0", "i0", 2, 100)
    schema = "reviewer_id string, asin string, overall double, unix_review_time bigint"
    archive_df = create_df(spark, schema, reviews[:60])
    field_names = "reviewerID asin overall unixReviewTime"
    for batch_end in (140, 220):
        lines = (
            json.dumps(dict(zip(field_names.split(), row)))
            for row in reviews[batch_end - 80 : batch_end]
        )
        (path := tmp_path / f"{batch_end}.json").write_text("\n".join(lines))
        untruncated_paths = configured(
            spark, {"spark.sql.maxMetadataStringLength": 10_000}
        )
        with untruncated_paths, recorded_plans() as captured_plans:
            ratings.refresh_item_neighbors(
                archive_df, str(path), targets, output, thresholds
            )
        rebuilt_matrix = UtilityMatrix.from_reviews(
            create_df(spark, schema, reviews[:batch_end]), thresholds
        )
        stored_df = Store(spark, output).read(ratings.NEIGHBORS)
        assert_same_rows(
            stored_df, item_neighbors(rebuilt_matrix, targets).drop("n_common")
        )
    assert not stored_df.isEmpty()
    assert len(re.findall("tables/ratings/0+1-", "".join(captured_plans))) == 3


def test_neighbor_refresh_rejects_changed_targets_or_thresholds(
    archive, tmp_path, output
):
    paths = write_gzip_files(tmp_path, "review_lines")
    initial_rows = collect_sorted_rows(
        ratings.refresh_item_neighbors(archive, paths, ["I0", "I1"], output)
    )
    rerun_rows = collect_sorted_rows(
        ratings.refresh_item_neighbors(archive, paths, ["I1", "I0"] * 2, output)
    )
    assert initial_rows == rerun_rows
    with pytest.raises(ValueError, match="cannot resume"):
        ratings.refresh_item_neighbors(archive, paths, ["I0", "I2"], output)
    with pytest.raises(ValueError, match="cannot resume"):
        ratings.refresh_item_neighbors(
            archive, paths, ["I0", "I1"], output, Rules(max_neighbors=3)
        )
