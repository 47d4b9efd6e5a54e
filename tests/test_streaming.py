"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import json
import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from starsift.jobs.intake import QUARANTINED
from starsift.jobs.samples import make_field_design
from starsift.operators.ratings import Rules
from starsift.operators.sampling import Design, hash_sample_stats
from starsift.plans import streams
from starsift.session import configured
from starsift.sources.store import Store
from starsift.sources.tables import table_path
from starsift.sources.transactions import stream_transactions
from starsift.streaming import collections, reviews, transactions
from starsift.streaming.runner import Pace
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_rows,
    assert_same_rows,
    create_df,
    recorded_plans,
    collect_sorted_rows,
    run_sql,
)
from tests.test_plans import EXPECTED

STREAMING_PLANS = [plan for plan in EXPECTED if plan.__module__ == streams.__name__]
STATIC_TABLES = ("reviews", "target_items")


def run_in_three_deliveries(spark, plan, folder):
    """Run the stream once per third of the input, deleting the second commit to force a replay."""
    tables = generate_edge_case_tables()
    output_dir = folder / "output"
    write_tables(folder, {name: tables.pop(name) for name in STATIC_TABLES})
    for part in range(3):
        write_tables(
            folder, {name: rows[part::3] for name, rows in tables.items()}, part
        )
        result_df = plan(spark, str(folder), str(output_dir))
        if part == 1:
            for name in ("1", ".1.crc"):
                (output_dir / "_checkpoint" / "commits" / name).unlink()
    return result_df.toArrow()


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    plan_dirs = {plan: tmp_path_factory.mktemp("stream") for plan in STREAMING_PLANS}
    with ThreadPoolExecutor(6) as pool:
        return {
            plan: pool.submit(run_in_three_deliveries, spark, plan, path)
            for plan, path in plan_dirs.items()
        }


@pytest.mark.parametrize("plan", STREAMING_PLANS, ids=lambda plan: plan.__name__)
def test_stream_matches_batch_after_restarts_and_replay(plan, resumed, odd_dir):
    assert_same_rows(resumed[plan].result(), run_sql(EXPECTED[plan], odd_dir))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_file_atomically(input_dir, filename, text):
    """Write an input file via an atomic rename so the stream never reads a partial file."""
    staging_path = input_dir.parent / filename
    staging_path.write_text(text)
    staging_path.rename(input_dir / filename)


def test_running_statistics_are_published_after_each_batch(spark, inbox, tmp_path):
    output_dir = str(tmp_path / "output")
    trigger = Pace(interval="50 milliseconds")
    job = transactions.stream_sample_stats(
        spark, str(inbox), output_dir, [make_field_design(2, 0.5)], trigger
    )
    try:
        write_file_atomically(inbox, "1.csv", "1,x,u1,10\n2,x,u2,20\nbad\n")
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.current()) == [(2, 0.5, 1, 20.0, 0.0)]
        write_file_atomically(inbox, "2.csv", "3,x,u4,60\n")
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.current()) == [(2, 0.5, 2, 40.0, 20.0)]
    finally:
        job.query.stop()
    assert collect_sorted_rows(
        Store(spark, output_dir).read(QUARANTINED).select("line")
    ) == [("bad",)]


def test_hash_sample_stats_supports_streaming_aggregation(spark, inbox, tmp_path):
    write_file_atomically(inbox, "1.csv", "1,x,u1,10\n2,x,u2,20\n")
    write_file_atomically(inbox, "2.csv", "3,x,u4,60\n")
    stream_df = stream_transactions(spark, str(inbox), files_per_batch=1)
    writer = hash_sample_stats(stream_df, [Design("user_id", 0.5)]).writeStream.format(
        "memory"
    )
    writer.trigger(availableNow=True).start(
        outputMode="complete",
        queryName="running",
        checkpointLocation=str(tmp_path / "state"),
    ).awaitTermination()
    assert_rows(spark.table("running"), [("user_id", 0.5, 2, 2, 40.0, 20.0)])


def test_resume_rejects_changed_sample_design(spark, inbox, tmp_path):
    paths = str(inbox), str(tmp_path / "output")
    assert not collect_sorted_rows(
        transactions.stream_key_sample(spark, *paths, Design("user_id")).finish()
    )
    with pytest.raises(ValueError, match="cannot resume"):
        transactions.stream_key_sample(spark, *paths, Design("user_id", seed=1))


def test_files_are_ingested_regardless_of_modification_time(spark, inbox, tmp_path):
    paths = str(inbox), str(tmp_path / "output")
    write_file_atomically(inbox, "1.csv", "1,x,u1,10\n")
    transactions.land_transactions(spark, *paths).finish()
    write_file_atomically(inbox, "2.csv", "2,x,u2,20\n")
    os.utime(inbox / "2.csv", (0, 0))
    assert transactions.land_transactions(spark, *paths).finish().count() == 2


def test_strict_stream_fails_on_malformed_input_without_data_loss(
    spark, inbox, tmp_path
):
    write_file_atomically(inbox, "1.csv", "1,x,u1,10\n2,x,u2,n/a\n")
    paths = str(inbox), str(tmp_path / "output")
    job = transactions.land_transactions(spark, *paths, strict=True)
    with pytest.raises(StreamingQueryException, match="n/a"):
        job.finish()
    assert not collect_sorted_rows(job.current())
    assert collect_sorted_rows(
        transactions.land_transactions(spark, *paths).finish()
    ) == [("1", "u1", 10.0)]


def test_set_difference_retracts_elements_permanently(spark, tmp_path):
    paths = table_path(str(tmp_path), "labelled_sets"), str(tmp_path / "output")
    batches = [
        (("R", [0, 1]), [0, 1]),
        (("S", [1, 2]), [0]),
        (("R", [1, 2, 3]), [0, 3]),
    ]
    for part, (row, expected) in enumerate(batches):
        write_tables(tmp_path, {"labelled_sets": [row]}, part)
        difference_df = collections.stream_set_difference(spark, *paths).finish()
        assert [
            element for (element,) in collect_sorted_rows(difference_df)
        ] == expected


def test_prediction_is_inserted_updated_and_retracted(spark, inbox, tmp_path):
    schema = "reviewer_id string, asin string, overall double, unix_review_time bigint"
    history_df = create_df(
        spark, schema, [(u, i, r, 1) for i in "ABC" for u, r in (("p", 1), ("q", 5))]
    )
    thresholds = Rules(min_item_reviewers=2, min_reviewer_items=2)
    batches = [
        ({"B": 4, "C": 2}, [("A", "new", 3.0)]),
        ({"C": 1}, [("A", "new", 2.5)]),
        ({"A": 5}, []),
    ]
    for timestamp, (ratings, expected) in enumerate(batches):
        lines = (
            f'{{"reviewerID": "new", "asin": "{item}", "overall": {rating}, "unixReviewTime": {timestamp}}}\n'
            for item, rating in ratings.items()
        )
        write_file_atomically(inbox, f"{timestamp}.json", "".join(lines))
        job = reviews.stream_predictions(
            history_df, str(inbox), ["A"], str(tmp_path / "out"), thresholds
        )
        assert collect_sorted_rows(job.finish()) == expected
    with pytest.raises(ValueError, match="cannot resume"):
        reviews.stream_predictions(
            history_df, str(inbox), ["B"], str(tmp_path / "out"), thresholds
        )


def test_samples_are_empty_before_the_first_file(spark, inbox, tmp_path):
    designs = [make_field_design(2, 0.5), make_field_design(2, 0.1)]
    job = transactions.stream_sample_stats(
        spark, str(inbox), str(tmp_path / "output"), designs
    )
    assert collect_sorted_rows(job.finish()) == [
        (2, 0.1, 0, None, None),
        (2, 0.5, 0, None, None),
    ]


def make_rating_line(reviewer, item, rating, timestamp):
    fields = {
        "reviewerID": reviewer,
        "asin": item,
        "overall": rating,
        "unixReviewTime": timestamp,
    }
    return json.dumps(fields)


def test_item_mean_excludes_superseded_ratings(spark, inbox, tmp_path):
    large_timestamp = 2**62
    output_dir = str(tmp_path / "output")
    batches = [
        (
            [
                ("p", "A", 1e300, large_timestamp),
                ("q", "A", 2, None),
                ("q", "A", 1, None),
            ],
            5e299,
        ),
        (
            [
                ("p", "A", 3, large_timestamp + 1),
                ("p", "A", 4, large_timestamp),
                ("q", "A", 0, -5),
            ],
            1.5,
        ),
        ([("p", "A", 5, 0), ("q", "A", 1, -4)], 2.0),
        ([("p", "A", 2, large_timestamp + 2), ("q", "A", 1, -4)], 1.5),
    ]
    for batch_id, (ratings, expected_mean) in enumerate(batches):
        write_file_atomically(
            inbox,
            f"{batch_id}.json",
            "\n".join(["{", *(make_rating_line(*row) for row in ratings)]),
        )
        means_df = reviews.stream_item_means(spark, str(inbox), output_dir).finish()
        assert collect_sorted_rows(means_df) == [("A", 2, expected_mean, False)]
    assert collect_sorted_rows(
        Store(spark, output_dir).read(QUARANTINED).select("line")
    ) == [("{",)] * len(batches)


def test_deduplicates_across_micro_batches_when_expected_pairs_changes(
    spark, inbox, tmp_path
):
    paths = (str(inbox), str(tmp_path / "output"))
    trigger = Pace(files_per_batch=1)
    for start, expected_pairs in ((0, 1), (3, 10**9)):
        for n in range(start, start + 3):
            write_file_atomically(
                inbox,
                f"{n}.json",
                "\n".join(make_rating_line(u, "A", n, n) for u in ("p", f"q{n}")),
            )
        job = reviews.stream_item_means(
            spark, *paths, pace=trigger, expected_pairs=expected_pairs
        )
        means_df = job.finish()
    assert_rows(means_df, [("A", 7, 20 / 7, False)])


def test_state_is_sized_by_line_count_regardless_of_line_length(
    spark, inbox, tmp_path, monkeypatch
):
    """Use padded synthetic records that include duplicates, null keys and null timestamps."""
    monkeypatch.setattr(reviews, "MIN_EXPECTED_PAIRS", 1)
    ratings = [(f"u{n % 600}", "A", 1 + n // 600, n) for n in range(1200)]
    ratings += [ratings[-1], (None, "A", 5, 1), ("u0", None, 5, 1), ("u0", "", 4, None)]
    write_file_atomically(
        inbox,
        "1.json",
        "\n".join(make_rating_line(*row) + " " * 500 for row in ratings),
    )
    means_df = reviews.stream_item_means(
        spark, str(inbox), str(tmp_path / "output")
    ).finish()
    assert_rows(means_df, [("A", 600, 2.0, True), ("", 1, 4.0, False)])
    layout = json.loads((tmp_path / "output" / "_state_layout.json").read_text())
    assert len(ratings) <= layout["expected_pairs"] <= 5 * len(ratings)


def test_item_means_can_start_before_the_first_file(spark, inbox, tmp_path):
    paths = str(inbox), str(tmp_path / "output")
    assert collect_sorted_rows(reviews.stream_item_means(spark, *paths).finish()) == []
    write_file_atomically(inbox, "1.json", make_rating_line("p", "A", 3, 1))
    assert collect_sorted_rows(reviews.stream_item_means(spark, *paths).finish()) == [
        ("A", 1, 3.0, False)
    ]


def test_strict_stateful_stream_fails_on_malformed_input_without_data_loss(
    spark, inbox, tmp_path
):
    write_file_atomically(inbox, "1.json", make_rating_line("p", "A", 3, 1) + "\n[]")
    paths = str(inbox), str(tmp_path / "output")
    with pytest.raises(StreamingQueryException, match="malformed"):
        reviews.stream_latest_ratings(spark, *paths, strict=True).finish()
    assert collect_sorted_rows(
        reviews.stream_latest_ratings(spark, *paths).finish()
    ) == [("p", "A", 3.0, 1)]


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_latest_ratings,
        streams.stream_item_means,
        streams.stream_predictions,
    ],
    ids=lambda plan: plan.__name__,
)
def test_single_record_batch_does_not_scan_stored_ratings(spark, tmp_path, plan):
    input_dir = write_tables(tmp_path, generate_edge_case_tables())
    output_dir = str(tmp_path / "output")
    initial_rows = collect_sorted_rows(plan(spark, input_dir, output_dir))
    target, reviewer, _ = collect_sorted_rows(
        run_sql(EXPECTED[streams.stream_predictions], input_dir)
    )[0]
    line = make_rating_line(reviewer, target, 0.5, 2**40)
    write_tables(tmp_path, {"review_lines": [("late.json", line)]}, part=1)
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": 10_000}
    ), recorded_plans() as query_plans:
        result_df = plan(spark, input_dir, output_dir)
    scanned_tables = set(
        re.findall(r"output/(?:tables/)?([a-z]\w+)", "".join(query_plans))
    )
    assert query_plans
    assert scanned_tables <= {"neighbors"}
    assert collect_sorted_rows(result_df) != initial_rows
