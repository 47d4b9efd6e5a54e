import gzip
import json

import pyarrow.parquet as pq
import pytest

from starsift import cli
from tests.odd_tables import write_tables
from tests.support import assert_rows, collect_sorted_rows
from tests.test_plans import APPROXIMATE_PLANS, EXPECTED


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a CLI command on one input file containing the given lines."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command, lines, *options):
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "lines.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        cli.main(
            [command, str(tmp_path / "in"), "--output", str(tmp_path / "out"), *options]
        )
        return tmp_path / "out"

    return run_command


def test_every_command_prints_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command, "--help"])
        assert "--output" in capsys.readouterr().out


def test_word_report(run):
    reviews = [
        {"reviewText": text, "overall": len(text)} for text in ("no", "meh", "great")
    ]
    output = run("word-report", [*map(json.dumps, reviews), "{"], "--top-words", "1")
    report = pq.read_table(output / "word_associations", columns=["direction", "word"])
    assert collect_sorted_rows(report) == [("negative", "no"), ("positive", "great")]
    assert pq.read_table(output / "quarantine")["reason"].to_pylist() == ["malformed"]


def test_predict_with_targets_file(run, tmp_path):
    ratings = [(u, item, r) for item in "ABC" for u, r in (("p", 1), ("q", 5))]
    ratings += [("new", "B", 3), ("new", "C", 3)]
    lines = [
        json.dumps({"reviewerID": u, "asin": item, "overall": r})
        for u, item, r in ratings
    ]
    (tmp_path / "targets.txt").write_text("A\nunknown\n")
    options = "--min-item-reviewers 2 --min-reviewer-items 2 --format csv --targets-file".split()
    output = run("predict", lines, *options, str(tmp_path / "targets.txt"))
    (part_file,) = (output / "predictions").glob("*.csv")
    assert part_file.read_text().split() == ["asin,reviewer_id,prediction", "A,new,3.0"]


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("exact-sample", (2, 0.5, 1, 1, 20.0, 0.0)),
        ("hash-sample", (2, 0.5, 2, 2, 20.0, 10.0)),
    ],
)
def test_samplers(run, command, expected):
    options = "--fraction 0.5 --key-position 2 --seed 42 --bucket 1".split()
    output = run(command, ["1,x,u1,10", "2,x,u2,20", "3,x,u1,30"], *options)
    assert_rows(pq.read_table(output / "sample_stats"), [expected])


def test_stream_sample_stats(run, capsys):
    run("stream-sample-stats", ["1,x,u1,10", "2,x,u2,25"], "--fraction", "1")
    assert "17.5" in capsys.readouterr().out


def test_word_count_of_text_lines(run):
    output = run("word-count", ["b A", "", "a"])
    assert collect_sorted_rows(pq.read_table(output / "word_counts")) == [
        ("a", 2),
        ("b", 1),
    ]


def test_invalid_fraction_exits_with_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("hash-sample", [], "--fraction", "2")
    assert "fraction must be in" in capsys.readouterr().err


def test_strict_mode_fails_and_reports_invalid_line(run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("exact-sample", ["1,x,u1,n/a"], "--strict")
    assert "1,x,u1,n/a" in capsys.readouterr().err


def test_runs_plan_by_name(spark, odd_dir, tmp_path):
    result = cli.run_plan(spark, "collections.set_difference", odd_dir, str(tmp_path))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        pq.read_table(tmp_path / "set_difference")
    )


def test_part_rows_option_paginates_profiles(spark, tmp_path):
    pairs = [
        (f"u{(item + n) % 100}", f"i{item}") for item in range(60) for n in range(25)
    ]
    reviews = [(n, *pair, 3.0, True, 1, "") for n, pair in enumerate(pairs)]
    data_dir = write_tables(tmp_path, {"reviews": reviews})
    output = tmp_path / "output"
    options = "--part-rows", "5", "--output", str(output)
    cli.main(["plan", "ratings.user_profile_pages", data_dir, *options])
    pages = pq.read_table(output / "result").to_pandas().query("reviewer_id == 'u30'")
    assert (sorted(pages.page), set(pages.ratings.map(len))) == ([0, 1, 2, 3, 4], {5})
    with pytest.raises(ValueError, match="cannot be cut"):
        cli.run_plan(spark, "ratings.rating_core", data_dir, str(output), part_rows=5)


def test_every_available_plan_is_tested():
    assert set(cli.find_plans().values()) == {*EXPECTED, *APPROXIMATE_PLANS}
