import pytest

import corpus_pipeline
from starsift.llm.tables import read_table
from starsift.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    FOOTER,
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    prose,
    read_pairs,
    spam,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows


def test_filters_bad_documents_and_encodes_the_rest(spark, tmp_path, tokenizer):
    clean_docs = {i: prose(i, 100) for i in range(20)} | {
        20: f"{prose(20, 600)}\n{FOOTER}"
    }
    bad_docs = {
        30: spam(30),
        31: "too short",
        32: f"{prose(32)}\n{FOOTER}",
        33: clean_docs[20].replace("\n", " "),
        34: f"{prose(34)} {prose(900, 20)}",
    }
    labels = [(i, 1, 0) for i in range(15)]
    corpus_dir = write_corpus(
        tmp_path, (clean_docs | bad_docs).items(), labels, [(1, prose(900, 20))]
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids")
    )
    assert {
        i: tokenizer.decode(token_ids) for i, token_ids in encoded
    } == clean_docs | {32: prose(32)}


@pytest.fixture(scope="module")
def staged(spark, odd_corpus):
    """Return the edge-case documents with extra columns, then each stage's output for that input."""
    dfs = [with_conflicting_columns(read_table(spark, odd_corpus, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[0], odd_corpus)))
    return dfs


def test_all_stages_except_last_preserve_input_schema(staged):
    input_df, *result_dfs, _ = staged
    passthrough_rows = set(
        collect_sorted_rows(input_df.drop("doc_id", "text", "n_chars"))
    )
    for result_df in result_dfs:
        assert result_df.dtypes == input_df.dtypes
        assert (
            set(collect_sorted_rows(result_df.drop("doc_id", "text", "n_chars")))
            == passthrough_rows
        )
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_all_stages_handle_edge_case_rows(staged, odd_corpus, tokenizer):
    docs, filtered, line_deduped, doc_deduped, decontaminated = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in staged[:5]
    )
    assert filtered
    assert not any(failed for *_, failed in brute_force.quality_measures(filtered))

    expected = [(i, text) for i, _, _, text in brute_force.remove_repeated_lines(docs)]
    assert sorted(((i, text or "") for i, text in line_deduped), key=repr) == sorted(
        expected, key=repr
    )

    fingerprints = [brute_force.simhash(text) for _, text in docs]
    components = brute_force.find_connected_components(fingerprints, 2)
    retained_components = [
        components[brute_force.simhash(text)] for _, text in doc_deduped
    ]
    assert sorted(retained_components) == sorted(set(components.values()))
    assert {i for i, _ in doc_deduped} == {
        row[2] for row in brute_force.near_duplicates(docs)
    }

    verdicts = brute_force.contamination(docs, read_pairs(odd_corpus, "benchmark"))
    assert (
        decontaminated
        == [doc for doc, (*_, contaminated) in zip(docs, verdicts) if not contaminated]
        != docs
    )

    assert_rows(
        staged[5].drop("token_ids"), list(brute_force.round_trips(docs, tokenizer))
    )


def test_residual_text_of_duplicates_is_not_encoded(spark, tmp_path, tokenizer):
    """Run the full pipeline on edge-case rows and duplicates that line dedup only partially removes."""
    article = f"Heading\n{prose(70, 3000)}"
    last_line = prose(71, 20)
    suffix_by_id = {100: last_line, 101: last_line, 102: f"{last_line} edited"}
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((i, f"{article}\n{suffix}") for i, suffix in suffix_by_id.items()),
    ]
    docs.append((103, f"Few words\n{prose(70, 40)}"))
    corpus_dir = write_corpus(tmp_path, docs, benchmark=EDGE_CASE_BENCHMARK)
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids")
    )
    decoded = [(i, tokenizer.decode(token_ids)) for i, token_ids in encoded]

    assert {row[2] for row in brute_force.near_duplicates(docs[-4:-1])} == {100}
    assert [i for i, _ in decoded if i in (100, 101, 102, 103)] == [100]
    assert [i for i, _ in decoded if i in range(50, 70)] == [50]
    assert not any(failed for *_, failed in brute_force.quality_measures(decoded))
    assert len({text for _, text in decoded}) == len(decoded)


def test_empty_input_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
