import pytest
from tokenizers import Tokenizer

from starsift.llm.tables import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    EDGE_CASE_PAGES,
    write_corpus,
)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        data_dir,
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_LABELS,
        EDGE_CASE_BENCHMARK,
        EDGE_CASE_PAGES,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
