import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, read_table_rows, write_tables
from tickwright.llm.corpus import read_corpus_table


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Return the stored documents, followed by synthetic edge cases with no source or language."""
    edge_cases = [
        {"doc_id": 10**12 + n, "text": text, "source": None}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return read_table_rows(data_dir, "documents") + edge_cases


@pytest.fixture(scope="session")
def corpus_dir(spark, data_dir, corpus, tmp_path_factory):
    other_tables = {
        name: read_corpus_table(spark, data_dir, name)
        for name in ("labels", "benchmark")
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        output_dir, documents=documents(spark, corpus).repartition(3), **other_tables
    )
