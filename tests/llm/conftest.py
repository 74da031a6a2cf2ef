import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Write edge-case documents and pages with duplicate payloads around the 1,000-byte boundary."""
    payloads = [*EDGE_CASE_TEXTS, "é" * 500, "é" * 499 + "e"] * 3
    pages = [
        (page_id, "https://a.example" if page_id % 5 else None, html)
        for page_id, html in enumerate(payloads)
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), make_edge_case_rows(), pages)
