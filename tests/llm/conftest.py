import pytest
from hypothesis import settings

from tests.llm.support import EDGE_CASE_ROWS, read_text_rows, write_corpus

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def mixed_rows(tiny) -> list[tuple]:
    """Rows from the smallest sample corpus plus the edge-case rows."""
    return [*read_text_rows(tiny), *EDGE_CASE_ROWS]


@pytest.fixture(scope="session")
def mixed(spark, mixed_rows, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("mixed"), mixed_rows)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))
