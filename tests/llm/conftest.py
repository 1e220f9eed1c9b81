"""Shared data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import write_edge_case_tables


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["small", "odd", "empty"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
