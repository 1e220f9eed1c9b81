"""Tests that every standalone job handles empty input tables."""

import pytest

from panelcast.cli import STANDALONE_JOBS
from tests.support import started_together, write_tables


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})

    def run_job(name):
        return STANDALONE_JOBS[name](spark, empty_dir).collect()

    with started_together(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(STANDALONE_JOBS))
def test_empty_input_returns_empty_result(request, results, name):
    assert results[request.node.nodeid].result() == [], name
