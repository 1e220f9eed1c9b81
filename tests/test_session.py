"""Test that intermediate results are staged in the checkpoint directory shared by all executors."""

from unittest.mock import Mock

import pytest

from panelcast.session import get_checkpoint_root, run_concurrently, stage


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession configured for a YARN cluster."""
    session = Mock()
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_root(mock_cluster_session("/shared/checkpoints/"))
        == "/shared/checkpoints"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_cluster_session(None))


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(10))
    assert staged_df.count() == 10
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
