"""Tests for scratch paths and the shared directory for intermediate results."""

from unittest import mock

import pytest

from lodgelens.session import new_scratch_path, get_shared_folder


def session(master, checkpoint_dir=None):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    context = spark.sparkContext
    context.master, context.applicationId = master, "application"
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return spark


def test_scratch_paths_are_unique_and_under_configured_dir():
    spark = session("yarn", "hdfs:///shared/")
    first = new_scratch_path(spark, "stage")
    second = new_scratch_path(spark, "stage")
    assert first != second and first.startswith(
        "hdfs:///shared/lodgelens/application/stage"
    )
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn"))


def test_local_session_reuses_one_temp_dir():
    spark = session("local[2]")
    assert get_shared_folder(spark) == get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()
