"""Tests for the scratch directories that hold intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from docktide.session import CHECKPOINT_SETTING, scratch_folder, workspace


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    spark = fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    paths = {scratch_folder(spark, "rows") for _ in range(3)}
    assert len(paths) == 3
    assert all(path.startswith("hdfs:///shared/docktide/rows-") for path in paths)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(fake_cluster_session({}), "rows")


def test_workspace_is_cleaned_up_after_failure(spark):
    with pytest.raises(KeyError), workspace(spark) as materialize:
        data_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert data_file.exists()
        raise KeyError
    assert not data_file.parent.parent.exists()
