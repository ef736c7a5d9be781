"""Where iterative and streaming jobs keep their state."""

from types import SimpleNamespace

import pytest

from kestrel.session import checkpoint_root


class _Context:
    """Stands in for a SparkContext with no checkpoint folder set."""

    def __init__(self, master):
        self.master = master
        self.folder = None

    def getConf(self):
        return SimpleNamespace(get=lambda key, default=None: default)

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def _session(master, configured=None):
    settings = {"spark.checkpoint.dir": configured} if configured else {}
    return SimpleNamespace(
        sparkContext=_Context(master),
        conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default), set=settings.__setitem__),
    )


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn"))


def test_configured_folder_is_used_as_given():
    spark = _session("yarn", "hdfs://shared/checkpoints/")
    assert checkpoint_root(spark) == "hdfs://shared/checkpoints"
    assert spark.sparkContext.getCheckpointDir() == "hdfs://shared/checkpoints/"


def test_local_session_gets_a_fresh_folder():
    spark = _session("local[2]")
    folder = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir() == folder
    assert spark.conf.get("spark.checkpoint.dir") == folder
