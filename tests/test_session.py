"""The shared work folder of sessions with and without a checkpoint setting."""

from types import SimpleNamespace

import pytest

from obsflow.session import shared_root


class Context:
    """The parts of a Spark context that name its checkpoint folder."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/run"


def session(master, setting=None):
    conf = SimpleNamespace(get=lambda key, default: setting or default)
    return SimpleNamespace(conf=conf, sparkContext=Context(master))


def test_setting_wins():
    assert shared_root(session("spark://host:7077", "s3a://bucket/shared/")) == "s3a://bucket/shared"


def test_local_session_makes_one_folder():
    local = session("local[4]")
    assert shared_root(local) == shared_root(local) != ""


@pytest.mark.parametrize("master", ["spark://host:7077", "local-cluster[2,1,1024]", "yarn"])
def test_cluster_without_setting_fails(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session(master))
