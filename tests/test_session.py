"""Where jobs write: the configured checkpoint folder, never a local one on a cluster."""

import pytest

from credence import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path

    def getConf(self):
        return _Conf({})


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(dict(conf or {}))


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_Session("yarn"))


def test_configured_folder_is_used_and_registered():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert session.checkpoint_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///shared/ck/"


def test_existing_checkpoint_folder_wins():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///other"}, checkpoint="hdfs:///set/uuid")
    assert session.checkpoint_root(s) == "hdfs:///set/uuid"


def test_local_session_gets_a_fresh_folder(tmp_path):
    s = _Session("local[2]")
    root = session.checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
    assert session.run_folder(s, "job").startswith(root + "/credence/job-")
