from types import SimpleNamespace

import pytest

from paperlake.runtime import materialised, session_defaults, get_checkpoint_dir
from paperlake.sources import files


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_session_defaults_respect_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {configured_key: "1", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_scratch_directory_removes_only_itself(spark, tmp_path):
    (tmp_path / "work-of,others").mkdir()
    scratch_dir = files.ScratchDirectory(spark, f"{tmp_path}/work-")
    assert len(files.list_directory(spark, str(tmp_path))) == 2
    scratch_dir.remove()
    assert files.list_directory(spark, str(tmp_path)) == ["work-of,others"]


def test_materialised_writes_to_checkpoint_dir_and_cleans_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), materialised(spark.range(5)) as df:
        paths = df.inputFiles()
        assert df.count() == 5 and all(
            get_checkpoint_dir(spark).removeprefix("file:") in path for path in paths
        )
        raise ZeroDivisionError
    assert not any(files.exists(spark, path) for path in paths)


def test_open_on_worker_converts_s3a_to_arrow_uri_scheme(monkeypatch):
    stub_fs = SimpleNamespace(open_input_file=lambda path: path)
    monkeypatch.setattr(
        files, "FileSystem", SimpleNamespace(from_uri=lambda uri: (stub_fs, uri))
    )
    assert (
        files.open_on_worker("s3a://made-up-bucket/snapshot.zip")
        == "s3://made-up-bucket/snapshot.zip"
    )
