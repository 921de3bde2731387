import os

import pytest

from paperlake.plans.warehouse import Warehouse
from paperlake.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose time zone dependencies."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_export_dir(name: str) -> str:
    """Return an export's path under ``TEST_DATA_DIR``. ``TEST_EXPORT`` overrides the name for all tests."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_EXPORT", name)
    )


@pytest.fixture(scope="session")
def export_dir():
    return _get_export_dir("sf0.01")


@pytest.fixture(scope="session")
def small_export_dir():
    """Return a smaller export for jobs that write a file per month and tests that score every paper-term pair."""
    return _get_export_dir("sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the DataFrames checkpointed during a test."""
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpointed_dfs
