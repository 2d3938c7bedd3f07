import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimcast import workspace
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Make one batch write fail, just before or just after its commit marker is written."""
    original_put_bytes = workspace.put_bytes

    def inject_failure(table: str, batch_id: int, marked: bool = False) -> None:
        def failing_put_bytes(spark, location, *content):
            should_fail = f"/{table}/batch-{batch_id:08d}" in location
            if marked or not should_fail:
                original_put_bytes(spark, location, *content)
            if should_fail:
                monkeypatch.setattr(workspace, "put_bytes", original_put_bytes)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(workspace, "put_bytes", failing_put_bytes)

    return inject_failure


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a dataset of about 300 applications."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a dataset of about 3,000 applications."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a dataset of about 30,000 applications."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
