import os
from pathlib import Path

import pytest

from tastetrail.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a large UTC offset with daylight saving to expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Use four cores and allow two attempts per task, so failures are retried as on a cluster.
    session = build_session("tests", "local[4,2]", spark_conf, log_level="OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the archive at the scales sf0.001, sf0.01 and sf0.1."""
    root_dir = os.environ.get("TEST_DATA_DIR")
    if not root_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")
