import os
from pathlib import Path

import pytest

from catalake.session import get_session
from catalake.sources.inputs import INPUT_TABLES
from tests.odd_inputs import write_edge_case_inputs
from tests.samples import append_input_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Small jobs finish before the JVM's optimizing JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("catalake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the sample, edge-case and empty datasets."""
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_edge_case_inputs(tmp_path_factory.mktemp("odd")),
        "empty": append_input_files(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, ())
        ),
    }


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over the directories in ``data_dirs``."""
    return data_dirs[request.param]


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
