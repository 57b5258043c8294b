import os
from collections.abc import Iterator

import hypothesis
import pytest
from pyspark.sql import SparkSession

from macrotide.session import build_session
from macrotide.sinks.tables import Warehouse
from tests.inputs import LOW_THRESHOLD_CONF
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")

# Disable deadlines: Spark may be using the same cores, so per-example timings are unreliable.
hypothesis.settings.register_profile("beside-spark", deadline=None, derandomize=True)
hypothesis.settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # Test tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "macrotide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest sample dataset."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Directory of a sample dataset large enough to evaluate a statistical model."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def everything_is_large(configure) -> None:
    for key, value in LOW_THRESHOLD_CONF.items():
        configure(key, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
