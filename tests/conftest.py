import os
import threading
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ledgersift.plans import layers
from ledgersift.session import get_session
from ledgersift.sources.warehouse import Warehouse
from tests import awkward, sample

# Tests run many small queries once each, so JIT optimization and whole-stage codegen cost more than they save.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.stage.maxConsecutiveAttempts": "50",
    # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _JVM_OPTIONS)
    session = get_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with ties, boundary values and malformed rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(small_data, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_warehouse(spark, awkward_data) -> Warehouse:
    """Build the silver and gold tables from `awkward_data`."""
    return layers.build_tables(spark, awkward_data)


@pytest.fixture(scope="session")
def sample_csv(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("export") / "ledger.csv"
    path.write_text(sample.LEDGER_CSV)
    return str(path)


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_csv) -> Warehouse:
    """Build the bronze, silver and gold tables from the hand-written sample ledger."""
    scratch_warehouse = Warehouse.scratch(spark)
    layers.refresh(spark, sample_csv, scratch_warehouse.namespace)
    return scratch_warehouse


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output, with exponential backoff so stages can finish."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.15

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
