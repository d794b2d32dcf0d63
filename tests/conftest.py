import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from citeloom import limits

SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(setting: limits.Limit | str, value) -> None:
        overridden_keys.append(getattr(setting, "key", setting))
        spark.conf.set(overridden_keys[-1], str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def at_scale(settings):
    """Lower the size thresholds so that small inputs use the large-input code paths."""
    settings(limits.BROADCAST_BYTES, 0)
    settings(limits.ROWS_PER_SALT, 20)
    settings(limits.INLINE_VALUES, 1)
    settings(limits.MODEL_BYTES, 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small", "at_scale"])
def either_path(request):
    """Run a test on both the small-input and the large-input code paths."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
