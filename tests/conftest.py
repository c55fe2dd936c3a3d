import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_market import write_empty_market, write_edge_case_market
from tickloom.operators.correlation import TILE_SERIES, TILE_SLOTS
from tickloom.operators.joins import MAX_BROADCAST_BYTES
from tickloom.operators.skew import MAX_KEY_ROWS
from tickloom.runtime import session_settings
from tickloom.streaming.producer import MAX_INLINE_SYMBOLS

# These limits let a few hundred rows exercise the code paths used at terabyte scale.
TINY_LIMITS = {
    MAX_KEY_ROWS: "24",
    MAX_BROADCAST_BYTES: "1",
    MAX_INLINE_SYMBOLS: "2",
    TILE_SERIES: "4",
    TILE_SLOTS: "16",
}

# Compilation dominates the runtime of thousands of tiny queries, so reuse the generated code.
FAST_QUERY_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}
# Without Hadoop's native library, the default checkpoint file manager spawns subprocesses.
FAST_STREAMING_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=FAST_QUERY_CONF | FAST_STREAMING_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    with session_settings(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request) -> None:
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def capture() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_capture() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("odd-market"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    return write_empty_market(tmp_path_factory.mktemp("empty-market"))


@pytest.fixture(params=["capture", "odd_market"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
