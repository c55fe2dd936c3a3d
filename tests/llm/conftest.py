from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame

from tests.llm.made_up import make_corpus_rows, make_documents_df, texts_by_id
from tickloom.llm.parcels import MAX_FAN_OUT
from tickloom.operators.joins import MAX_BROADCAST_BYTES
from tickloom.runtime import session_settings

settings.register_profile("repeatable", deadline=None, database=None, derandomize=True)
settings.load_profile("repeatable")

# These settings let a few hundred rows exercise the code paths used at terabyte scale.
LARGE_CORPUS_CONF = {
    MAX_BROADCAST_BYTES: "-1",
    MAX_FAN_OUT: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture
def large_corpus_routes(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_CORPUS_CONF):
        yield


@pytest.fixture(scope="session")
def docs(spark) -> DataFrame:
    return make_documents_df(spark, make_corpus_rows())


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    return texts_by_id(make_corpus_rows())
