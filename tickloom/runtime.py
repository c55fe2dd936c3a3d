"""Spark session helpers for shared storage, checkpointing, caching and configuration."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maps (session ID, config key) to the original value, followed by each active context's override.
_overrides: dict[tuple[str, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    If it is unset, a local session falls back to a temporary directory and any other raises.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's output."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute one integer aggregate over them in the same pass."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, metric.alias("count")))
    return checkpointed, observation.get["count"] or 0


def int_setting(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, None) or default)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Contexts in different threads may overlap and exit in any order.
    """
    session_id = spark._jsparkSession.sessionUUID()
    token = object()

    def apply_latest_value(key: str) -> None:
        *previous_values, value = _overrides[session_id, key].values()
        if not previous_values:
            del _overrides[session_id, key]
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    overridden_keys = []
    try:
        with _overrides_lock:
            for key, value in settings.items():
                values = _overrides.setdefault(
                    (session_id, key), {None: spark.conf.get(key, None)}
                )
                values[token] = value
                overridden_keys.append(key)
                apply_latest_value(key)
        yield
    finally:
        with _overrides_lock:
            for key in overridden_keys:
                del _overrides[session_id, key][token]
                apply_latest_value(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context and unpersist on exit."""
    # Let AQE coalesce partitions, or a small batch is cached and written with the full shuffle
    # partition count.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
