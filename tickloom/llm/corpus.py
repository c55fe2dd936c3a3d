"""Spark steps that the text operators share."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.texts import BLOCK_BYTES, Texts, text_slices
from tickloom.operators.joins import max_broadcast_bytes
from tickloom.runtime import (
    materialize_and_measure,
    new_run_folder,
    session_settings,
    shuffle_partitions,
)
from tickloom.sources.files import escape_glob

Batches = Iterator[pa.RecordBatch]

# This also bounds whatever has an entry per task and is sent to all of them, such as splitters.
MAX_TASKS = 1 << 20
_BYTES_PER_ID = 32

# A batch is held several times over on its way to Python, all of it outside the JVM's heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Rows may be large, so row groups are small and their size is checked often.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``, with all columns.

    Rows without an id are left out. Of rows that share one, that with the greatest text stays,
    and the other columns break a tie. Only those rows are shuffled.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.count():
        return docs
    row = F.struct("*")
    chosen = (
        _join_ids(docs, repeated, "left_semi")
        .select(
            "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("rank")
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return anti_join_ids(docs, repeated).unionByName(chosen.select("row.*"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text`` of the unique documents."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def anti_join_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``dropped``, with their columns in place."""
    return _join_ids(docs, dropped, "left_anti")


def _join_ids(docs: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """The ids are counted, and sent to the documents if they are few. Else both are shuffled."""
    ids, count = materialize_and_measure(others.select("doc_id"), F.count("*"))
    if count * _BYTES_PER_ID <= max_broadcast_bytes(docs.sparkSession):
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", how).select(docs["*"])


def uniform_hash_of_id() -> Column:
    """A number from 0 to 1 that looks random and is the same for a document in every run."""
    return F.xxhash64("doc_id") / 2.0**64 + 0.5


def sort_deterministically(docs: DataFrame) -> DataFrame:
    """For a step that combines neighbouring rows: a task that runs again must emit the same."""
    return docs.sortWithinPartitions("doc_id")


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_task_count(rows: DataFrame, amount: int, per_task: int) -> int:
    """Enough tasks to give none more than ``per_task``, and no fewer than a shuffle has.

    Beyond ``MAX_TASKS`` the tasks grow instead.
    """
    return min(
        MAX_TASKS, max(shuffle_partitions(rows.sparkSession), -(-amount // per_task))
    )


def write_compressed(rows: DataFrame, path: str) -> None:
    with session_settings(rows.sparkSession, _SMALL_BATCH_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)


def save(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once into a compressed table in the shared folder, and read it back."""
    path = new_run_folder(rows.sparkSession, name)
    write_compressed(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a step that yields its columns as lists, NumPy or Arrow arrays."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in step(batch for batch in batches if len(batch)):
            if len(columns[0]):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, fields)
                ]
                yield pa.record_batch(arrays, schema=fields)

    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The rows in blocks of about ``limit`` bytes of ``text``, each with its texts."""
    for batch in batches:
        for rows in text_slices(batch["text"], limit):
            yield batch[rows], Texts.of(batch["text"][rows])


def text_score(score: Callable[[Texts], np.ndarray], text: Column) -> Column:
    """A column of one number per text, which ``score`` computes for a block of them at a time."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        blocks = (score(Texts.of(texts[rows])) for rows in text_slices(texts))
        return pa.array(np.concatenate([np.zeros(0), *blocks]))

    return score_texts(text.cast("string"))
