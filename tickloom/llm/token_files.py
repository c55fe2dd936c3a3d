"""Read and write token ids as grammar-compressed shards, sorted by ascending document id.

``<path>/shards`` is Parquet with one row per shard (see ``SHARD_SCHEMA``). A shard holds whole
documents as a Re-Pair grammar: the rules, their expansion lengths and the remaining sequence. Each
of these arrays is stored as four byte planes, least significant first.

Each task writes one range partition (``part``), and ``offset`` is a shard's token offset within it.
``<path>/parts`` holds each partition's global token offset (``base``) and is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import sizes_to_offsets
from tickloom.llm.corpus import (
    Batches,
    select_id_and_text,
    map_batches,
    compute_task_count,
    iter_text_blocks,
    count_text_bytes,
    write_compressed,
)
from tickloom.llm.grammar import Grammar
from tickloom.llm.texts import Texts, block_slices
from tickloom.llm.tokenizing import TOKENIZE_BYTES, Encoder
from tickloom.operators.joins import join_lookup
from tickloom.sources.files import escape_glob

SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, first_id long, last_id long, doc_ids array<long>, "
    "doc_tokens array<long>, terminals long, left binary, right binary, lengths binary, "
    "sequence binary"
)
PART_SCHEMA = "part int, base long"

_ARRAY_COLUMNS = ("left", "right", "lengths", "sequence")
_TEXT_BYTES_PER_PART = 256 << 20


def write_token_files(
    docs: DataFrame, encoder: Encoder, path: str, shard_tokens: int = 1 << 18
) -> None:
    """Tokenize the documents and write the shards to the new directory ``path``.

    A shard holds up to ``shard_tokens`` tokens, or one longer document. Larger shards compress
    better but make single-document reads more expensive. Null or empty text encodes to just the
    end-of-text token. Rows are deduplicated by id, and rows with a null id are dropped. Empty
    input produces no shards.
    """

    def encode_shards(batches: Batches):
        shard_offset = 0
        for block, texts in iter_text_blocks(
            batches, max(TOKENIZE_BYTES, 8 * shard_tokens)
        ):
            token_ids, offsets = encoder.encode(texts)
            doc_ids, token_counts = block["doc_id"].to_numpy(), np.diff(offsets)
            for rows in block_slices(token_counts, shard_tokens):
                tokens, shard_doc_ids = (
                    token_ids[offsets[rows.start] : offsets[rows.stop]],
                    doc_ids[rows],
                )
                grammar = Grammar.of(tokens)
                metadata = (
                    block["part"][0].as_py(),
                    shard_offset,
                    len(tokens),
                    shard_doc_ids[0],
                    shard_doc_ids[-1],
                )
                arrays = (
                    _to_byte_planes(getattr(grammar, name)) for name in _ARRAY_COLUMNS
                )
                yield [
                    [v]
                    for v in (
                        *metadata,
                        shard_doc_ids,
                        token_counts[rows],
                        grammar.terminals,
                        *arrays,
                    )
                ]
                shard_offset += len(tokens)

    docs = select_id_and_text(docs)
    sorted_docs = (
        docs.repartitionByRange(
            compute_task_count(docs, count_text_bytes(docs), _TEXT_BYTES_PER_PART),
            "doc_id",
        )
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    write_compressed(
        map_batches(sorted_docs, encode_shards, SHARD_SCHEMA), f"{path}/shards"
    )

    # The unpartitioned window is safe: it has only one row per written partition.
    part_sizes = (
        _read_shards(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    base_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", base_offset.alias("base")).write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, first_id: int = -(2**63), last_id: int = 2**63 - 1
) -> DataFrame:
    """Read the documents from ``first_id`` to ``last_id`` inclusive (all of them by default).

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` as
    little-endian 32-bit integers. Shards outside the range are skipped, and only the requested
    documents are decompressed.
    """

    def decode_shards(batches: Batches):
        for shard in _iter_rows(batches):
            doc_ids = shard["doc_ids"].values.to_numpy()
            begin = doc_ids.searchsorted(first_id)
            end = doc_ids.searchsorted(last_id, "right")
            if begin < end:
                offsets = sizes_to_offsets(shard["doc_tokens"].values.to_numpy())[
                    begin : end + 1
                ]
                arrays = (
                    _from_byte_planes(shard[name].as_py()) for name in _ARRAY_COLUMNS
                )
                token_ids = Grammar(shard["terminals"].as_py(), *arrays).decode(
                    offsets[0], offsets[-1]
                )
                starts = shard["base"].as_py() + shard["offset"].as_py() + offsets[:-1]
                packed_ids = Texts(
                    token_ids.tobytes(), 4 * (offsets - offsets[0])
                ).to_arrow()
                yield doc_ids[begin:end], starts, np.diff(offsets), packed_ids

    overlaps_range = (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
    parts = spark.read.schema(PART_SCHEMA).parquet(escape_glob(f"{path}/parts"))
    shards = join_lookup(
        _read_shards(spark, path).where(overlaps_range), parts, ["part"]
    )
    return map_batches(
        shards, decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(escape_glob(f"{path}/shards"))


def _iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .view("<u4")
        .ravel()
    )
