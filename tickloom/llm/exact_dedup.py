"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and each distinct chunk gets a collision-checked
identifier. A text is then represented by its recipe: the ordered list of its chunk identifiers.
Chunks are shuffled once, to compare those with the same hash. Later stages shuffle only recipes,
which are about 1% of the size of the text.
"""

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, ranges
from tickloom.llm.corpus import (
    Batches,
    select_id_and_text,
    map_batches,
    save,
    iter_text_blocks,
)
from tickloom.llm.texts import WHITESPACE, Texts
from tickloom.operators.joins import join_lookup


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, hash_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per document with ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256``
    of the text without whitespace. Each group keeps the text with the most code points, breaking
    ties by smallest id. Null, empty and blank texts form one group. Rows are deduplicated by id,
    and rows with a null id are dropped.

    ``chunk_bytes`` is the target chunk size. Neither it nor ``hash_bits`` affects the result.
    """
    chunks = _chunk_documents(select_id_and_text(docs), chunk_bytes).withColumn(
        "hash", F.shiftright(F.xxhash64("chunk"), 64 - hash_bits)
    )
    # Resolve hash collisions: identify a chunk by its hash and its rank among the distinct chunks
    # with that hash.
    collisions = (
        chunks.groupBy("hash")
        .agg(F.collect_set("chunk").alias("contents"))
        .where(F.size("contents") > 1)
        .select("hash", F.posexplode(F.array_sort("contents")).alias("rank", "chunk"))
    )
    chunk_refs = F.array_sort(F.collect_list(F.struct("position", "hash", "rank")))
    recipe = F.flatten(
        F.transform(chunk_refs, lambda ref: F.array(ref["hash"], ref["rank"]))
    )
    recipes = save(
        join_lookup(chunks, collisions, ["hash", "chunk"], "left")
        .fillna({"rank": 0})
        .groupBy("doc_id", "n_chars", "digest")
        .agg(recipe.alias("recipe")),
        "recipes",
    )
    canonical_id = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
    duplicate_groups = (
        recipes.groupBy("recipe")
        .agg(canonical_id.alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return join_lookup(recipes, duplicate_groups, ["recipe"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_chunk_starts(texts: Texts, chunk_bytes: int) -> np.ndarray:
    """Return the start offset of each content-defined chunk.

    A chunk starts at the beginning of each text and wherever the next eight bytes hash below a
    threshold. Candidates too close to the previous candidate or the end of the text are skipped,
    and oversized chunks are split at fixed intervals. Boundaries never depend on adjacent texts.
    """
    min_size = max(8, chunk_bytes // 8)
    max_size = 8 * chunk_bytes
    candidates = np.flatnonzero(
        sliding_uint64(texts.data) * GOLDEN_RATIO_64 <= (2**64 - 1) // chunk_bytes
    )
    text_idx = np.searchsorted(texts.bounds, candidates, "right") - 1
    gaps = np.minimum(
        np.diff(candidates, prepend=0), candidates - texts.bounds[text_idx]
    )
    is_valid = (gaps >= min_size) & (
        texts.bounds[text_idx + 1] - candidates >= min_size
    )
    bounds = np.union1d(candidates[is_valid], texts.bounds)
    n_parts = -(-np.diff(bounds) // max_size)
    return np.repeat(bounds[:-1], n_parts) + max_size * ranges(0, n_parts)


def _chunk_documents(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Remove whitespace and split each text into chunks. An empty text yields one empty chunk."""

    def split_chunks(batches: Batches):
        for block, texts in iter_text_blocks(batches):
            stripped = [text.translate(None, WHITESPACE) for text in texts]
            digests = Texts.join(
                [hashlib.sha256(text).digest() for text in stripped]
            ).to_arrow()
            texts = Texts.join(stripped)
            starts = find_chunk_starts(texts, chunk_bytes)
            counts = np.maximum(np.diff(np.searchsorted(starts, texts.bounds)), 1)
            empty_starts = texts.bounds[:-1][texts.sizes == 0]
            bounds = np.sort(np.concatenate([starts, empty_starts, texts.bounds[-1:]]))
            doc_idx = np.repeat(np.arange(len(texts)), counts)
            metadata = (
                col.take(doc_idx)
                for col in (block["doc_id"], block["n_chars"], digests)
            )
            yield *metadata, ranges(0, counts), Texts(texts.raw, bounds).to_arrow()

    docs_with_length = docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0))
    )
    schema = "doc_id long, n_chars int, digest binary, position long, chunk binary"
    return map_batches(docs_with_length, split_chunks, schema)
