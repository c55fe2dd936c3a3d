"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickloom.llm.arrays import parent_indices, ranges
from tickloom.llm.corpus import (
    Batches,
    select_id_and_text,
    map_batches,
    save,
    iter_text_blocks,
)
from tickloom.llm.pigeonhole import find_hamming_edges
from tickloom.llm.texts import Texts, block_slices
from tickloom.operators.graph import connected_components
from tickloom.operators.joins import join_lookup

_HASH_SEED = 42
_WORDS_PER_CHUNK = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints at most ``max_distance`` bits apart.

    Returns each document's ``fingerprint`` as a signed 64-bit integer and its ``component_id``,
    the smallest id in its cluster. Texts with no words, including nulls, have fingerprint zero and
    are clustered like any other. Rows with the same id count as one document, and rows with a null
    id are dropped. Fingerprints are deduplicated before the search, so each is searched only once.
    ``max_bucket_size`` only affects how the work is partitioned; see ``find_hamming_edges``.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle has at least one word, and a distance is not negative"
        )

    def fingerprint_texts(batches: Batches):
        for block, texts in iter_text_blocks(batches):
            yield block["doc_id"], simhash(texts, shingle_words)

    fingerprints = map_batches(
        select_id_and_text(docs), fingerprint_texts, "doc_id long, fingerprint long"
    )
    fingerprints = save(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = save(distinct_fingerprints, "distinct-fingerprints")

    edges = save(
        find_hamming_edges(
            nodes.drop("copies"), max_distance, max_bucket_size
        ).distinct(),
        "links",
    )
    components = connected_components(edges.union(edges.select("neighbour", "node")))
    clusters = (
        nodes.join(components, "node", "left")
        .where("copies > 1 or component < node")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return join_lookup(fingerprints, clusters, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def simhash(texts: Texts, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = texts.lower().words()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = parent_indices(shingle_counts)
    starts = ranges(words.bounds[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, words.bounds[1:][text_idx])
    hashes = np.empty(len(starts), "<u8")
    for chunk in block_slices(stops - starts, _WORDS_PER_CHUNK):
        shingles = words.phrases(starts[chunk], stops[chunk])
        hashes[chunk] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )

    # Counting byte values per text takes an eighth of the work of counting individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view("<i8")
        .ravel()
    )
