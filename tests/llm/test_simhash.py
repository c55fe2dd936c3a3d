from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.made_up import collect_by_id
from tickloom.llm import pigeonhole
from tickloom.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from tickloom.llm.simhash import find_near_duplicates


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[pos : pos + 3]), 42):064b}" for pos in starts
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def reference_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (labels[edges[:, 0]] != labels[edges[:, 1]]).any():
        np.minimum.at(labels, edges.ravel(), labels[edges[:, ::-1].ravel()])
    return labels


def brute_force_edges(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random walks that flip 1-4 bits per step. Half the walks share their top 40 bits."""
    rng, values = np.random.default_rng(3), set()
    for walk in range(40):
        width = 24 if walk % 2 else 64
        value = int(rng.integers(2**width, dtype=np.uint64))
        for _ in range(20):
            value ^= sum(
                1 << int(bit) for bit in rng.choice(width, rng.integers(1, 5), False)
            )
            values.add(value)
    return np.array(list(values), np.uint64)


@pytest.mark.parametrize("routes", ["few_partitions", "large_corpus_routes"])
def test_near_duplicate_groups_match_brute_force(request, docs, texts, routes):
    request.getfixturevalue(routes)
    ids = np.array(list(texts))
    fingerprints = np.array(
        [reference_fingerprint(text) for text in texts.values()], np.uint64
    )
    components = ids[
        reference_connected_components(len(ids), brute_force_edges(fingerprints, 2))
    ]
    assert len(set(components)) < len(set(fingerprints))
    assert collect_by_id(find_near_duplicates(docs)) == {
        doc_id: {"fingerprint": value, "component_id": component}
        for doc_id, value, component in zip(
            ids, fingerprints.view(np.int64), components
        )
    }


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    ("distance", "max_cell", "sizes"),
    [
        (0, 1024, None),
        (2, 1024, [32, 32]),
        (2, 8, None),
        (3, 100, None),
        (4, 1024, [8, 8, 48]),
    ],
)
def test_hamming_edge_components_match_brute_force(
    spark, monkeypatch, distance, max_cell, sizes
):
    if sizes:
        monkeypatch.setattr(pigeonhole, "_partition_sizes", lambda *_: sizes)
    fingerprints = make_clustered_fingerprints()
    nodes = pa.table(
        {
            "node": np.arange(len(fingerprints)),
            "fingerprint": fingerprints.view(np.int64),
        }
    )
    edges_df = find_hamming_edges(
        spark.createDataFrame(nodes).coalesce(2), distance, max_cell
    )
    actual = reference_connected_components(
        len(fingerprints), np.array(edges_df.collect(), int).reshape(-1, 2)
    )
    assert (
        actual
        == reference_connected_components(
            len(fingerprints), brute_force_edges(fingerprints, distance)
        )
    ).all()


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 200)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    valid_allocations = [
        levels for levels in product(range(5), repeat=3) if sum(levels) == 4
    ]
    min_costs = np.min(
        [costs[range(3), levels].sum(axis=0) for levels in valid_allocations], axis=0
    )
    actual_costs = np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    )
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all() and np.allclose(
        actual_costs, min_costs
    )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(2, size=(500, 4)), 16) ^ (rng.random((500, 64)) < 0.1)
    partitions = group_correlated_bits(bits.T @ bits / 500, [16] * 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(offset, 64, 4)) for offset in range(4)
    ]
