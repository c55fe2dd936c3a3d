"""Hamming-distance similarity join on 64-bit fingerprints (generalised pigeonhole principle).

If the bits are split into m partitions whose thresholds sum to ``distance - m + 1``, any two
fingerprints within that distance are within the threshold in at least one partition (Qin et al.,
"GPH", 2018). A threshold of -1 skips a partition. Each fingerprint is indexed in one cell (hash
bucket) per bit partition, and probes with the thresholds that minimise its estimated candidate
count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import sizes_to_offsets, mix64, ranges
from tickloom.llm.corpus import Batches, map_batches, compute_task_count
from tickloom.llm.texts import block_slices
from tickloom.operators.joins import join_lookup

_VISIT = "cell long, node long, fingerprint long, stored boolean, probing boolean"

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
_HISTOGRAM_BITS = 16
_VISITS_PER_TASK = 1 << 20
_BLOCK = 1 << 20


def find_hamming_edges(
    nodes: DataFrame, distance: int, max_cell: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``distance`` bits.

    ``nodes`` is a materialised table of ``node`` and distinct ``fingerprint`` values. Returns
    ``node`` and ``neighbour``. Each task emits only a spanning forest of its verified pairs.

    Fingerprints in skewed cells (more than ``max_cell`` entries) fall back to a meet-in-the-middle
    search: each is emitted to every value within half the distance, which bounds the cell size.
    The number of such values grows rapidly with ``distance``, so it should be at most about four.
    """
    n_nodes = nodes.count()
    sizes = _partition_sizes(n_nodes, distance)
    index = PigeonholeIndex.of(nodes, n_nodes, sizes, distance)
    entries = map_batches(nodes, index.visit_cells, _VISIT)
    skewed_cells = entries.groupBy("cell").count().where(F.col("count") > max_cell)
    entries = join_lookup(entries, skewed_cells, ["cell"], "left")

    def emit_midpoints(batches: Batches):
        flips = _build_flip_masks(range(64), distance - distance // 2)
        stored = np.bitwise_count(flips) <= distance // 2
        for ids, values in _iter_node_arrays(batches):
            yield from _emit_cell_entries(
                ids, values, ~np.uint64(0), flips, stored, probing=True
            )

    skewed_nodes = (
        entries.dropna(subset="count").select("node", "fingerprint").distinct()
    )
    entries = entries.where("count is null").drop("count")
    entries = entries.union(map_batches(skewed_nodes, emit_midpoints, _VISIT))
    estimated_entries = n_nodes * sum(_uniform_probe_counts(sizes, distance))
    by_cell = entries.repartition(
        compute_task_count(nodes, estimated_entries, _VISITS_PER_TASK), "cell"
    )

    def verify(batches: Batches):
        for columns in _rebatch_by_cell(batches):
            yield _build_spanning_forest(*columns, distance)

    return map_batches(
        by_cell.sortWithinPartitions("cell"), verify, "node long, neighbour long"
    )


class PigeonholeIndex:
    """Bit partitions and the histograms used to estimate candidate counts."""

    def __init__(
        self,
        partitions: list[list[int]],
        histograms: np.ndarray,
        count: int,
        distance: int,
    ) -> None:
        self.partitions = partitions
        self.count = count
        self.distance = distance
        self._shares = histograms / max(1, count)

    @classmethod
    def of(
        cls, nodes: DataFrame, count: int, sizes: list[int], distance: int
    ) -> PigeonholeIndex:
        """Build the index from fixed-size statistics collected in two passes over ``nodes``."""

        def count_bit_pairs(values: np.ndarray) -> np.ndarray:
            bits = (values[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(float)
            return (bits.T @ bits).ravel()

        cooccurrence = _sum_counts(nodes, count_bit_pairs, 64 * 64).reshape(
            64, 64
        ) / max(1, count)
        partitions = group_correlated_bits(cooccurrence, sizes)
        slices = [
            bits for partition in partitions for bits in _slice_partition(partition)
        ]

        def build_histograms(values: np.ndarray) -> np.ndarray:
            counts = (
                np.bincount(_extract_bits(values, bits), None, 1 << len(bits))
                for bits in slices
            )
            return np.concatenate([*counts])

        n_bins = sum(1 << len(bits) for bits in slices)
        return cls(
            partitions, _sum_counts(nodes, build_histograms, n_bins), count, distance
        )

    def visit_cells(self, batches: Batches) -> Iterator[Sequence]:
        """Yield an entry for every cell that each fingerprint is stored in or probes."""
        tables = self._distance_tables()
        for ids, values in _iter_node_arrays(batches):
            costs = np.stack(
                [self._costs(values, bits, tables) for bits in self.partitions]
            )
            for bits, thresholds in zip(self.partitions, allocate_thresholds(costs)):
                mask = np.uint64(sum(1 << bit for bit in bits))
                for threshold in np.unique(thresholds).tolist():
                    flips = _build_flip_masks(bits, max(0, threshold))
                    rows = thresholds == threshold
                    yield from _emit_cell_entries(
                        ids[rows],
                        values[rows],
                        mask,
                        flips,
                        flips == 0,
                        probing=threshold >= 0,
                    )

    def _distance_tables(self) -> dict[tuple[int, ...], np.ndarray]:
        """Return, per bit slice, the fraction of fingerprints at each distance from each value."""
        slices = [
            bits
            for partition in self.partitions
            for bits in _slice_partition(partition)
        ]
        offsets = sizes_to_offsets(np.array([1 << len(bits) for bits in slices]))
        tables = {}
        for bits, fractions in zip(slices, np.split(self._shares, offsets[1:-1])):
            table = np.zeros((self.distance + 1, len(fractions)))
            table[0] = fractions
            for bit in range(len(bits)):
                table[1:] += table[:-1, np.arange(len(fractions)) ^ 1 << bit]
            tables[bits] = table
        return tables

    def _costs(
        self, values: np.ndarray, partition: list[int], tables: dict
    ) -> np.ndarray:
        """Estimate the probe cost of each threshold from -1 up, assuming independent bit slices."""
        counts = np.zeros((self.distance + 1, len(values)))
        counts[0] = self.count
        for bits in _slice_partition(partition):
            fractions = tables[bits][:, _extract_bits(values, bits)]
            counts = np.stack(
                [
                    (counts[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in range(len(counts))
                ]
            )
        probes = np.array([[math.comb(len(partition), d)] for d in range(len(counts))])
        return np.vstack(
            [np.zeros(len(values)), np.cumsum(counts + _PROBE_COST * probes, axis=0)]
        )


def group_correlated_bits(
    cooccurrence: np.ndarray, sizes: list[int]
) -> list[list[int]]:
    """Group correlated bits into partitions of the given sizes.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Each partition starts
    from the most correlated remaining pair and grows greedily. This confines skew to a few
    partitions, which threshold allocation can then avoid.
    """
    means = np.diag(cooccurrence)
    stddev = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    corr = np.abs(cooccurrence - np.outer(means, means)) / np.outer(stddev, stddev)
    np.fill_diagonal(corr, 0)
    unassigned = list(range(len(means)))
    partitions = []
    for size in sizes:
        members = [
            unassigned.pop(corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
        ]
        while len(members) < size:
            members.append(
                unassigned.pop(corr[np.ix_(unassigned, members)].sum(axis=1).argmax())
            )
        partitions.append(members)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds with no false negatives, using dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers thresholds from -1 to the distance, so
    the indices chosen along the second axis must sum to that axis's last index.
    """
    n_partitions, n_levels, n_nodes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[total::-1] + cost[: total + 1] for total in range(n_levels)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    allocation = np.empty((n_partitions, n_nodes), np.int64)
    budget = np.full(n_nodes, n_levels - 1)
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][budget, np.arange(n_nodes)]
        budget -= allocation[partition]
    allocation[0] = budget
    return allocation - 1


def _partition_sizes(n_nodes: int, distance: int) -> list[int]:
    """Choose the bit partition sizes with the lowest estimated cost.

    More fingerprints need fewer, wider partitions to keep random collisions rare.
    """

    def estimate_cost(sizes: list[int]) -> float:
        probes = _uniform_probe_counts(sizes, distance)
        return sum(
            n * (_PROBE_COST + n_nodes / 2**bits) for n, bits in zip(probes, sizes)
        )

    return min(
        (_split_evenly(64, n) for n in range(1, min(64, distance + 1) + 1)),
        key=estimate_cost,
    )


def _uniform_probe_counts(sizes: list[int], distance: int) -> list[int]:
    levels = _split_evenly(distance + 1, len(sizes))
    return [
        sum(math.comb(bits, d) for d in range(level))
        for bits, level in zip(sizes, levels)
    ]


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [(total + part) // n_parts for part in range(n_parts)]


def _slice_partition(partition: list[int]) -> list[tuple[int, ...]]:
    n_slices = -(-len(partition) // _HISTOGRAM_BITS)
    return [tuple(bits.tolist()) for bits in np.array_split(partition, n_slices)]


def _extract_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each value and pack them into the low-order bits."""
    return sum(
        (values >> bit & 1) << position for position, bit in enumerate(bits)
    ).view(np.int64)


def _build_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` of the given bits set."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _iter_node_arrays(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield batch["node"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)


def _sum_counts(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-length count vectors from ``count_fn`` over all fingerprints."""

    def count_bits(batches: Batches):
        counts = sum(
            (count_fn(values) for _, values in _iter_node_arrays(batches)),
            np.zeros(size),
        )
        yield np.flatnonzero(counts), counts[counts != 0]

    partial_counts = map_batches(nodes, count_bits, "slot long, count double")
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["slot"].to_numpy(), totals["count"].to_numpy(), size)


def _emit_cell_entries(
    ids: np.ndarray,
    values: np.ndarray,
    mask: np.uint64,
    flips: np.ndarray,
    stored: np.ndarray,
    probing: bool,
) -> Iterator[Sequence]:
    """Yield one entry per fingerprint and flip, keyed by a hash of the flipped, masked bits."""
    for rows in block_slices(np.full(len(ids), len(flips)), _BLOCK):
        cells = mix64((values[rows, None] ^ flips) & mask) ^ mask
        yield (
            cells.ravel().view(np.int64),
            np.repeat(ids[rows], len(flips)),
            np.repeat(values[rows], len(flips)).view(np.int64),
            np.tile(stored, len(cells)),
            np.full(cells.size, probing),
        )


def _rebatch_by_cell(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch entries sorted by cell into column arrays, keeping each cell in a single batch."""
    buffer = np.zeros((5, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [column.to_numpy(zero_copy_only=False) for column in batch]]
        )
        complete, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete
    yield buffer


def _build_spanning_forest(
    cell: np.ndarray,
    node: np.ndarray,
    fingerprint: np.ndarray,
    stored: np.ndarray,
    probing: np.ndarray,
    distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Verify each cell's candidate pairs and link every node to its component's smallest id."""
    node_ids, node = np.unique(node, return_inverse=True)
    roots = np.arange(len(node_ids))
    entries = np.flatnonzero(stored)
    probes = np.flatnonzero(probing)
    starts = np.searchsorted(cell[entries], cell[probes])
    counts = np.searchsorted(cell[entries], cell[probes], "right") - starts
    for rows in block_slices(counts, _BLOCK):
        queries = np.repeat(probes[rows], counts[rows])
        candidates = entries[ranges(starts[rows], counts[rows])]
        hamming = np.bitwise_count(
            (fingerprint[queries] ^ fingerprint[candidates]).view(np.uint64)
        )
        is_match = hamming <= distance
        roots = _union_components(
            roots, node[queries[is_match]], node[candidates[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return node_ids[non_roots], node_ids[roots[non_roots]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
