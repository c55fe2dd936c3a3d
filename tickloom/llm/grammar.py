"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import (
    sizes_to_offsets,
    group_by_key,
    mix64,
    ranges,
    run_offsets,
)


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below ``terminals`` are token ids; others expand to pairs."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    """Number of token ids each rule expands to."""
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_uses: int = 4) -> Grammar:
        """Replace frequent pairs with new symbols until no pair occurs ``min_uses`` times.

        Each pass replaces many pairs. When two overlap, the more frequent takes priority, as it
        would in sequential Re-Pair. A rule is stored as three integers, so it saves space from its
        fourth use.
        """
        size = len(ids)
        terminals = int(ids.max(initial=0)) + 1
        symbols = ids.astype(np.int32)
        is_active = np.ones(size, bool)
        next_pos = np.arange(1, size + 2, dtype=np.int32)
        prev_pos = np.arange(-1, size, dtype=np.int32)
        left, right = np.zeros((2, terminals + size), np.int32)
        lengths = np.ones(terminals + size, np.int32)
        n_symbols = terminals

        # Infrequent pairs never become frequent, so only frequent pairs and pairs containing a new
        # symbol remain candidates.
        candidates = np.arange(size - 1)
        while len(candidates):
            successors = next_pos[candidates]
            pairs = symbols[candidates].astype(np.int64) * n_symbols + symbols.take(
                successors
            )
            overlaps = successors[:-1] == candidates[1:]
            is_frequent, replaced, rule_ids, pairs = _select_pairs_to_replace(
                pairs, overlaps, min_uses
            )
            if not len(pairs):
                break
            new_rules = slice(n_symbols, n_symbols + len(pairs))
            left[new_rules], right[new_rules] = np.divmod(pairs, n_symbols)
            lengths[new_rules] = lengths[left[new_rules]] + lengths[right[new_rules]]

            left_pos = candidates[replaced]
            right_pos = successors[replaced].astype(np.intp)
            symbols[left_pos], is_active[right_pos] = n_symbols + rule_ids, False
            next_pos[left_pos] = new_successors = next_pos[right_pos]
            prev_pos[new_successors.astype(np.intp)] = left_pos
            n_symbols = new_rules.stop

            is_candidate = np.zeros(size + 1, bool)
            is_candidate[candidates] = is_frequent
            is_candidate[prev_pos[left_pos].astype(np.intp)] = True
            is_candidate[prev_pos[size]] = False
            candidates = np.flatnonzero(is_candidate[:size] & is_active)
        rules = slice(terminals, n_symbols)
        return cls(
            terminals,
            left[rules],
            right[rules],
            lengths[rules],
            symbols.compress(is_active),
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only symbols that overlap that range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        bounds = sizes_to_offsets(lengths[self.sequence])
        stop = bounds[-1] if stop is None else min(stop, bounds[-1])
        is_partial = start > 0 or stop < bounds[-1]
        ids = np.empty(max(0, stop - start), "<u4")
        left = self.left.astype(np.intp)
        right = self.right.astype(np.intp)
        symbols = self.sequence.astype(np.intp)
        offsets = bounds[:-1] - start
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_terminal = symbols < self.terminals
            resolved = np.flatnonzero(is_terminal)
            pending = np.flatnonzero(~is_terminal)
            ids[offsets[resolved]] = symbols[resolved]
            rules = symbols[pending] - self.terminals
            offsets = offsets[pending]
            left_symbols = left[rules]
            symbols = np.concatenate([left_symbols, right[rules]])
            offsets = np.concatenate([offsets, offsets + lengths[left_symbols]])
        return ids


def _select_pairs_to_replace(
    pairs: np.ndarray, overlaps: np.ndarray, min_uses: int
) -> tuple[np.ndarray, ...]:
    """Select non-overlapping pair occurrences to replace in one pass.

    ``overlaps`` marks occurrences that overlap the next one. Returns a mask of frequent
    occurrences, the indices of the selected occurrences, their rule ids, and each rule's pair.
    """
    order, bounds = group_by_key(pairs)
    counts = np.diff(bounds)
    unique_pairs = pairs[order[bounds[:-1]]]
    pair_ids = np.empty(len(pairs), np.intp)
    pair_ids[order] = np.repeat(np.arange(len(counts)), counts)

    # Pairs in a run of one repeated symbol overlap, so count only every other one.
    repeats = np.flatnonzero(overlaps & (pairs[1:] == pairs[:-1])) + 1
    repeats = repeats[
        ranges(0, np.diff(run_offsets(repeats - np.arange(len(repeats))))) % 2 == 0
    ]
    counts -= np.bincount(pair_ids[repeats], minlength=len(counts))

    # Break ties by hash so that a long repeat is compressed along its whole length in each pass.
    pair_priorities = counts << 32 | (mix64(unique_pairs) >> 32).view(np.int64)
    priority = np.where(counts >= min_uses, pair_priorities, 0)[pair_ids]
    is_frequent = priority > 0
    priority[repeats] = 0
    next_is_higher = priority[1:] > priority[:-1]
    is_local_max = priority > 0
    is_local_max[1:] &= next_is_higher | ~overlaps
    is_local_max[:-1] &= ~(next_is_higher & overlaps)

    local_maxima = np.flatnonzero(is_local_max)
    pair_ids = pair_ids[local_maxima]
    meets_min_uses = np.bincount(pair_ids, minlength=len(counts)) >= min_uses
    selected = np.flatnonzero(meets_min_uses[pair_ids])
    rule_ids = (np.cumsum(meets_min_uses) - 1)[pair_ids[selected]]
    return is_frequent, local_maxima[selected], rule_ids, unique_pairs[meets_min_uses]
