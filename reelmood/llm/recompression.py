"""Recompression rounds over a single sequence of words.

Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016) alternates two steps.
Run compression replaces each maximal run of a symbol with a new symbol. Pair compression partitions the symbols into
left and right classes and merges each adjacent left-right pair. Symbol names and classes are content hashes, so
they are consistent across all tasks of a job without a shared dictionary.

Identical substrings are parsed identically except near their boundaries. To track exactly where, each symbol stores
its *context*: the range of words that determined it. The same context always produces the same symbol.
"""

from collections.abc import Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np

from reelmood.llm.batches import find_run_starts

# Each round merges about a quarter of all adjacent pairs.
GROWTH_PER_ROUND = 4 / 3
# Multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Symbols(NamedTuple):
    """Symbols in text order, each with a word span (``start`` to ``end``) and a context (``low`` to ``high``)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def find_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of each window's anchor, given 64-bit ``word_hashes``.

    Candidates are symbols from any round whose context lies inside the window, so identical windows have identical
    anchors. They are ranked by length, capped at a quarter of the window, since matches that long rarely occur by
    chance. Ties are broken by narrowest context (which fits the most windows), then leftmost start, then latest level.
    """
    levels = list(_iter_levels(word_hashes, window))
    symbols = Symbols(*map(np.concatenate, zip(*levels)))
    window_counts = window + 1 - (symbols.high - symbols.low)
    scores = (
        np.minimum(symbols.end - symbols.start, ceil(window / 4)).astype(np.int64)
        * (window + 1)
        + window_counts
    )
    level_ids = np.repeat(np.arange(len(levels)), [len(level.name) for level in levels])
    num_slots = len(word_hashes) * len(levels)
    slots = (len(word_hashes) - 1 - symbols.start.astype(np.int64)) * len(
        levels
    ) + level_ids
    slot_to_symbol = np.empty(num_slots, np.int32)
    slot_to_symbol[slots] = np.arange(len(slots))
    # Index windows by end position so that partially out-of-bounds windows still have a positive index.
    best_scores = _range_maxima(
        symbols.high,
        window_counts,
        scores * num_slots + slots,
        len(word_hashes) + window + 1,
    )
    anchor_indices = slot_to_symbol[
        best_scores[window : len(word_hashes) + 1] % num_slots
    ]
    return symbols.name[anchor_indices], symbols.start[anchor_indices]


def _iter_levels(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the word-level symbols, then each step's new symbols whose context fits in a window."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    yield symbols
    for round_num in range(1, ceil(log(window, GROWTH_PER_ROUND))):
        symbols, runs = _compress_runs(symbols, word_hashes)
        symbols, pairs = _compress_pairs(symbols, round_num)
        for new_symbols in (runs, pairs):
            yield new_symbols.at(
                np.flatnonzero(new_symbols.high - new_symbols.low <= window)
            )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Apply run compression and return all resulting symbols and the newly created subset."""
    first = find_run_starts(symbols.name)
    last = np.append(first[1:], len(symbols.name)) - 1
    runs = _merge_symbols(symbols, first, last)
    new_indices = np.flatnonzero(last > first)
    runs.name[new_indices] = _hash_pair(
        runs.name[new_indices], (last - first)[new_indices].astype(np.uint64)
    )
    # One word past each end usually determines the run boundary. Otherwise the neighbour's full context is needed.
    np.minimum(runs.low, runs.start - 1, out=runs.low)
    np.maximum(runs.high, runs.end + 1, out=runs.high)
    _extend_contexts(
        runs,
        word_hashes[runs.start - 1] == word_hashes[runs.end - 1],
        symbols,
        first - 1,
    )
    _extend_contexts(
        runs,
        word_hashes.take(runs.end, mode="clip") == word_hashes[runs.start],
        symbols,
        last + 1,
    )
    return runs, runs.at(new_indices)


def _compress_pairs(symbols: Symbols, round_num: int) -> tuple[Symbols, Symbols]:
    """Apply pair compression for ``round_num`` and return all resulting symbols and the newly created subset."""
    is_left = (symbols.name >> np.uint64(round_num) & np.uint64(1)).astype(bool)
    first = np.flatnonzero(np.append(True, ~is_left[:-1] | is_left[1:]))
    last = np.append(first[1:], len(symbols.name)) - 1
    pairs = _merge_symbols(symbols, first, last)
    new_indices = np.flatnonzero(last > first)
    pairs.name[new_indices] = _hash_pair(
        pairs.name[new_indices], symbols.name[last[new_indices]]
    )
    # An unpaired symbol depends on the class of the neighbour it would otherwise have merged with.
    _extend_contexts(pairs, last == first, symbols, first + 2 * is_left[first] - 1)
    return pairs, pairs.at(new_indices)


def _merge_symbols(symbols: Symbols, first: np.ndarray, last: np.ndarray) -> Symbols:
    """Merge each group from ``first`` to ``last`` into one symbol that keeps the hash of its first member."""
    low = np.minimum.reduceat(symbols.low, first)
    high = np.maximum.reduceat(symbols.high, first)
    return Symbols(
        symbols.name[first], symbols.start[first], symbols.end[last], low, high
    )


def _extend_contexts(
    symbols: Symbols, mask: np.ndarray, previous: Symbols, neighbours: np.ndarray
) -> None:
    """Extend contexts in place to cover a neighbour's. An out-of-bounds neighbour gives a context that fits no window."""
    indices = np.flatnonzero(mask)
    neighbours = neighbours[indices]
    low = np.where(neighbours < 0, -1, previous.low.take(neighbours, mode="clip"))
    high = np.where(
        neighbours == len(previous.end),
        previous.end[-1] + 1,
        previous.high.take(neighbours, mode="clip"),
    )
    symbols.low[indices] = np.minimum(symbols.low[indices], low)
    symbols.high[indices] = np.maximum(symbols.high[indices], high)


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = (left ^ left >> np.uint64(30)) * HASH_MULTIPLIERS[0] + right
    hashes = (hashes ^ hashes >> np.uint64(27)) * HASH_MULTIPLIERS[1]
    return hashes ^ hashes >> np.uint64(31)


def _range_maxima(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each index below ``size``, the maximum value among the ranges that contain it.

    Each range is covered by two power-of-two blocks. Values are stored at the block starts and propagated by
    halving the blocks down to size one, like a sparse table in reverse.
    """
    maxima = np.zeros(size, np.int64)
    for power in reversed(range(int(lengths.max()).bit_length())):
        block_size = 1 << power
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        indices = np.flatnonzero(lengths >> power == 1)
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(
            maxima, starts[indices] + lengths[indices] - block_size, values[indices]
        )
    return maxima
