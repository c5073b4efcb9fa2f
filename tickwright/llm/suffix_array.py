"""Suffix array over one shard's word ids, with batched search.

Tokens below ``n_words`` are words. All others are *sentinels*: they match nothing, each occurs
once, and every sequence ends with one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickwright.llm.arrays import find_run_offsets

_KEY_BITS = 62


class SuffixIntervals(NamedTuple):
    """Matching suffix array ranges [low, high) for queries given by ``starts`` and ``lengths``."""

    starts: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


def with_unique_sentinels(tokens: np.ndarray, n_words: int) -> np.ndarray:
    """Replace each negative token with a unique sentinel."""
    return np.where(tokens >= 0, tokens, n_words + np.arange(len(tokens)))


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of a non-empty sequence's suffixes in lexicographic order."""
    *_, (suffix_array, _) = _iter_prefix_doubling(tokens)
    return suffix_array


class SuffixQueries:
    """Query spans of one text, preprocessed once and binary-searched in any number of shards.

    Each probe compares as many words as fit into one integer key. Queries are sorted by their first
    key so that a search accesses the suffix array in order, which improves memory locality.
    """

    def __init__(
        self, text: np.ndarray, n_words: int, starts: np.ndarray, lengths: np.ndarray
    ):
        self._n_words = n_words
        self._longest = int(lengths.max(initial=0))
        self._bits = max(1, n_words.bit_length())
        self._width = max(1, min(_KEY_BITS // self._bits, self._longest))
        self._keys = self._probe_keys(text)
        lower_keys, upper_keys = self._bounds(starts, lengths, 0)
        order = np.argsort(lower_keys)
        self._least = lower_keys[order]
        self._beyond = upper_keys[order]
        self._starts, self._lengths = (
            arr[order].astype(np.int32) for arr in (starts, lengths)
        )

    def search(self, tokens: np.ndarray, suffix_array: np.ndarray) -> SuffixIntervals:
        """Return the ``suffix_array`` intervals of the queries that occur in ``tokens``."""
        keys = self._probe_keys(tokens)
        first_keys = keys[suffix_array]
        low = np.searchsorted(first_keys, self._least)
        active = np.flatnonzero(first_keys[low] < self._beyond)
        high = np.searchsorted(first_keys, self._beyond[active])
        hits = SuffixIntervals(
            self._starts[active], self._lengths[active], low[active], high
        )
        for depth in range(self._width, self._longest, self._width):
            lower_keys, upper_keys = self._bounds(hits.starts, hits.lengths, depth)
            low = _lower_bound(
                keys[depth:], suffix_array, lower_keys, hits.low, hits.high
            )
            active = np.flatnonzero(
                (low < hits.high) & (keys[suffix_array[low] + depth] < upper_keys)
            )
            low = low[active]
            high = _lower_bound(
                keys[depth:], suffix_array, upper_keys[active], low, hits.high[active]
            )
            hits = SuffixIntervals(hits.starts[active], hits.lengths[active], low, high)
        return hits

    def _probe_keys(self, tokens: np.ndarray) -> np.ndarray:
        """Pack the words from each position, up to a sentinel, into an order-preserving key."""
        digits = np.minimum(tokens, self._n_words).astype(np.int64)
        keys = np.zeros(len(tokens) + self._longest + 1, np.int64)
        for digit_index in range(self._width):
            next_keys = keys[1 : len(tokens) + 1] * (digits < self._n_words)
            keys[: len(tokens)] = digits << (self._bits * digit_index) | next_keys
        return keys

    def _bounds(
        self, starts: np.ndarray, lengths: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open key range matching each query after its first ``depth`` words."""
        n_wildcards = self._width - np.clip(
            lengths.astype(np.int64) - depth, 0, self._width
        )
        range_sizes = 1 << (self._bits * n_wildcards)
        lower_keys = self._keys[starts + depth] & -range_sizes
        return lower_keys, lower_keys + range_sizes


class LcpIndex:
    """Suffix ``ranks`` and longest common prefix (LCP) lookups, in one step per doubling level."""

    def __init__(self, tokens: np.ndarray):
        self._levels = [
            rank.astype(np.int32) for _, rank in _iter_prefix_doubling(tokens)
        ]
        self.ranks = self._levels[-1]

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length, in tokens, of each pair of distinct suffixes."""
        lcp = np.zeros(len(left), np.int64)
        for level, rank in reversed(list(enumerate(self._levels))):
            lcp[rank[left + lcp] == rank[right + lcp]] += 1 << level
        return lcp


def _iter_prefix_doubling(
    tokens: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix order and ranks for prefix lengths 1, 2, 4, and so on.

    Both arrays are updated in place. Each step sorts only the suffixes that are still tied.
    """
    n_tokens = len(tokens)
    order = np.arange(n_tokens)
    tied = np.arange(n_tokens)
    rank = np.zeros(n_tokens + 1, np.int64)
    keys, prefix_len = tokens, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        run_offsets = find_run_offsets(keys[key_order])
        run_lengths = np.diff(run_offsets)
        rank[order[tied]] = np.repeat(tied[run_offsets[:-1]], run_lengths) + 1
        yield order, rank
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        starts = order[tied]
        keys = (
            rank[starts] * (n_tokens + 1)
            + rank[np.minimum(starts + prefix_len, n_tokens)]
        )
        prefix_len *= 2


def _lower_bound(
    keys: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = keys[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
