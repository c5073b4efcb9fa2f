"""Extend suffix array window matches to the longest match for each (document, test item) pair.

Only words inside a matched window can be part of a match. The suffixes starting at those words,
from both the shard and the test set, are ranked together. A document suffix then has its longest
common prefix (LCP) with one of its two neighbours among an item's suffixes, so a copied passage of
n words takes O(n log n) steps, however repetitive it is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickwright.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from tickwright.llm.suffix_array import LcpIndex, SuffixIntervals, with_unique_sentinels

_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ConcatenatedTexts:
    """The concatenated tokens of sentinel-terminated texts, and each text's start offset."""

    tokens: np.ndarray
    starts: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.starts, positions, "right") - 1


def find_match_spans(suffix_array: np.ndarray, hits: SuffixIntervals) -> np.ndarray:
    """Return the maximal (start, end) spans of the shard covered by matched windows."""
    _, unique_idx = np.unique(
        hits.lengths * np.int64(len(suffix_array)) + hits.low, return_index=True
    )
    sizes = (hits.high - hits.low)[unique_idx]
    starts = suffix_array[concat_ranges(hits.low[unique_idx], sizes)]
    return _merge_intervals(starts, np.repeat(hits.lengths[unique_idx], sizes))


def find_longest_matches(
    shard: ConcatenatedTexts,
    suffix_array: np.ndarray,
    spans: np.ndarray,
    test: ConcatenatedTexts,
    hits: SuffixIntervals,
) -> np.ndarray:
    """Return the longest match for each (document, item) pair, sorted by document.

    Each row is (document, item, length, word offset in the document, word offset in the item). Ties
    are broken by the earliest position in the document, then by the earliest in the item.
    """
    if not len(spans):
        return np.empty((0, 5), np.int64)
    neighbours = _SuffixNeighbourIndex(shard, spans, test, hits)
    batches = []
    for items, positions in _iter_occurrences(
        suffix_array, test.owners(hits.starts), hits
    ):
        lengths, nearest = neighbours.longest(items, positions)
        docs = shard.owners(positions)
        best = np.lexsort((positions, -lengths, docs, items))
        best = best[find_run_offsets(items[best], docs[best])[:-1]]
        docs = docs[best]
        items = items[best]
        positions = positions[best]
        lengths = lengths[best]
        test_positions = neighbours.earliest(items, positions, lengths, nearest[best])
        word_offsets = (
            positions - shard.starts[docs],
            test_positions - test.starts[items],
        )
        batches.append(np.column_stack([docs, items, lengths, *word_offsets]))
    rows = np.concatenate(batches)
    return rows[np.argsort(rows[:, 0], kind="stable")]


class _SuffixNeighbourIndex:
    """Matched test suffixes, sorted within each item and ranked with the matched shard suffixes."""

    def __init__(
        self,
        shard: ConcatenatedTexts,
        spans: np.ndarray,
        test: ConcatenatedTexts,
        hits: SuffixIntervals,
    ):
        self._places, shard_tokens = _extract_spans(shard, spans)
        test_positions, test_tokens = _extract_spans(
            test, _merge_intervals(hits.starts, hits.lengths)
        )
        tokens = np.concatenate([shard_tokens, test_tokens])
        self._prefixes = LcpIndex(with_unique_sentinels(tokens, tokens.max() + 1))
        suffixes = len(shard_tokens) + np.searchsorted(test_positions, hits.starts)
        keys = self._keys_of(test.owners(hits.starts), suffixes)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._suffixes = suffixes[order]
        self._starts = hits.starts[order]

    def longest(
        self, items: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum LCP length and its test suffix index per (item, shard position)."""
        shard_suffixes = np.searchsorted(self._places, positions)
        next_idx = np.searchsorted(self._keys, self._keys_of(items, shard_suffixes))
        prev_lcp, next_lcp = (
            self._agreement(items, shard_suffixes, idx)
            for idx in (next_idx - 1, next_idx)
        )
        return np.maximum(prev_lcp, next_lcp), next_idx - (prev_lcp > next_lcp)

    def earliest(
        self,
        items: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        nearest: np.ndarray,
    ) -> np.ndarray:
        """Return the earliest start among the item's suffixes with the same LCP length.

        These suffixes form a contiguous range around ``nearest``.
        """
        shard_suffixes = np.searchsorted(self._places, positions)
        first = nearest.copy()
        last = nearest.copy()
        for step in 1 << np.arange(len(self._keys).bit_length())[::-1]:
            first[
                self._agreement(items, shard_suffixes, first - step) == lengths
            ] -= step
            last[self._agreement(items, shard_suffixes, last + step) == lengths] += step
        bounds = np.column_stack([first, last + 1]).ravel()
        return np.minimum.reduceat(np.append(self._starts, 0), bounds)[::2]

    def _keys_of(self, items: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        return items << 32 | self._prefixes.ranks[suffixes]

    def _agreement(
        self, items: np.ndarray, shard_suffixes: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return LCP lengths, or zero where ``idx`` does not point to a suffix of the item."""
        clipped_idx = np.clip(idx, 0, len(self._keys) - 1)
        valid = (clipped_idx == idx) & (self._keys[clipped_idx] >> 32 == items)
        lengths = np.zeros(len(idx), np.int64)
        lengths[valid] = self._prefixes.lengths(
            shard_suffixes[valid], self._suffixes[idx[valid]]
        )
        return lengths


def _iter_occurrences(
    suffix_array: np.ndarray, items: np.ndarray, hits: SuffixIntervals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window occurrences as (items, shard positions) batches, never splitting an item."""
    _, unique_idx = np.unique(items * len(suffix_array) + hits.low, return_index=True)
    items = items[unique_idx]
    low = hits.low[unique_idx]
    sizes = (hits.high - hits.low)[unique_idx]
    item_offsets = lengths_to_offsets(sizes)[np.searchsorted(items, items)]
    for start, stop in pairwise(find_run_offsets(item_offsets // _PAIRS_PER_BATCH)):
        batch = slice(start, stop)
        yield np.repeat(items[batch], sizes[batch]), suffix_array[
            concat_ranges(low[batch], sizes[batch])
        ]


def _merge_intervals(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals into (start, end) rows."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return np.column_stack([starts[is_boundary[:-1]], max_ends[is_boundary[1:]]])


def _extract_spans(
    texts: ConcatenatedTexts, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans' positions and tokens, with an extra slot holding -1 after each span."""
    sizes = spans[:, 1] - spans[:, 0] + 1
    positions = concat_ranges(spans[:, 0], sizes)
    tokens = texts.tokens[positions]
    tokens[np.cumsum(sizes) - 1] = -1
    return positions, tokens
