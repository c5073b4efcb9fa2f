"""Prefix filtering with k-wise signatures: any two similar sets share at least one signature.

Tokens are sorted by ascending frequency and partitioned into classes. The rarest class is indexed
by single tokens and the k-th class by k-token combinations, which are far more selective. To bound
the number of combinations, they are generated only within small hash groups of each class.

If two sets share no combination from a group of m tokens, at least m - k + 1 of those tokens are
missing from the other set. The prefix is therefore extended until this *coverage*, summed over all
groups, exceeds the number of tokens a similar set may be missing. The number of groups depends on
the size of the smaller set in a pair, bucketed into power-of-two levels, so each set also
generates signatures for every level that a smaller similar set could have.

See Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tickwright.llm.arrays import concat_ranges, find_run_offsets, splitmix64_mix


def prefix_signatures(
    size: int,
    tokens: np.ndarray,
    counts: np.ndarray,
    percent: int,
    class_thresholds: Sequence[int],
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield a set's signatures per level, their overlap bounds, and whether it is the set's level.

    ``tokens`` holds only those of the set's ``size`` tokens that occur in other sets; the rest sort
    first and match nothing. A signature's overlap bound (its *reach*) is the maximum overlap with
    any set for which it is the first shared signature. ``class_thresholds`` are the minimum counts
    at which tokens are combined into pairs, triples, and so on.
    """
    order = np.lexsort((tokens, counts))
    tokens = tokens[order]
    arities = 1 + np.searchsorted(class_thresholds, counts[order], "right")
    min_overlap = _min_overlap(size, percent)
    for level in candidate_size_levels(size, percent):
        # Each group loses up to k - 1 tokens of coverage, and the full set must still have enough.
        slack = _min_overlap(1 << (level - 1), percent) - 1
        n_groups = slack // max(1, sum(range(len(class_thresholds) + 1)))
        level_arities = arities if n_groups else np.ones_like(arities)
        signatures, overlap_bounds = _hash_combinations(
            tokens, level_arities, max(1, n_groups), min_overlap
        )
        yield splitmix64_mix(signatures) + np.uint64(
            level
        ), overlap_bounds, level == size.bit_length()


def candidate_size_levels(size: int, percent: int) -> range:
    """Return the possible levels (size bit lengths) of a similar set no larger than this one."""
    return range(_min_overlap(size, percent).bit_length(), size.bit_length() + 1)


def _min_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _hash_combinations(
    tokens: np.ndarray, arities: np.ndarray, n_groups: int, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    group_ids = arities * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    group_sizes = np.diff(find_run_offsets(group_ids[group_order]))
    rank_in_group = concat_ranges(np.zeros_like(group_sizes), group_sizes)

    adds_coverage = np.empty(len(tokens), bool)
    adds_coverage[group_order] = rank_in_group >= arities[group_order] - 1
    overlap_bounds = len(tokens) - (np.cumsum(adds_coverage) - adds_coverage)
    in_prefix = (adds_coverage & (overlap_bounds >= min_overlap))[group_order]
    tokens = tokens[group_order]
    arities = arities[group_order]
    overlap_bounds = overlap_bounds[group_order]

    # Hash each combination as the sum of its tokens, building it backwards from its last token.
    last_idx = first_idx = np.flatnonzero(in_prefix)
    sums, length = tokens[last_idx], 1
    while (is_incomplete := arities[last_idx] > length).any():
        n_choices = np.where(is_incomplete, rank_in_group[first_idx], 1)
        first_idx = concat_ranges(
            np.where(is_incomplete, first_idx - n_choices, first_idx), n_choices
        )
        last_idx, sums, is_incomplete = (
            np.repeat(array, n_choices) for array in (last_idx, sums, is_incomplete)
        )
        sums += tokens[first_idx] * is_incomplete
        length += 1
    return sums, overlap_bounds[last_idx]
