"""Verify and cluster candidate pairs within a tile, a bounded subset of an LSH bucket."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tickwright.llm.superminhash import count_differing_slots


@dataclass(frozen=True)
class Tile:
    """Concatenated non-empty shingle sets, with their sketches and current group ids."""

    shingles: np.ndarray
    offsets: np.ndarray
    sketches: np.ndarray
    groups: np.ndarray


def verify_candidates(
    tile: Tile, is_probe: np.ndarray, threshold_pct: int, max_mismatches: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each probe's index, its candidates, their Jaccard similarities and a match mask.

    Probes run in descending order of centrality and merge groups as they match, so most pairs of
    near-duplicates already share a group and need no comparison. A pair is also skipped if its
    sketches differ in more than ``max_mismatches`` slots, or if either set shares too few shingles
    with other groups to reach ``threshold_pct``.
    """
    sizes = np.diff(tile.offsets)
    starts = tile.offsets[:-1]
    groups = tile.groups.copy()
    _, ids, counts = np.unique(tile.shingles, return_inverse=True, return_counts=True)
    shingle_groups = groups[offsets_to_segment_ids(tile.offsets)]
    reference_group = np.empty_like(counts)
    reference_group[ids] = shingle_groups
    is_shared = np.zeros(len(counts), bool)
    is_shared[ids[reference_group[ids] != shingle_groups]] = True
    n_shared = np.add.reduceat(is_shared[ids], starts, dtype=np.int64)
    by_centrality = np.argsort(
        -np.add.reduceat(counts[ids], starts) / sizes, kind="stable"
    )

    is_pending = np.ones(len(sizes), bool)
    in_probe = np.zeros(len(counts), bool)
    for probe in by_centrality[is_probe[by_centrality]]:
        is_pending[probe], max_overlap = False, np.minimum(n_shared, n_shared[probe])
        can_match = 100 * max_overlap >= threshold_pct * (
            sizes + sizes[probe] - max_overlap
        )
        candidates = np.flatnonzero(is_pending & can_match & (groups != groups[probe]))
        candidates = candidates[
            count_differing_slots(tile.sketches[candidates], tile.sketches[probe])
            <= max_mismatches
        ]
        if not len(candidates):
            continue
        probe_shingles = ids[starts[probe] : tile.offsets[probe + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[ids[concat_ranges(starts[candidates], sizes[candidates])]]
        in_probe[probe_shingles] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        unions = sizes[candidates] + sizes[probe] - overlaps
        is_match = 100 * overlaps >= threshold_pct * unions
        groups[np.isin(groups, groups[candidates[is_match]])] = groups[probe]
        yield probe, candidates, overlaps / unions, is_match
