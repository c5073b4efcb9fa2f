"""SuperMinHash signatures, and the LSH band keys and b-bit sketches derived from them.

Each set element assigns the ranks 0, 1, 2, ... to its own random permutation of the slots, adding a
random fraction to each rank, and every slot keeps its minimum. As with MinHash, two sets match in a
slot with probability equal to their Jaccard similarity. However, an element with a small value in
one slot has larger values in the others, which reduces the variance by up to half. Once all of a
set's slots are filled, no later rank can lower them, so the algorithm terminates early: a long text
needs one random draw per element instead of one per element and slot.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation", 2017.
"""

import numpy as np

from tickwright.llm.arrays import offsets_to_segment_ids, splitmix64_mix

WORD_BITS = 64

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 32
# State increment of the SplitMix64 generator. Each element seeds its own generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute one signature row for each set of 64-bit ``elements``.

    Each slot holds a rank in its high bits and a fraction in its low 32 bits. Every Fisher-Yates
    shuffle step is vectorized across the elements.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT)
    set_ids = offsets_to_segment_ids(offsets)
    is_active = np.diff(offsets) > 0
    swaps = np.empty((len(elements), 0), np.min_scalar_type(n_slots - 1))
    for rank in range(n_slots):
        if not len(elements):
            break
        elements = elements + np.uint64(_GOLDEN_GAMMA)
        draws = splitmix64_mix(elements)
        high_bits = draws >> _FRACTION_BITS
        fractions = draws & ((1 << _FRACTION_BITS) - 1)
        positions = (rank + (high_bits * (n_slots - rank) >> _FRACTION_BITS)).astype(
            swaps.dtype
        )
        slots = set_ids * n_slots + _resolve_permuted_slots(positions, swaps)
        np.minimum.at(
            signatures.reshape(-1), slots, fractions | (rank << _FRACTION_BITS)
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        active_indices = np.flatnonzero(is_active[set_ids])
        elements = elements[active_indices]
        set_ids = set_ids[active_indices]
        swaps = np.column_stack(
            [swaps.take(active_indices, axis=0), positions[active_indices]]
        )
    return signatures


def _resolve_permuted_slots(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Return the slots at ``positions`` after each step i swaps position i with ``swaps[:, i]``.

    Tracing back the few swaps that affect a position avoids storing a permutation per element.
    """
    slots = positions.copy()
    moved = np.arange(len(positions))
    rows, steps = np.nonzero(swaps == positions[:, None])
    while len(rows):
        is_latest = np.append(rows[1:] != rows[:-1], True)
        moved = moved[rows[is_latest]]
        steps = steps[is_latest, None]
        slots[moved] = steps[:, 0]
        rows, steps = np.nonzero(
            (swaps[moved] == steps) & (np.arange(swaps.shape[1]) < steps)
        )
    return slots


def choose_band_layout(
    similarity: float, n_slots: int, miss_rate: float
) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that satisfy ``miss_rate``.

    ``miss_rate`` is the maximum false negative rate for a pair with the given ``similarity``.
    """
    for width in range(n_slots, 0, -1):
        for n_bands in range(1, n_slots // width + 1):
            if (1 - similarity**width) ** n_bands <= miss_rate:
                return n_bands, width
    raise ValueError(
        f"{n_slots} slots are too few to find pairs of similarity {similarity}"
    )


def band_keys(signatures: np.ndarray, n_bands: int, width: int) -> np.ndarray:
    """Hash each band's index and slot values into an LSH bucket key, for every signature."""
    bands = signatures[:, : n_bands * width].reshape(len(signatures), n_bands, width)
    keys = splitmix64_mix(np.arange(n_bands))
    for slot in range(width):
        keys = splitmix64_mix(keys + bands[:, :, slot])
    return keys.view(np.int64)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Pack the two lowest bits of each slot into 64-bit words: bit 0 of all slots, then bit 1.

    See Li and König, "b-Bit Minwise Hashing", WWW 2010.
    """
    low_bytes = signatures.astype(np.uint8)
    return np.packbits(np.hstack([low_bytes & 1, low_bytes & 2]), axis=1).view(np.int64)


def count_differing_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the slots that differ between each pair of sketch rows."""
    low, high = np.hsplit((left ^ right).view(np.uint64), 2)
    return np.bitwise_count(low | high).sum(axis=1)


def max_differing_slots(similarity: float, n_slots: int, miss_rate: float) -> int:
    """Return the threshold on the number of differing slots between two sketches.

    A pair with the given ``similarity`` exceeds it with probability at most ``miss_rate``.
    """
    p_mismatch = (1 - similarity) * 3 / 4
    pmf = np.ones(1)
    for _ in range(n_slots):
        pmf = np.convolve(pmf, [1 - p_mismatch, p_mismatch])
    return int(np.count_nonzero(np.cumsum(pmf[::-1]) > miss_rate)) - 1
