"""Bit-sliced Hamming comparison of 64-bit fingerprints.

Fingerprints are stored transposed: plane b of a block is one machine word that holds bit b of 64
fingerprints. One XOR therefore compares a bit of a probe with the whole block, and the 64 distances
are accumulated in vertical counters, with one word per counter bit.
"""

import numpy as np

from spokewise.llm.batches import concat_ranges, slices_by_cost

BITS = 64
PLANES_PER_CHECK = 8
BLOCKS_PER_STEP = 1 << 14

_LANE_MASKS = np.array([(1 << n_lanes) - 1 for n_lanes in range(BITS + 1)], np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where bit i of `planes[b, k]` is bit b of fingerprint 64 * k + i."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _find_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return (probe, lane) indices within `radius`."""
    counter_bits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    bias = (1 << counter_bits) - 1 - radius
    counters = np.zeros((counter_bits, len(probes)), np.uint64)
    counters[[bool(bias >> digit & 1) for digit in range(counter_bits)]] = _LANE_MASKS[
        BITS
    ]
    probe_indices = np.arange(len(probes))

    for first_plane in range(0, BITS, PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[bit, blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
            )
            # A carry-save adder sums two planes at once and propagates a single carry.
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | partial_sum & counters[0]
            counters[0] ^= partial_sum
            for digit in range(1, counter_bits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        probe_indices, probes, blocks, lane_masks = (
            probe_indices[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = counters[:, active]

    matched_probes, matched_lanes = np.nonzero(_unpack_bits(lane_masks))
    return probe_indices[matched_probes], matched_lanes


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) pair. Every item points to the lowest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_cluster_roots(
    fingerprints: np.ndarray, group_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its group.

    Groups are contiguous, and `group_ends` holds the exclusive end of each fingerprint's group.
    """
    planes = to_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    probe_indices = np.flatnonzero(roots + 1 < group_ends)
    first_blocks = (probe_indices + 1) // BITS
    n_blocks = (group_ends[probe_indices] - 1) // BITS + 1 - first_blocks
    for chunk in slices_by_cost(n_blocks, BLOCKS_PER_STEP):
        probes = np.repeat(probe_indices[chunk], n_blocks[chunk])
        blocks = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        group_masks = _LANE_MASKS[np.minimum(group_ends[probes] - blocks * BITS, BITS)]
        self_or_earlier_masks = _LANE_MASKS[np.maximum(probes + 1 - blocks * BITS, 0)]
        lane_masks = group_masks & ~self_or_earlier_masks
        matched_probes, matched_lanes = _find_within_radius(
            fingerprints[probes], planes, blocks, lane_masks, radius
        )
        roots = _union_sets(
            roots, probes[matched_probes], blocks[matched_probes] * BITS + matched_lanes
        )
    return roots
