"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed into bit planes: one machine word holds the same bit for a block of 64
fingerprints. Each operation compares a probe with a whole block. The 64 distances are accumulated
in bit-sliced counters, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from bargain_radar.llm.arrays import chunk_by_weight, concat_ranges

BITS = 64

_ALL_LANES_MASK = np.uint64(2**BITS - 1)
_COMPARISONS_PER_BATCH = 32_768

# Adjacent bits often match within a bucket by construction, so each pass reads strided bits.
_BIT_PLANE_PASSES = np.arange(BITS).reshape(8, 8).T.tolist()


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that bit `i` of `[b, block]` is bit `b` of fingerprint `64 * block + i`."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % BITS))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, group_offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all same-group index pairs with a Hamming distance of at most `radius`."""
    planes = to_bit_planes(fingerprints)
    group_ends = np.repeat(group_offsets[1:], np.diff(group_offsets))
    probes = np.flatnonzero(np.arange(1, len(group_ends) + 1) < group_ends)
    first_blocks = (probes + 1) // BITS
    block_counts = (group_ends[probes] - 1) // BITS - first_blocks + 1
    for chunk in chunk_by_weight(block_counts, _COMPARISONS_PER_BATCH):
        probe = np.repeat(probes[chunk], block_counts[chunk])
        block = concat_ranges(first_blocks[chunk], block_counts[chunk])
        lane_masks = _lane_mask_from(probe + 1 - block * BITS) & ~_lane_mask_from(
            group_ends[probe] - block * BITS
        )
        match_indices, lane_masks = _filter_within_radius(
            planes, fingerprints[probe], block, lane_masks, radius
        )
        is_match = np.unpackbits(
            lane_masks.astype("<u8").view(np.uint8), bitorder="little"
        )
        row, lane = np.nonzero(is_match.reshape(-1, BITS))
        yield probe[match_indices[row]], block[match_indices[row]] * BITS + lane


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES_MASK << np.clip(first_lane, 0, BITS - 1).astype(np.uint64),
        0,
    )


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probe-block comparisons with a match within `radius`.

    The counters are initialized to overflow once the distance exceeds the radius. A carry-save
    adder consumes two planes at a time. A block is pruned after the pass in which its last active
    lane overflows.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK * (bias >> digit & 1))
        for digit in range(num_digits)
    ]
    indices = np.arange(len(lane_masks))
    for bits in _BIT_PLANE_PASSES:
        for bit_pair in zip(bits[::2], bits[1::2]):
            diff_a, diff_b = (
                planes[bit].take(blocks) ^ -(probes >> bit & 1) for bit in bit_pair
            )
            partial_sum = diff_a ^ diff_b
            carry = (diff_a & diff_b) | (counters[0] & partial_sum)
            counters[0] ^= partial_sum
            for digit in range(1, num_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        indices, probes, blocks, lane_masks = (
            indices[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = [counter[active] for counter in counters]
    return indices, lane_masks
