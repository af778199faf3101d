"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from svframes.llm import ragged

BITS = LANES = 64
PLANES_PER_CHECK = 8
BLOCKS_PER_STEP = 1 << 16

_ALL_LANES = ~np.uint64(0)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j < ends[i] whose fingerprints are within Hamming distance ``radius``.

    Fingerprints are transposed into blocks: word b of a block holds bit b of its 64 fingerprints, one per lane.
    """
    fingerprints = fingerprints.view(np.uint64)
    planes = _to_bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_block = (probes + 1) // LANES
    n_blocks = (ends[probes] - 1) // LANES - first_block + 1
    split_points = np.flatnonzero(np.diff(np.cumsum(n_blocks) // BLOCKS_PER_STEP)) + 1
    for batch in np.split(np.arange(len(probes)), split_points):
        probe = np.repeat(probes[batch], n_blocks[batch])
        block = ragged.expand_ranges(first_block[batch], n_blocks[batch])
        lane_mask = _lane_mask_from(probe + 1 - block * LANES) & ~_lane_mask_from(
            ends[probe] - block * LANES
        )
        probe, block, lane_mask = _filter_within_radius(
            fingerprints, planes, probe, block, lane_mask, radius
        )
        match_idx, lane = np.nonzero(_unpack_bits(lane_mask))
        yield probe[match_idx], block[match_idx] * LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < LANES,
        _ALL_LANES << np.clip(start, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _filter_within_radius(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probe: np.ndarray,
    block: np.ndarray,
    lane_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mask out the lanes of each (probe, block) pair that exceed the radius, and prune pairs with no active lanes.

    Distance counters are also bit-sliced, with one word per binary digit, so half adders update all lanes at once.
    They are initialized so that a carry out of the most significant digit means the radius is exceeded.
    """
    n_digits = radius.bit_length()
    bias = (1 << n_digits) - 1 - radius
    counters = [
        np.full(len(probe), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(n_digits)
    ]
    for first_plane in range(0, BITS, PLANES_PER_CHECK):
        probe_fingerprints = fingerprints[probe]
        for bit in range(first_plane, first_plane + PLANES_PER_CHECK):
            carry = (
                planes[bit][block]
                ^ (probe_fingerprints >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES
            )
            for digit, counter in enumerate(counters):
                counters[digit], carry = counter ^ carry, counter & carry
            lane_mask = lane_mask & ~carry
        active_idx = np.flatnonzero(lane_mask)
        probe, block, lane_mask, *counters = (
            column[active_idx] for column in (probe, block, lane_mask, *counters)
        )
    return probe, block, lane_mask
