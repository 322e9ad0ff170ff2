"""Wavelet matrix (Claude et al., 2015): a self-indexing representation of a sequence of ids.

The matrix has one bit plane per bit of an id. The first plane holds the most significant bits in sequence order.
Before each subsequent plane, the ids are stably partitioned by their bit in the previous plane, zeros first. A *rank*
query (counting ones) therefore maps an id's position to its position in the next plane, and a *select* query (finding
the n-th one) maps it back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512

_WORD_BITS = 64
_BLOCK_WORDS = BLOCK_BITS // _WORD_BITS
_LOW_BITS = np.array([(1 << count) - 1 for count in range(_WORD_BITS + 1)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector of ``length`` bits that supports rank and select queries.

    Bits are packed into ``blocks`` of eight little-endian words. ``ones_before`` is the rank directory: the number of
    set bits before each block.
    """

    length: int
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        padded = (
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust(_block_count(len(bits)) * BLOCK_BITS // 8, b"\0")
        )
        blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(len(bits), blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @property
    def zeros(self) -> int:
        return self.length - int(self.rank(np.array([self.length]))[0])

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(
                bit_offsets[:, None] - np.arange(0, BLOCK_BITS, _WORD_BITS),
                0,
                _WORD_BITS,
            )
        ]
        return self.ones_before[block_indices] + np.bitwise_count(
            self.blocks[block_indices] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""

        def rank_of_bit(positions: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
            return one_counts if bit else positions - one_counts

        block_starts = np.arange(len(self.blocks)) * BLOCK_BITS
        result = block_starts[
            np.searchsorted(rank_of_bit(block_starts, self.ones_before), ranks, "right")
            - 1
        ]
        step = BLOCK_BITS
        while step := step // 2:
            result += step * (
                rank_of_bit(result + step, self.rank(result + step)) <= ranks
            )
        return result

    def down(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map ``positions`` to the next plane, given the ids' ``bits`` in this plane."""
        one_counts = self.rank(positions)
        return np.where(bits, self.zeros + one_counts, positions - one_counts)


def _block_count(length: int) -> int:
    """Return the number of full blocks plus one, so that rank is also defined at position ``length``."""
    return length // BLOCK_BITS + 1


@dataclass(frozen=True)
class WaveletMatrix:
    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from fewer than 2^32 non-negative ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id), copy=False)
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(tuple(planes))

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        blocks = np.frombuffer(planes, "<u8").reshape(
            -1, _block_count(length), _BLOCK_WORDS
        )
        ones_before = np.frombuffer(ranks, "<u4").reshape(len(blocks), -1)
        return cls(
            tuple(BitPlane(length, *plane) for plane in zip(blocks, ones_before))
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize the planes and their rank directories into two contiguous buffers."""
        return b"".join(plane.blocks for plane in self.planes), b"".join(
            plane.ones_before for plane in self.planes
        )

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting the stable partitions, from the last plane to the first."""
        ids = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored_ids = np.empty_like(ids)
            restored_ids[np.flatnonzero(~bits)] = ids[: plane.zeros]
            restored_ids[np.flatnonzero(bits)] = ids[plane.zeros :] | (1 << shift)
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions`` without decoding the rest of the sequence."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.rank(positions + 1) - plane.rank(positions)
            ids = ids << 1 | bits
            positions = plane.down(positions, bits)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        return len(self._gathered(token, start, len(self) if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        leaf_range = self._gathered(token, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _gathered(self, token: int, start: int, end: int) -> range:
        """Map occurrences of ``token`` in ``[start, end)`` to the leaf level, where equal ids are contiguous."""
        if token >> len(self.planes):
            return range(0)
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.down(bounds, token >> shift & 1)
        return range(*bounds.tolist())
