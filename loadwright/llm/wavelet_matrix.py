"""A Huffman-shaped wavelet matrix (Claude et al., 2015) for access, rank and select queries on compressed token ids."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loadwright.llm.arrays import lengths_to_offsets

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(_WORD_BITS + 1)], np.uint64)

# Number of ids reordered at a time, chosen so that their indices fit in the CPU cache.
_CHUNK_SIZE = 2**15

# One record per distinct id in a matrix, ordered by descending code length.
_ALPHABET_DTYPE = np.dtype([("token", "<u4"), ("count", "<u4"), ("depth", "u1")])


@dataclass(frozen=True)
class BitPlane:
    """A bit vector of ``length`` bits in ``blocks``, with a rank index of ones before each block (1/16 overhead)."""

    length: int
    blocks: np.ndarray
    ones_before: np.ndarray

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed()[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(
                bit_offsets[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS),
                0,
                _WORD_BITS,
            )
        ]
        return self.ones_before[block_indices] + np.bitwise_count(
            self.blocks[block_indices] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, occurrences: np.ndarray) -> np.ndarray:
        """Locate the given occurrences of ``bit``: find each block in the rank index, then binary search within it."""

        def count_matches(ends: np.ndarray, ones: np.ndarray) -> np.ndarray:
            return ones if bit else ends - ones

        block_starts = _BLOCK_BITS * np.arange(len(self.blocks))
        block_ranks = count_matches(block_starts, self.ones_before.astype(np.int64))
        positions = block_starts[np.searchsorted(block_ranks, occurrences, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            midpoints = positions + step
            positions = np.where(
                count_matches(midpoints, self.rank(midpoints)) <= occurrences,
                midpoints,
                positions,
            )
        return positions

    def zeros(self) -> int:
        """Return the number of zero bits."""
        return (
            self.length
            - int(self.ones_before[-1])
            - int(np.bitwise_count(self.blocks[-1]).sum())
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros() + ones, positions - ones)

    def reordering(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the ``descend`` mapping for all positions as (source chunk, indices in chunk, destination slice)."""
        dest_offsets = [0, self.zeros()]
        packed = self.packed()
        for start in range(0, self.length, _CHUNK_SIZE):
            count = min(_CHUNK_SIZE, self.length - start)
            bits = np.unpackbits(
                packed[start // 8 :], count=count, bitorder="little"
            ).view(bool)
            for bit, (indices,) in enumerate([(~bits).nonzero(), bits.nonzero()]):
                yield slice(start, start + count), indices, slice(
                    dest_offsets[bit], dest_offsets[bit] + len(indices)
                )
                dest_offsets[bit] += len(indices)

    def fill(self, codes: np.ndarray, mask: int) -> None:
        """Fill the plane with the ``mask`` bit of each code and build the rank index."""
        for start in range(0, self.length, _CHUNK_SIZE):
            bits = np.packbits(
                codes[start : min(start + _CHUNK_SIZE, self.length)] & mask != 0,
                bitorder="little",
            )
            self.packed()[start // 8 : start // 8 + len(bits)] = bits
        self.ones_before[1:] = np.cumsum(np.bitwise_count(self.blocks[:-1]))[
            _BLOCK_WORDS - 1 :: _BLOCK_WORDS
        ]

    def packed(self) -> np.ndarray:
        """Return a byte view of the packed bits."""
        return self.blocks.reshape(-1).view(np.uint8)


class WaveletMatrix:
    """A sequence of ids stored as bit planes, where plane ``n`` holds the n-th bit of each Huffman code that has one.

    Between planes the ids are stably partitioned by bit, zeros first, so rank queries map a position from one plane to
    the next. Codes are assigned so that ids whose codes end on a plane sort last, grouped by id, and are omitted from
    later planes. The total size of the planes is close to the entropy of the ids.
    """

    def __init__(
        self,
        alphabet: np.ndarray,
        blocks: np.ndarray | None = None,
        ones_before: np.ndarray | None = None,
    ):
        self.alphabet = alphabet
        # Start offset of each id's run of occurrences after the last plane of its code.
        self._leaf_starts = lengths_to_offsets(alphabet["count"])
        self.length = int(self._leaf_starts[-1])
        depths = alphabet["depth"]
        self._deeper = [
            np.count_nonzero(depths > level)
            for level in range(depths.max(initial=0) + 1)
        ]
        plane_lengths = self._leaf_starts[self._deeper[:-1]]
        block_offsets = lengths_to_offsets(plane_lengths // _BLOCK_BITS + 1)
        self.blocks = (
            np.zeros((block_offsets[-1], _BLOCK_WORDS), "<u8")
            if blocks is None
            else blocks
        )
        self.ones_before = (
            np.zeros(block_offsets[-1], "<u4") if ones_before is None else ones_before
        )
        self.planes = [
            BitPlane(length, self.blocks[start:end], self.ones_before[start:end])
            for length, start, end in zip(
                plane_lengths.tolist(), block_offsets, block_offsets[1:]
            )
        ]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from fewer than 2**32 unsigned ids."""
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts)
        tokens = tokens[np.argsort(counts[tokens], kind="stable")]
        matrix = cls(
            np.rec.fromarrays(
                [
                    tokens,
                    counts[tokens],
                    _huffman_code_lengths(counts[tokens].tolist()),
                ],
                _ALPHABET_DTYPE,
            )
        )

        codebook = np.zeros(
            len(counts), np.min_scalar_type(2 ** len(matrix.planes) - 1)
        )
        codebook[tokens] = matrix._codes(np.arange(len(tokens)))
        codes = codebook[ids]
        next_codes = np.empty_like(codes)
        for level, plane in enumerate(matrix.planes):
            plane.fill(codes, 1 << level)
            for chunk, indices, destination in plane.reordering():
                codes[chunk].take(indices, out=next_codes[destination], mode="clip")
            codes, next_codes = next_codes, codes
        return matrix

    @classmethod
    def from_buffers(
        cls, alphabet: bytes, planes: bytes, ranks: bytes
    ) -> "WaveletMatrix":
        """Load a matrix from the output of ``to_buffers`` without copying or decoding it."""
        blocks = np.frombuffer(planes, "<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            np.frombuffer(alphabet, _ALPHABET_DTYPE),
            blocks,
            np.frombuffer(ranks, "<u4"),
        )

    def to_buffers(self) -> dict[str, bytes]:
        """Serialize the matrix to named byte buffers."""
        arrays = {
            "alphabet": self.alphabet,
            "planes": self.blocks,
            "ranks": self.ones_before,
        }
        return {name: values.tobytes() for name, values in arrays.items()}

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        positions = positions.copy()
        for plane in self.planes:
            is_active = positions < plane.length
            positions[is_active] = plane.descend(
                plane.bits(positions[is_active]), positions[is_active]
            )
        return self.alphabet["token"][
            np.searchsorted(self._leaf_starts, positions, "right") - 1
        ].astype(np.int64)

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of ``token`` before each position."""
        leaf_start, path = self._path(token)
        for plane, bit in path:
            positions = plane.descend(bit, positions)
        return positions - leaf_start if path else np.zeros_like(positions)

    def count(self, token: int) -> int:
        """Return the total number of occurrences of ``token``."""
        return int(self.rank(token, np.array([self.length]))[0])

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given occurrences of ``token``. Occurrence indices must be in ``[0, count)``."""
        leaf_start, path = self._path(token)
        positions = leaf_start + occurrences
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros())
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each plane's permutation, starting from the last plane."""
        tokens = self.alphabet["token"]
        ids = np.repeat(
            tokens.astype(np.min_scalar_type(tokens.max(initial=0))),
            self.alphabet["count"],
        )
        next_ids = ids.copy()
        for plane in reversed(self.planes):
            for chunk, indices, destination in plane.reordering():
                next_ids[chunk][indices] = ids[destination]
            ids, next_ids = next_ids, ids
        return ids

    def _path(self, token: int) -> tuple[int, list[tuple[BitPlane, int]]]:
        """Return a token's leaf offset and its path of (plane, bit) pairs. The path is empty if the token is absent."""
        leaves = np.flatnonzero(self.alphabet["token"].astype(np.int64) == token)
        if not len(leaves):
            return 0, []
        code = int(self._codes(leaves)[0])
        planes = self.planes[: self.alphabet["depth"][leaves[0]]]
        return self._leaf_starts[leaves[0]], [
            (plane, code >> level & 1) for level, plane in enumerate(planes)
        ]

    def _codes(self, leaves: np.ndarray) -> np.ndarray:
        """Return the Huffman codes for the given alphabet indices, least significant bit first.

        On a plane with ``n`` nodes, node ``i`` has children ``i`` and ``n + i``. Leaves come last among the children.
        """
        depths = self.alphabet["depth"][leaves]
        n_internal = 0
        nodes, codes = np.zeros((2, len(leaves)), np.int64)
        for level in reversed(range(len(self.planes))):
            nodes = np.where(
                depths == level + 1,
                n_internal + leaves - self._deeper[level + 1],
                nodes,
            )
            n_internal = (
                n_internal + self._deeper[level] - self._deeper[level + 1] + 1
            ) // 2
            bits, nodes = np.divmod(nodes, n_internal)
            codes |= bits << level
        return codes


def _huffman_code_lengths(counts: list[int]) -> list[int]:
    """Compute Huffman code lengths (at least 1) for counts sorted in ascending order.

    Uses the two-queue algorithm: leaves and merged nodes each form a sorted queue, separated by an infinite sentinel.
    """
    n_leaves = len(counts)
    weights = [*counts, *[math.inf] * (n_leaves + 1)]
    parents = [0] * (2 * n_leaves)
    leaf, node = 0, n_leaves + 1
    for parent in range(n_leaves + 1, 2 * n_leaves):
        total = 0
        for _ in range(2):
            child = leaf if weights[leaf] <= weights[node] else node
            leaf = leaf + (child == leaf)
            node = node + (child == node)
            parents[child], total = parent, total + weights[child]
        weights[parent] = total
    depths = [0] * (2 * n_leaves)
    for child in reversed(range(2 * n_leaves - 1)):
        depths[child] = depths[parents[child]] + 1
    return depths[:n_leaves]
