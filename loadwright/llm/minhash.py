"""Word shingling and MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import GOLDEN_RATIO, mix64, run_start_mask
from loadwright.llm.words import Words

_SHINGLE_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer words yields one shingle containing all of them. A text with no words yields an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = _hash_ngrams(hashes, shingle_size)
    shingle_sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        is_short = end - start < shingle_size
        doc_shingles = np.sort(
            _hash_ngrams(hashes[start:end], end - start)
            if is_short
            else shingles[start : end - shingle_size + 1]
        )
        shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature: a 32-bit fingerprint of its minimum shingle under each permutation.

    Shingles are permuted by the low 32 bits of their hash, and the high 32 bits serve as the fingerprint. The minimum
    itself is biased towards small values, so storing it would cause far more collisions between unrelated sets.
    """
    multipliers = (
        mix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO
        ).astype(np.uint32)[:, None]
        | 1
    )

    def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
        return shingles[(multipliers * (shingles.astype(np.uint32) | 1)).argmin(axis=1)]

    signatures = np.zeros((len(shingle_sets), num_permutations), "<u4")
    for signature, shingles in zip(signatures, shingle_sets):
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            min_shingles = select_min_shingles(
                np.concatenate(
                    [min_shingles, shingles[start : start + _SHINGLE_BATCH_SIZE]]
                )
            )
            signature[:] = min_shingles >> np.uint64(32)
    return signatures


def compute_parity_sketches(
    shingle_sets: list[np.ndarray], num_words: int
) -> np.ndarray:
    """Compute a sketch of ``64 * num_words`` bits per set, where a bit is 1 if an odd number of shingles hash to it.

    Shared shingles cancel out under XOR, so the Hamming distance between two sketches is a lower bound on the size of
    the sets' symmetric difference.
    """
    num_bits = 64 * num_words
    parity_bits = [
        np.bincount((shingles % np.uint64(num_bits)).view(np.int64), minlength=num_bits)
        & 1
        == 1
        for shingles in shingle_sets
    ]
    return np.packbits(parity_bits, axis=1).view("<u8")


def count_shared_shingles(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty shingle sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def _hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``n`` hashes."""
    ngram_hashes = hashes[: max(0, len(hashes) - n + 1)]
    for offset in range(1, n):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO + hashes[offset : offset + len(ngram_hashes)]
        )
    return mix64(ngram_hashes)
