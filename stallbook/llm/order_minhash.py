"""Order MinHash sketches for near-duplicate detection, with alignment to verify candidate pairs.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance" (2019), using word shingles as the k-mers.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
from xxhash import xxh3_128_digest

from stallbook.llm.words import combine_hashes, shingle_hashes, word_hashes

WORD_TYPE = np.dtype("<u4")
# Prevents floating-point error from rejecting a pair exactly at the threshold.
TOLERANCE = 1e-6

_STRIP_WIDTH = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and LSH bucketing for near-duplicate texts.

    Shingle sequences are aligned using insertions and deletions. Similarity is one minus the edits
    per column of the best alignment. This equals the Jaccard similarity of the shingles when the
    shared ones appear in the same order, and is lower when passages have been reordered.

    Attributes:
        samples: Number of shingles per sketch. The probability that two texts collide in a sketch
            is roughly their similarity raised to this power.
        sketches: Number of sketches per text. With the defaults, the false negative rate at the
            threshold is one in twenty million, or at worst one in 1,200 for texts under ten words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 4
    sketches: int = 32

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def matched_share(self) -> float:
        """Minimum matches for a pair, as a fraction of the two texts' combined shingle count."""
        return self.threshold / (1 + self.threshold)

    def sketch(self, text: str) -> tuple[bytes, np.ndarray]:
        """Return a fingerprint of the words and one LSH bucket per sketch.

        A text with at most one shingle gets no buckets, since it can only match exact duplicates.
        """
        words = word_hashes(text)
        fingerprint = xxh3_128_digest(words.tobytes())
        if len(words) <= self.shingle_words:
            return fingerprint, np.empty(0, np.int64)

        shingles = _hash_with_occurrence_index(
            shingle_hashes(words.astype(WORD_TYPE), self.shingle_words)
        )
        permuted_hashes = self._multipliers[:, None] * shingles.astype(np.uint32)
        sketch_indices = np.arange(self.sketches)
        min_positions = np.empty(
            (min(self.samples, len(shingles)), self.sketches), np.intp
        )
        for positions in min_positions:
            permuted_hashes.argmin(axis=1, out=positions)
            permuted_hashes[sketch_indices, positions] = 0xFFFFFFFF
        min_positions.sort(axis=0)
        return fingerprint, combine_hashes(
            sketch_indices, *shingles[min_positions]
        ).view(np.int64)

    def labelled_shingles(self, packed_words: bytes) -> np.ndarray:
        return _hash_with_occurrence_index(self._shingles(packed_words)).view(np.int64)

    def are_similar(self, left_words: bytes, right_words: bytes) -> bool:
        """Return whether two texts, given as packed word hashes, meet the similarity threshold."""
        left = self._shingles(left_words)
        right = self._shingles(right_words)
        min_matches = ceil(self.matched_share * (len(left) + len(right)) - TOLERANCE)
        if min(len(left), len(right)) < max(min_matches, 1):
            return False
        # Shingles found in only one text are always edits. Most near duplicates have no other edits.
        left, right = _filter_shared_values(left, right), _filter_shared_values(
            right, left
        )
        if min(len(left), len(right)) < min_matches:
            return False
        band = max(len(left), len(right)) - min_matches
        return (
            np.array_equal(left, right)
            or banded_matches(left, right, band) >= min_matches
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return combine_hashes(np.arange(self.sketches)).astype(np.uint32) | 1

    def _shingles(self, packed_words: bytes) -> np.ndarray:
        return shingle_hashes(
            np.frombuffer(packed_words, WORD_TYPE), self.shingle_words
        )


def banded_matches(
    left: np.ndarray, right: np.ndarray, band: int, width: int = _STRIP_WIDTH
) -> int:
    """Return the longest common subsequence length, using banded bit-parallel alignment.

    The result is exact if the best alignment stays within ``band`` of the diagonal, and a lower
    bound otherwise. The DP table is filled in column strips, visiting only rows the band crosses.
    Each strip row is one integer whose zero bits mark where the count increases (Hyyrö, 2004).
    """
    rows = left.tolist()
    carries = bytearray(len(left))
    matches = 0
    for start in range(0, len(right), width):
        strip = right[start : start + width].tolist()
        match_masks: dict[int, int] = {}
        for offset, value in enumerate(strip):
            match_masks[value] = match_masks.get(value, 0) | 1 << offset
        state = strip_mask = (1 << len(strip)) - 1
        for row in range(
            max(start - band, 0), min(start + len(strip) + band, len(rows))
        ):
            hits = state & match_masks.get(rows[row], 0)
            total = state + hits + carries[row]
            carries[row] = total >> len(strip)
            state = (total | (state - hits)) & strip_mask
        matches += len(strip) - state.bit_count()
    return matches


def _hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each repeat with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_indices = np.empty(len(shingles), np.uint64)
    run_offsets = np.arange(len(shingles)) - sorted_shingles.searchsorted(
        sorted_shingles
    )
    occurrence_indices[shingles.argsort(kind="stable")] = run_offsets
    return np.where(
        occurrence_indices == 0, shingles, combine_hashes(shingles, occurrence_indices)
    )


def _filter_shared_values(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    sorted_others = np.sort(others)
    return values[
        sorted_others.take(sorted_others.searchsorted(values), mode="clip") == values
    ]
