"""Word and shingle hashing. Text is lowercased and tokenized on ASCII whitespace."""

import numpy as np
from xxhash import xxh3_64_intdigest

# SplitMix64 increment and mixing constants (all odd).
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def word_hashes(text: str) -> np.ndarray:
    words = text.lower().encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def packed_words(kind: np.dtype, text: str) -> bytes:
    """Pack the low bits of each word hash into bytes, which are cheaper to shuffle than text."""
    return word_hashes(text).astype(kind).tobytes()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` words in text order. Shorter input returns an empty array."""
    num_shingles = max(len(words) - size + 1, 0)
    return combine_hashes(
        *(words[offset : offset + num_shingles] for offset in range(size))
    )


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine unsigned arrays element-wise into well-mixed, order-sensitive hashes."""
    hashes = first.astype(np.uint64)
    for values in others:
        hashes *= _STEP
        hashes += values
    hashes += _STEP
    hashes = (hashes ^ (hashes >> 30)) * _FIRST_MIX
    hashes = (hashes ^ (hashes >> 27)) * _SECOND_MIX
    return hashes ^ (hashes >> 31)
