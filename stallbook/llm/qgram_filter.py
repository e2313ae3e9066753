"""Approximate substring matching of benchmark items, within a maximum character edit distance.

By the q-gram lemma, a window of w characters that is k edits from a substring of the text shares at
least w + 1 - q(k + 1) of its q-grams with it, and these lie on k + 1 adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands, and a window is aligned only in bands
where it meets this bound. The filter has no false negatives. See Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

# Batch size limits. Long or repetitive texts are searched in overlapping chunks.
HITS_AT_ONCE = 500_000
WINDOWS_AT_ONCE = 20_000

_SPACE = ord(" ")
_SENTINEL_CODE_POINT = sys.maxunicode + 1
_HASH_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class EditBudget:
    """Fuzzy matching thresholds for benchmark contamination.

    A leak is an approximate match of one window of an item, or of the whole item if it is shorter.
    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space.
    Lengths and edit distances are measured after this normalization.

    Attributes:
        edit_rate: Insertions, deletions and substitutions allowed per character of the window.
        min_chars: Minimum item length. Shorter items are too common to indicate contamination and
            never match.
    """

    window: int = 64
    edit_rate: float = 0.08
    min_chars: int = 20

    def __post_init__(self):
        if not (0 <= self.edit_rate < 0.5 and 1 <= self.min_chars <= self.window):
            raise ValueError("need 0 <= edit_rate < 0.5 and 1 <= min_chars <= window")

    def edits(self, length: int) -> int:
        return int(self.edit_rate * min(length, self.window) + 1e-9)

    def gram_size(self, length: int) -> int:
        """Return the largest q for which the q-gram lemma guarantees at least q shared q-grams."""
        return (min(length, self.window) + 1) // (self.edits(length) + 2)


def normalize_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and a mask of their source characters in ``text``."""
    codes = _build_case_fold_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    codes = codes[keep_mask]
    return (codes[:-1] if len(codes) and codes[-1] == _SPACE else codes), keep_mask


class QGramIndex:
    """Inverted index of q-gram offsets in concatenated, normalized items that use the same q."""

    def __init__(self, items: Sequence[tuple[object, np.ndarray]], budget: EditBudget):
        self._ids = [item_id for item_id, _ in items]
        self._lengths = np.array([len(codes) for _, codes in items])
        self._q = budget.gram_size(self._lengths[0])
        self._windows = np.minimum(self._lengths, budget.window)
        self._edits = np.array([budget.edits(length) for length in self._lengths])
        self._needed = self._windows + 1 - self._q * (self._edits + 1)
        # Bands are two strides wide, so any stride-long run of diagonals fits within a single band.
        self._stride = int(self._edits.max()) + 1
        self._reach = int(self._windows.max()) + self._stride

        gap = np.zeros(budget.window, np.uint32)
        self._codes = np.concatenate(
            [part for _, codes in items for part in (codes, gap)]
        )
        self._item_at = np.repeat(
            np.arange(len(items), dtype=np.int32), self._lengths + len(gap)
        )
        self._starts = self._item_at.searchsorted(np.arange(len(items)))

        offsets = _concat_ranges(self._starts, self._lengths - self._q + 1)
        qgrams = _hash_qgrams(self._codes, self._q)[offsets]
        self._places = offsets[qgrams.argsort(kind="stable")].astype(np.int32)
        self._grams, self._counts = np.unique(qgrams, return_counts=True)
        self._firsts = self._counts.cumsum() - self._counts
        self._shift = 32 - min(len(self._grams).bit_length() + 4, 24)
        self._may_have = np.zeros(1 << (32 - self._shift), bool)
        self._may_have[self._grams >> self._shift] = True

    def leaks(self, codes: np.ndarray) -> Iterator[tuple[object, int, int, int, float]]:
        """Yield (item id, start, end, minimum edits, coverage) for each item found in ``codes``.

        Start and end are offsets into ``codes``. Coverage is the fraction of the item that matched.
        """
        matches = np.empty((4, 0), np.int64)
        for positions, item_offsets in self._hits(codes):
            bands, windows = self._candidates(positions, item_offsets)
            for start in range(0, len(windows), WINDOWS_AT_ONCE):
                batch = slice(start, start + WINDOWS_AT_ONCE)
                pending = ~np.isin(windows[batch], matches[0][matches[1] == 0])
                aligned = self._aligned(
                    codes, bands[batch][pending], windows[batch][pending]
                )
                matches = np.hstack([matches, aligned])
                matches = matches[:, np.lexsort(matches[::-1])]
                matches = matches[:, np.diff(matches[0], prepend=-1) > 0]
        for item in set(self._item_at[matches[0]].tolist()):
            windows, edits, starts, ends = matches[:, self._item_at[matches[0]] == item]
            covered = (
                np.minimum(np.diff(windows), self._windows[item]).sum()
                + self._windows[item]
            )
            coverage = float(covered / self._lengths[item])
            yield self._ids[item], int(starts.min()), int(ends.max()), int(
                edits.min()
            ), coverage

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of shared q-grams as (text positions, offsets in the concatenated items)."""
        qgrams = _hash_qgrams(codes, self._q)
        positions = self._may_have.take(qgrams >> self._shift).nonzero()[0]
        qgrams = qgrams[positions]
        entries = self._grams.searchsorted(qgrams)
        is_shared = self._grams.take(entries, mode="clip") == qgrams
        positions = positions[is_shared]
        entries = entries[is_shared]
        counts = self._counts[entries]

        cum_counts, start = counts.cumsum(), 0
        while start < len(positions):
            next_start = max(
                cum_counts.searchsorted(cum_counts[start] + HITS_AT_ONCE), start + 1
            )
            batch = slice(
                start, positions.searchsorted(positions[next_start - 1] + self._reach)
            )
            item_offsets = self._places[
                _concat_ranges(self._firsts[entries[batch]], counts[batch])
            ]
            yield positions[batch].repeat(counts[batch]), item_offsets
            start = next_start

    def _candidates(
        self, positions: np.ndarray, places: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return the bands and start offsets of windows that meet the shared q-gram threshold."""
        size = len(self._codes)
        bands = (positions - places + size) // self._stride + 1
        keys = bands * size + places
        keys = np.concatenate([keys, keys - size])
        keys.sort()
        items = self._item_at[keys % size]
        last_hit = np.arange(-1, len(keys) - 1) + self._needed[items]
        min_starts = keys.take(last_hit, mode="clip") + self._q - self._windows[items]
        is_candidate = (min_starts <= keys) & (last_hit < len(keys))
        if not is_candidate.any():
            return keys[:0], keys[:0]

        keys = keys[is_candidate]
        items = items[is_candidate]
        min_starts = min_starts[is_candidate]
        item_starts = keys - keys % size + self._starts[items]
        max_starts = np.minimum(
            keys, item_starts + self._lengths[items] - self._windows[items]
        )
        min_starts = np.maximum(min_starts, item_starts)
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return np.divmod(
            _concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0)), size
        )

    def _aligned(
        self, codes: np.ndarray, bands: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Run vectorized banded alignment and return each match's window, edits, start and end."""
        items = self._item_at[windows]
        lengths = self._windows[items]
        max_edits = self._edits[items]
        width = 2 * self._stride
        max_length = lengths.max(initial=0)
        origins = windows + (bands - 1) * self._stride - len(self._codes)
        idx = np.arange(max_length + width)[:, None] + origins
        text = np.where(
            (idx >= 0) & (idx < len(codes)),
            codes.take(idx, mode="clip"),
            _SENTINEL_CODE_POINT,
        )
        pattern = self._codes[np.arange(max_length)[:, None] + windows]

        # Each DP cell is encoded as edit count * band width + the starting diagonal of its path.
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        edit_cost = np.int32(width)
        insertion_costs = diagonals * width
        cells = np.repeat(diagonals, len(windows), axis=1)
        final_cells = np.full_like(cells, self._stride * width)
        last_rows = set(lengths.tolist())
        for row in range(max_length):
            next_cells = cells + (text[row : row + width] != pattern[row]) * edit_cost
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - insertion_costs) + insertion_costs
            )
            if row + 1 in last_rows:
                final_cells = np.where(lengths == row + 1, cells, final_cells)
            if cells.min() >= self._stride * width:
                break

        edits, start_diagonals = np.divmod(final_cells.min(axis=0), width)
        starts = origins + start_diagonals
        ends = origins + lengths + final_cells.argmin(axis=0)
        matches = np.stack([windows, edits, starts.clip(0), ends.clip(0, len(codes))])
        return matches[:, edits <= max_edits]


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    count = max(len(codes) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + count]
        hashes *= _HASH_BASE
    return hashes


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = (starts - counts.cumsum() + counts).repeat(counts)
    return offsets + np.arange(len(offsets))


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and digits and maps everything else to a space.

    Unicode planes above 3 are omitted because they contain no letters or digits.
    """
    characters = map(chr, range(0x40000))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters], np.uint32
    )
