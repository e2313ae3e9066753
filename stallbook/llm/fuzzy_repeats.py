"""Exhaustive seed-and-extend search for fuzzy repeats, with seeds short enough to survive edits.

A passage starts and ends with words that also occur in its source. Each seed occurrence is compared
by its context window: the ``reach`` words before it and the ``reach`` words starting at it,
zero-padded beyond the text boundaries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallbook.llm.chaining import Passage
from stallbook.llm.hash_sieve import HashSieve
from stallbook.llm.words import shingle_hashes

# Words are compared by 32-bit hash, so an alignment misses one changed word in four billion.
WORD_TYPE = np.dtype("<u4")
SOURCE_BATCH_SIZE = 256
OCCURRENCE_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 1 << 17

_EPSILON = 1e-9
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Places(NamedTuple):
    """Seed occurrences in columnar form. ``earlier`` counts the rows before each row's document."""

    earlier: np.ndarray
    is_open: np.ndarray
    is_source: np.ndarray
    before: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray, reach: int) -> "Places":
        names = ("doc_id", "open", "is_source", "before")
        size = 2 * reach * WORD_TYPE.itemsize
        ids, *columns = (
            rows.field(name).to_numpy(zero_copy_only=False) for name in names
        )
        doc_starts = np.append(True, ids[1:] != ids[:-1]) * np.arange(len(ids))
        packed = rows.field("words").cast(pa.binary(size))
        words = np.frombuffer(packed.buffers()[1], WORD_TYPE).reshape(-1, 2 * reach)
        return cls(
            np.maximum.accumulate(doc_starts),
            *columns,
            words[packed.offset :][: len(ids)],
        )


class ContextWordFilter:
    """Position-aware approximate membership filter for the words and bigrams of context windows.

    Each window hashes both into one table, with one bit per eighth of the window. Collisions can
    only overestimate similarity. A window's table is populated on its first use as a source.
    """

    SLOT_BITS = 12

    def __init__(self, words: np.ndarray, max_shift: int):
        columns = np.arange(words.shape[1])
        reach = words.shape[1] // 2
        self._words = words
        self._inner = columns + np.sign(reach - columns)
        zones = 4 * columns // reach
        side_start = columns // reach * reach
        low, high = (
            zones[(columns + shift).clip(side_start, side_start + reach - 1)]
            for shift in (-max_shift, max_shift)
        )
        self._near = ((2 << high) - (1 << low)).astype(np.uint8)
        self._table = np.zeros((len(words), 1 << self.SLOT_BITS), np.uint8)
        self._zone_bits = (1 << zones).astype(np.uint8)
        self._filled = np.zeros(len(words), bool)

    def shared(self, query: int, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source masks of the shared ``query`` words and of those in a broken bigram.

        A word's bigram is broken if the source contains both the word and its neighbour towards
        the seed, but they are not adjacent.
        """
        if len(missing := sources[~self._filled[sources]]):
            cells = (
                self._slots(missing) + (missing << self.SLOT_BITS)[:, None, None]
            ).ravel()
            np.bitwise_or.at(
                self._table.ravel(), cells, np.tile(self._zone_bits, 2 * len(missing))
            )
            self._filled[missing] = True
        hits = self._table[sources].take(self._slots(query), axis=1) & self._near != 0
        is_shared = hits[:, 0] & (self._words[query] != 0)
        return is_shared, is_shared & is_shared.take(self._inner, axis=1) & ~hits[:, 1]

    def _slots(self, rows: np.ndarray | int) -> np.ndarray:
        words = self._words[rows]
        ngrams = np.stack(
            (words, words * _HASH_MULTIPLIER + words.take(self._inner, axis=-1)),
            axis=-2,
        )
        return ngrams * _HASH_MULTIPLIER >> 32 - self.SLOT_BITS


@dataclass(frozen=True)
class FuzzySearch:
    min_words: int
    min_similarity: float

    @cached_property
    def reach(self) -> int:
        """The number of context words on each side of a seed.

        Any longer passage splits into two of at least ``min_words``, one of which meets the
        similarity threshold.
        """
        return ceil(2 * self.min_words / self.min_similarity)

    @cached_property
    def seed_words(self) -> int:
        """The seed length: the longest exact run guaranteed wherever a passage's edits fall."""
        lengths = range(self.min_words, self.reach + 1)
        return min(ceil((n - self.edits(n)) / (self.edits(n) + 1)) for n in lengths)

    @cached_property
    def _due(self) -> np.ndarray:
        """The number of matching words required for each length from 1 to ``reach``."""
        return self.min_similarity * np.arange(1, self.reach + 1, dtype=float)

    def edits(self, length: int) -> int:
        return int((1 - self.min_similarity) * length + _EPSILON)

    def seeds(
        self, packed: bytes, known_spans: list[list[int]] | None
    ) -> tuple[np.ndarray, ...] | None:
        """Return the seed hash, open flag and preceding word for each position in ``packed``.

        A seed is open if any of its words is outside ``known_spans``. The preceding word is 0 for
        the first seed of a text and for the first in each run of open seeds.
        """
        words = np.frombuffer(packed, WORD_TYPE)
        if len(words) < self.min_words - self.edits(self.min_words):
            return None
        seeds = shingle_hashes(words, self.seed_words)
        uncovered = np.full(len(words), len(words) >= self.min_words)
        for start, end in known_spans or ():
            uncovered[start:end] = False
        is_open = np.convolve(uncovered, np.ones(self.seed_words, bool), "valid")
        prev_words = np.zeros(len(seeds), np.int32)
        prev_words[1:] = words[: len(seeds) - 1].astype(np.int32) * (
            is_open[:-1] | ~is_open[1:]
        )
        return seeds.view(np.int64), is_open, prev_words

    def sifted_seeds(
        self, seed_filter: HashSieve, packed: bytes, known_spans: list[list[int]] | None
    ) -> tuple[np.ndarray, ...] | None:
        """Return the positions whose seed passes the filter, followed by their ``seeds`` arrays."""
        seed_arrays = self.seeds(packed, known_spans)
        if seed_arrays is None:
            return None
        positions = seed_filter.may_hold(seed_arrays[0]).nonzero()[0].astype(np.int32)
        return positions, *(values[positions] for values in seed_arrays)

    def tile_matches(self, tiles: pa.ListArray) -> list[tuple]:
        """Return the ``matches`` within each tile, as indexes into the flattened occurrences."""
        rows = tiles.flatten()
        sizes = tiles.value_lengths().to_numpy()
        tile_ids = np.arange(len(sizes)).repeat(sizes)
        starts = sizes.cumsum() - sizes
        is_candidate = self._hopeful(Places.of(rows, self.reach), tile_ids)
        all_pairs = []
        for tile_id in np.unique(tile_ids[is_candidate]):
            start, end = int(starts[tile_id]), int(starts[tile_id] + sizes[tile_id])
            pairs = self.matches(rows[start:end], is_candidate[start:end])
            all_pairs += [(start + query, start + source) for query, source in pairs]
        return all_pairs

    def matches(
        self,
        occurrences: pa.StructArray | list[dict],
        query_mask: np.ndarray | bool = True,
    ) -> list[tuple]:
        """Pair each open occurrence of a seed with the earliest source that shares a passage.

        A later source is included if its exact match extends beyond that passage. Occurrences with
        the same preceding word are deferred to the seed starting at that word. Returns index pairs
        into ``occurrences``, which must be sorted by ``doc_id``. Sources are only looked up for
        the rows in ``query_mask``.
        """
        earlier, is_open, is_source, before, words = Places.of(
            pa.array(occurrences), self.reach
        )
        previous = words[:, self.reach - 1]
        is_query = is_open & query_mask & (earlier > 0)
        # In boilerplate or a run of one word, nearly all rows follow the same word. Skip those pairs.
        values, counts = np.unique(previous, return_counts=True)
        follows_mode = previous == values[counts.argmax()]
        is_interior = follows_mode & (before != 0)
        pairs = []
        word_filter = ContextWordFilter(words, self.edits(self.reach))
        terms = _hash_terms(words)
        for masks in (
            (is_query & is_interior, is_source & ~follows_mode),
            (is_query & ~is_interior, is_source),
        ):
            queries, sources = map(np.flatnonzero, masks)
            sources = sources[sources < earlier[queries].max(initial=0)]
            for rows, eligible in self._candidates(words, terms, queries, sources):
                eligible &= sources < earlier[rows, None]
                eligible &= (previous[sources] != previous[rows, None]) | (
                    before[rows, None] == 0
                )
                for n in np.flatnonzero(eligible.any(axis=1)):
                    query = int(rows[n])
                    matched_sources = self._sharing(
                        words, word_filter, query, sources[eligible[n]]
                    )
                    pairs += [(query, source) for source in matched_sources]
        return sorted(pairs)

    def passage_through(
        self, words: Sequence[int], source: Sequence[int], x: int, y: int
    ) -> Passage | None:
        """Return the best alignment through (x, y) that is long enough, or None."""
        reach = self.reach
        max_edits = self.edits(self.reach)
        rate = 1 - self.min_similarity + _EPSILON
        backward = (
            words[max(x - reach, 0) : x][::-1],
            source[max(y - reach, 0) : y][::-1],
        )
        forward = words[x : x + reach], source[y : y + reach]
        is_shared = np.zeros((4, reach + 1), bool)
        for row, (seq, other) in zip(
            is_shared, (backward, backward[::-1], forward, forward[::-1])
        ):
            row[1 : len(seq) + 1] = np.fromiter(
                map(set(other).__contains__, seq), bool, len(seq)
            )
        # Upper bound: assume every word found on the same side of the other text matches.
        totals = (rate - ~is_shared).cumsum(axis=1) + (1 - rate)
        max_gains = (
            np.maximum.accumulate(totals[:, ::-1], axis=1)[:, ::-1] - totals
        ).tolist()

        def find_best_alignment(min_length: int, slack: float) -> tuple[Passage, float]:
            left = _find_alignment_ends(
                *backward, max_edits, rate, max_gains[:2], slack
            )
            right = _find_alignment_ends(
                *forward, max_edits, rate, max_gains[2:], slack
            )
            right = right[right[:, 0] >= right[0, 0]]
            width, height, edits = (left.T[:, :, None] + right.T[:, None]).reshape(
                3, -1
            )
            scores = rate * np.maximum(width, height) - edits
            scores[np.minimum(width, height) < min_length] = -1
            left_index, right_index = divmod(scores.argmax(), len(right))
            head = left[left_index].tolist()
            tail = right[right_index].tolist()
            alignment = Passage(
                x - head[0], x + tail[0], y - head[1], y + tail[1], head[2] + tail[2]
            )
            return alignment, scores.max()

        passage, score = find_best_alignment(0, 0)
        if passage.x_end - passage.x_start >= self.min_words:
            return passage
        bounds = np.where(is_shared, totals, -np.inf)[:, 1:]
        bounds[2:, 0] = rate
        if self._best(bounds[:2], bounds[2:]).min() < 0:
            return None
        passage, score = find_best_alignment(self.min_words, score)
        return passage if score >= 0 else None

    def _hopeful(self, occurrences: Places, tile_ids: np.ndarray) -> np.ndarray:
        """Flag open occurrences that share enough bigrams with their tile's earlier sources combined.

        An edit breaks at most two bigrams, and an insertion one. This prefilter runs in linear time
        and rejects most chance seed matches. Hash collisions only cause false positives.
        """
        words, reach = occurrences.words, self.reach
        bits = min((4 * words.size).bit_length(), 23)
        first_rows = np.full(1 << bits, len(words), np.min_scalar_type(len(words)))
        salts = tile_ids.astype(np.uint32)[:, None] * _HASH_MULTIPLIER

        def hash_bigrams(rows: np.ndarray) -> np.ndarray:
            context = words[rows]
            return (
                context[:, 1:] * _HASH_MULTIPLIER + context[:, :-1] ^ salts[rows]
            ) * _HASH_MULTIPLIER >> 32 - bits

        for rows in _batches(
            np.flatnonzero(occurrences.is_source), OCCURRENCE_BATCH_SIZE
        ):
            source_rows = rows.astype(first_rows.dtype).repeat(2 * reach - 1)
            np.minimum.at(first_rows, hash_bigrams(rows).ravel(), source_rows)
        is_candidate = np.zeros(len(words), bool)
        edit_budget = np.arange(1, reach + 1) - self._due
        cost = min(0.5, self.min_similarity)
        for rows in _batches(
            np.flatnonzero(occurrences.is_open), OCCURRENCE_BATCH_SIZE
        ):
            is_broken = (
                first_rows.take(hash_bigrams(rows)) >= occurrences.earlier[rows, None]
            )
            counts = _split_context(np.insert(is_broken, reach, False, axis=1)).cumsum(
                2, np.int32
            )
            scores = edit_budget - cost * counts
            is_candidate[rows] = (
                self._best_ending(scores, _split_context(words[rows] != 0)) >= 0
            )
        return is_candidate

    def _sharing(
        self,
        words: np.ndarray,
        word_filter: ContextWordFilter,
        query: int,
        sources: np.ndarray,
    ) -> Iterator[int]:
        """Yield sources with a passage through the seed, unless earlier ones cover their exact run."""
        reach = end = self.reach
        # The first match rules out most other sources, so the batches start small.
        size = 4
        while len(sources):
            batch = sources[:size]
            sources = sources[size:]
            size = min(8 * size, SOURCE_BATCH_SIZE)
            batch = batch[self._hold_enough(*word_filter.shared(query, batch))]
            if len(batch):
                batch = batch[self._share_enough(words[query], words[batch])]
            if len(batch) > 4:
                batch = batch[self._may_align(words[query], words[batch])]
            for source in batch.tolist():
                if (
                    words[source, reach : end + 1] != words[query, reach : end + 1]
                ).any():
                    continue
                if passage := self.passage_through(
                    *words[[query, source]].tolist(), reach, reach
                ):
                    yield source
                    end = passage.x_end
                    if end == 2 * reach:
                        return
                    run = slice(reach, end + 1)
                    sources = sources[
                        (words[sources, run] == words[query, run]).all(axis=1)
                    ]

    def _candidates(
        self,
        words: np.ndarray,
        terms: np.ndarray,
        queries: np.ndarray,
        sources: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query rows, with a per-row mask of sources sharing enough rare terms.

        The threshold is the number of matches a passage still needs if all its common terms match,
        so there are no false negatives. This rejects boilerplate in unrelated texts without pairwise
        alignment. Only the rare terms nearest the seed count, since a passage extending beyond them
        must already have matched enough of them.
        """
        if not len(sources):
            return
        reach = self.reach
        n_sources = len(sources)
        source_terms = terms[sources].ravel()
        freqs = np.bincount(source_terms, minlength=1 << 16)
        postings = source_terms.argsort(kind="stable") // (2 * reach)
        starts = freqs.cumsum() - freqs
        is_common = freqs > max(n_sources // 8, 1)
        for rows in _batches(
            queries, min(ceil(PAIR_BATCH_SIZE / n_sources), OCCURRENCE_BATCH_SIZE)
        ):
            query_terms = terms[rows]
            in_text = _split_context(words[rows] != 0)
            common = is_common.take(query_terms) & in_text
            matched = common.cumsum(2, np.int32)
            scores = matched - self._due
            common_ends = is_common.take(_first_occurrence_terms(words[rows])) & in_text
            deficit = np.ceil(-self._best_ending(scores, in_text))
            min_overlap = np.maximum(
                deficit, self._best_ending(scores, common_ends) < 0
            )
            in_prefix = (
                np.arange(1, reach + 1) - matched
                <= self.edits(reach) + min_overlap[:, None, None]
            )
            cells = np.flatnonzero(in_prefix & in_text & ~common)
            rare_terms = query_terms.take(cells)
            lengths = freqs.take(rare_terms)
            offsets = (starts.take(rare_terms) - lengths.cumsum() + lengths).repeat(
                lengths
            )
            pairs = postings.take(offsets + np.arange(len(offsets)))
            pairs += (cells // (2 * reach) * n_sources).repeat(lengths)
            overlap = np.bincount(pairs, minlength=len(rows) * n_sources).reshape(
                -1, n_sources
            )
            yield rows, overlap >= min_overlap[:, None]

    def _hold_enough(self, is_shared: np.ndarray, is_broken: np.ndarray) -> np.ndarray:
        """Flag sources sharing enough words in any order, given ``ContextWordFilter.shared`` masks.

        A broken bigram implies an insertion, or the loss of a word shared by two broken bigrams.
        """
        weights = is_shared - min(0.5, self.min_similarity) * is_broken
        reach = self.reach
        left, right = (
            np.where(
                is_shared[:, side], weights[:, side].cumsum(axis=1) - self._due, -np.inf
            )
            for side in (slice(reach - 1, None, -1), slice(reach, None))
        )
        return self._best(left, right) >= 0

    def _share_enough(self, query: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Flag sources with a long enough common subsequence with ``query``, outwards from the seed.

        Both sides of all sources are packed into one integer, with padding bits to stop carries.
        See Hyyrö, "Bit-parallel LCS-length computation revisited" (2004).
        """
        reach = self.reach
        bits = 64 * (self.reach // 64 + 1)
        padded = np.zeros((2, len(sources), bits), WORD_TYPE)
        padded[0, :, :reach], padded[1, :, :reach] = (
            sources[:, reach - 1 :: -1],
            sources[:, reach:],
        )
        query_sides = np.stack((query[reach - 1 :: -1], query[reach:]), axis=1)
        match_masks = np.packbits(
            padded == query_sides[:, :, None, None], bitorder="little"
        ).reshape(reach, -1)
        unmatched = valid_bits = int.from_bytes(
            np.packbits(padded != 0, bitorder="little"), "little"
        )
        lcs_rows = []
        for row in map(np.ndarray.tobytes, match_masks):
            hits = unmatched & int.from_bytes(row, "little")
            unmatched = ((unmatched + hits) | (unmatched ^ hits)) & valid_bits
            lcs_rows.append((unmatched ^ valid_bits).to_bytes(len(row), "little"))
        band = np.packbits(
            np.tri(reach, bits, self.edits(reach), bool), bitorder="little"
        )
        matched = np.frombuffer(b"".join(lcs_rows), np.uint64).reshape(
            reach, 2, len(sources), -1
        )
        counts = np.bitwise_count(
            matched & band.view(np.uint64).reshape(reach, 1, 1, -1)
        )
        return self._best(*sum(counts.T, -self._due).transpose(1, 0, 2)) >= 0

    def _may_align(self, query: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Flag sources within the edit budget, using banded edit distance vectorized over sources."""
        reach = self.reach
        max_edits = self.edits(self.reach)
        edit_rate = 1 - self.min_similarity + _EPSILON
        shifts = np.arange(
            -max_edits, max_edits + 1, dtype=np.min_scalar_type(-4 * max_edits - 4)
        )[:, None]
        # When the source is the longer side, its extra words increase the edit budget.
        extra_budget = edit_rate * np.maximum(shifts, 0)
        scores = np.full((2, reach, len(sources)), -np.inf)
        for score, side in zip(
            scores, (slice(reach - 1, None, -1), slice(reach, None))
        ):
            padded = np.zeros((reach + 2 * max_edits, len(sources)), WORD_TYPE)
            padded[max_edits : max_edits + reach] = sources[:, side].T
            costs = np.abs(shifts).repeat(len(sources), axis=1)
            cost_cap = np.full_like(costs, max_edits + 1)
            for n, word in enumerate(query[side]):
                if not word or costs.min() > max_edits:
                    break
                mismatch = padded[n : n + len(shifts)] != word
                prev_costs = costs
                costs = np.minimum(costs + mismatch, cost_cap)
                end_scores = np.where(
                    mismatch | (costs > max_edits), -np.inf, extra_budget - costs
                )
                score[n] = edit_rate * (n + 1) + end_scores.max(axis=0)
                np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
                for power in range((2 * max_edits).bit_length()):
                    step = 1 << power
                    np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
        return self._best(scores[0].T, scores[1].T) >= 0

    def _best_ending(self, scores: np.ndarray, is_valid_end: np.ndarray) -> np.ndarray:
        """Apply ``_best`` to scores in ``_split_context`` layout, using only valid passage ends."""
        return self._best(*np.where(is_valid_end, scores, -np.inf).swapaxes(0, 1))

    def _best(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each row's best total over at least ``min_words``. Column n scores n + 1 words."""
        left = np.concatenate((np.zeros((len(left), 1)), left), axis=1)
        suffix_max = np.maximum.accumulate(left[:, ::-1], axis=1)[:, ::-1]
        min_left_words = np.maximum(self.min_words - np.arange(1, self.reach + 1), 0)
        return (right + suffix_max[:, min_left_words]).max(axis=1) + _EPSILON


def _batches(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _split_context(rows: np.ndarray) -> np.ndarray:
    """Split each context window into left and right sides, both ordered outwards from the seed."""
    reach = rows.shape[1] // 2
    return np.stack((rows[:, reach - 1 :: -1], rows[:, reach:]), axis=1)


def _first_occurrence_terms(words: np.ndarray) -> np.ndarray:
    """Return the term hash of each word's first occurrence on its side of the seed."""
    return (
        _split_context(words * _HASH_MULTIPLIER >> 16) + np.uint32([[0], [1]])
    ).astype(np.uint16)


def _hash_terms(words: np.ndarray) -> np.ndarray:
    """Hash each (word, side, occurrence number) to a 16-bit term, ordered outwards from the seed.

    The number of shared terms is an upper bound on matching words, even when words repeat.
    """
    reach = words.shape[1] // 2
    shift = reach.bit_length()
    positions = np.arange(reach, dtype=np.min_scalar_type(reach << 17))
    batches = []
    for terms in map(_first_occurrence_terms, _batches(words, OCCURRENCE_BATCH_SIZE)):
        keys = np.sort(terms.astype(positions.dtype) << shift | positions)
        sorted_terms = keys >> shift
        run_starts = np.maximum.accumulate(
            (sorted_terms != np.roll(sorted_terms, 1)) * positions, axis=2
        )
        # Use a per-word stride so that one collision does not cascade to later occurrences.
        numbered = sorted_terms + (positions - run_starts) * (
            sorted_terms * _HASH_MULTIPLIER >> 16 | 1
        )
        np.put_along_axis(terms, keys & (1 << shift) - 1, numbered, axis=2)
        batches.append(terms)
    return np.concatenate(batches)


def _find_alignment_ends(
    words: Sequence[int],
    source: Sequence[int],
    max_edits: int,
    rate: float,
    max_gains: list[list[float]],
    slack: float,
) -> np.ndarray:
    """Return (query length, source length, edits) for prefix alignments that end on a match.

    Includes the furthest end for each diagonal and edit count, starting with the zero-edit one.
    An end scores ``rate`` per word of either text, minus its edits. An alignment is pruned once it
    can no longer come within ``slack`` of the best score.

    Args:
        max_gains: Upper bound on the remaining score at each position of ``words`` and ``source``.
    """
    width, height, (query_gains, source_gains) = len(words), len(source), max_gains
    ends = []
    furthest = {}
    frontier = {0: 0}
    best_score = 0.0
    for edits in range(max_edits + 1):
        next_frontier: dict[int, int] = {}
        for diagonal, i in frontier.items():
            limit = min(width, height - diagonal)
            i = min(i, limit)
            floor = furthest.get(diagonal, max(-diagonal, 0))
            if i < floor:
                continue
            while i < limit and words[i] == source[i + diagonal] != 0:
                i += 1
            end = furthest[diagonal] = i
            while end > floor and not words[end - 1] == source[end - 1 + diagonal] != 0:
                end -= 1
            if end > floor or not edits:
                ends.append((end, end + diagonal, edits))
                best_score = max(best_score, rate * min(end, end + diagonal) - edits)
            bound = rate * max(i, i + diagonal) + min(
                query_gains[i], source_gains[i + diagonal]
            )
            if bound - edits + slack + _EPSILON < best_score:
                continue
            for next_diag, next_i in (
                (diagonal - 1, i + 1),
                (diagonal, i + 1),
                (diagonal + 1, i),
            ):
                if next_i > next_frontier.get(next_diag, -1):
                    next_frontier[next_diag] = next_i
        frontier = next_frontier
    return np.array(ends)
