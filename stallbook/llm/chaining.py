"""Seed-chain-extend alignment for finding near-duplicate passages in two texts.

``x`` is a word offset in the document and ``y`` is a word offset in its source.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# X-drop threshold, in edit costs: stop extending once the score falls this far below the best.
PATIENCE = 4


class Anchor(NamedTuple):
    x: int
    y: int
    length: int


class Passage(NamedTuple):
    x_start: int
    x_end: int
    y_start: int
    y_end: int
    edits: int

    @property
    def similarity(self) -> float:
        max_length = max(self.x_end - self.x_start, self.y_end - self.y_start)
        return (max_length - self.edits) / max_length


class PrefixMaxTree:
    """A Fenwick tree for exclusive prefix maximum queries."""

    def __init__(self, size: int, default: tuple):
        self._nodes = [default] * (size + 1)

    def store(self, position: int, value: tuple) -> None:
        nodes, node = self._nodes, position + 1
        while node < len(nodes) and nodes[node] < value:
            nodes[node] = value
            node += node & -node

    def before(self, position: int) -> tuple:
        nodes, max_value = self._nodes, self._nodes[0]
        while position:
            if nodes[position] > max_value:
                max_value = nodes[position]
            position &= position - 1
        return max_value


def find_collinear_chains(
    anchors: Iterable[Anchor], max_gap: int
) -> list[list[Anchor]]:
    """Group anchors into chains that advance in both texts, highest-scoring chain first.

    The gap penalty is the total number of words advanced in both texts, and each anchor's reward
    offsets a gap of ``max_gap``. The penalty separates into one term per endpoint, so a Fenwick
    tree over y finds the best predecessor in O(log n). Chains are split at gaps over ``max_gap``.
    """
    sorted_anchors = sorted(anchors, key=lambda anchor: (anchor.x, -anchor.y))
    y_values = sorted({anchor.y for anchor in sorted_anchors})
    tree = PrefixMaxTree(len(y_values), (0, None))
    scores, predecessors = [], []
    for index, (x, y, _) in enumerate(sorted_anchors):
        y_rank = bisect_left(y_values, y)
        prefix_max, predecessor = tree.before(y_rank)
        scores.append(max(prefix_max - x - y, 0) + 2 * max_gap + 1)
        predecessors.append(predecessor if prefix_max > x + y else None)
        tree.store(y_rank, (scores[-1] + x + y, index))

    chains = []
    unassigned = set(range(len(sorted_anchors)))
    for index in sorted(unassigned, key=lambda end: -scores[end]):
        chain = []
        while index in unassigned:
            anchor = sorted_anchors[index]
            if chain and max(chain[-1].x - anchor.x, chain[-1].y - anchor.y) > max_gap:
                break
            chain.append(anchor)
            unassigned.remove(index)
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Iterable[Anchor],
    words: Sequence[int],
    source: Sequence[int],
    min_similarity: float,
) -> list[Passage]:
    """Extend a chain's anchors in both directions, allowing edits, and merge adjacent passages.

    Passages are merged if the result meets ``min_similarity`` with the whole gap counted as edits.
    """
    edit_cost = 1 / max(1 - min_similarity, 1e-9)
    reversed_texts = words[::-1], source[::-1]
    passages: list[Passage] = []
    for x, y, length in chain:
        if passages and x + length <= passages[-1].x_end:
            continue
        left = _extend_alignment(
            *reversed_texts, len(words) - x, len(source) - y, edit_cost
        )
        right = _extend_alignment(words, source, x, y, edit_cost)
        passage = Passage(
            x - left[0], x + right[0], y - left[1], y + right[1], left[2] + right[2]
        )
        if passage.x_start == passage.x_end:
            continue
        while (
            passages
            and (merged := _merge_passages(passages[-1], passage)).similarity
            >= min_similarity
        ):
            passages.pop()
            passage = merged
        passages.append(passage)
    return passages


def find_exact_matches(
    chain: Iterable[Anchor], words: Sequence[int], source: Sequence[int]
) -> dict[Passage, list[int]]:
    """Extend anchors to maximal exact matches, mapping each match to its anchors' ``x`` offsets."""
    matches: dict[Passage, list[int]] = {}
    last_match = None
    for x, y, _ in chain:
        diagonal = y - x
        if (
            last_match is None
            or x >= last_match.x_end
            or diagonal != last_match.y_start - last_match.x_start
        ):
            min_x = max(-diagonal, 0)
            max_x = min(len(words), len(source) - diagonal)
            start = end = x
            while start > min_x and words[start - 1] == source[start - 1 + diagonal]:
                start -= 1
            while end < max_x and words[end] == source[end + diagonal]:
                end += 1
            last_match = Passage(start, end, start + diagonal, end + diagonal, 0)
        matches.setdefault(last_match, []).append(x)
    return matches


def _merge_passages(first: Passage, second: Passage) -> Passage:
    if second.x_start <= first.x_start:
        return second
    x_gap = second.x_start - first.x_end
    y_gap = second.y_start - first.y_end
    edits = first.edits + second.edits + max(x_gap, y_gap, abs(x_gap - y_gap))
    return Passage(first.x_start, second.x_end, first.y_start, second.y_end, edits)


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], x: int, y: int, edit_cost: float
) -> tuple[int, int, int]:
    """Return (x length, y length, edit count) for the best-scoring alignment starting at (x, y).

    Tracks the furthest-reaching point on each diagonal for each edit count, as in Zhang, Schwartz,
    Wagner and Miller, "A greedy algorithm for aligning DNA sequences" (2000).
    """
    doc_length = len(words)
    source_length = len(source)
    best, best_score, edits = (0, 0, 0), 0.0, 0
    frontier = {y - x: x}
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, i in frontier.items():
            j = i + diagonal
            while i < doc_length and j < source_length and words[i] == source[j]:
                i += 1
                j += 1
            score = (i - x + j - y) / 2 - edit_cost * edits
            if score > best_score:
                best, best_score = (i - x, j - y, edits), score
            if (
                i < doc_length
                and j < source_length
                and score > best_score - PATIENCE * edit_cost
            ):
                for next_diagonal, next_i in (
                    (diagonal - 1, i + 1),
                    (diagonal, i + 1),
                    (diagonal + 1, i),
                ):
                    if next_i > next_frontier.get(next_diagonal, -1):
                        next_frontier[next_diagonal] = next_i
        frontier, edits = next_frontier, edits + 1
    return best
