"""Colinear chaining of seed matches between two texts, and word-level alignment along each chain."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

# Penalty per word skipped in either text. Each anchor adds 1 to the chain score.
GAP_COST = 1 / 160
MAX_GAP = 100

# Maximum consecutive seeds merged into one anchor. Longer matches span several anchors, so they still score higher.
SEEDS_PER_ANCHOR = 8

# Split a passage when the gap between two anchors needs more edits than this.
MAX_GAP_EDITS = 16

# X-drop extension past the outer anchors: the penalty per edit, in words, and the drop from the best score that ends it.
EDIT_COST = 4
X_DROP_THRESHOLD = 16

# An extension that cannot cross FLANK_WORDS words within FLANK_EDITS edits has hit the X-drop threshold.
FLANK_EDITS = 7
FLANK_WORDS = EDIT_COST * FLANK_EDITS - X_DROP_THRESHOLD + 1


class Anchor(NamedTuple):
    """A seed match at offset ``position`` in a text and offset ``source`` in an earlier text.

    For periodic text and merged anchors, the seeds extend a further ``reach`` and ``source_reach`` words.
    """

    position: int
    source: int
    reach: int = 0
    source_reach: int = 0


class Alignment(NamedTuple):
    """An aligned word range ``[start, stop)`` and the fraction of it that matches the source without edits."""

    start: int
    stop: int
    identity: float


class MaxFenwickTree:
    """A Fenwick tree with increase-only point updates and exclusive prefix-maximum queries in O(log n)."""

    def __init__(self, size: int, initial: tuple) -> None:
        self.nodes = [initial] * (size + 1)

    def offer(self, index: int, entry: tuple) -> None:
        nodes, node = self.nodes, index + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_below(self, index: int) -> tuple:
        nodes, best = self.nodes, self.nodes[0]
        while index:
            if nodes[index] > best:
                best = nodes[index]
            index &= index - 1
        return best


def merge_anchors(matches: Iterable[Sequence[int]]) -> list[Anchor]:
    """Convert matches sorted by position into anchors, merging those that are consecutive in both texts."""
    return [
        Anchor(*row)
        for row in merge_anchor_rows(
            np.array(list(matches), np.int64).reshape(-1, 4)
        ).tolist()
    ]


def merge_anchor_rows(matches: np.ndarray) -> np.ndarray:
    """Array version of :func:`merge_anchors`. Extra columns identify the text pair and must match for rows to merge."""
    is_single_seed = ~matches[:, 2:4].any(axis=1)
    deltas = np.diff(matches, axis=0)
    rows = np.arange(len(matches))
    continues_run = np.zeros(len(matches), bool)
    continues_run[1:] = (
        is_single_seed[1:]
        & (deltas[:, 0] == 1)
        & (deltas[:, 1] == 1)
        & ~deltas[:, 2:].any(axis=1)
    )
    starts = np.flatnonzero(
        (rows - np.maximum.accumulate(np.where(continues_run, 0, rows)))
        % SEEDS_PER_ANCHOR
        == 0
    )
    merged = matches.take(starts, axis=0)
    merged[:, 2:4] += np.diff(starts, append=len(matches))[:, None] - 1
    return merged


def compute_chain_scores(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each anchor, and each anchor's predecessor index (-1 if none).

    Anchors must be sorted by position. The linear gap cost splits into one term per endpoint, so the best predecessor
    is a prefix maximum over source positions, giving O(n log n) time (Abouelhoda and Ohlebusch, 2005).
    """
    source_ranks = {
        source: rank
        for rank, source in enumerate(sorted({anchor.source for anchor in anchors}))
    }
    tree = MaxFenwickTree(len(source_ranks), (0.0, -1))
    scores = []
    predecessors = []
    for index, anchor in enumerate(anchors):
        gap_term = GAP_COST * (anchor.position + anchor.source)
        prefix_max, predecessor = tree.best_below(source_ranks[anchor.source])
        scores.append(1 + max(prefix_max - gap_term, 0))
        predecessors.append(predecessor if prefix_max > gap_term else -1)
        tree.offer(source_ranks[anchor.source], (scores[-1] + gap_term, index))
    return scores, predecessors


def extract_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Partition the anchors into colinear chains, highest score first, breaking at gaps longer than ``MAX_GAP``."""
    scores, predecessors = compute_chain_scores(anchors)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused and not (
            chain and _gap(anchors[index], chain[-1]) > MAX_GAP
        ):
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the aligned passages in a chain, scoring gaps by edit distance and extending each segment at both ends.

    A segment below ``min_identity`` is split at its worst gap, so loosely similar text cannot mask an adjacent match.
    """
    gap_edits = [
        edit_distance(
            words[prev.position : curr.position],
            source[prev.source : curr.source],
            MAX_GAP_EDITS,
        )
        for prev, curr in pairwise(chain)
    ]
    breaks = [i for i, edits in enumerate(gap_edits) if edits is None]
    segments = [
        (prev_break + 1, high)
        for prev_break, high in pairwise([-1, *breaks, len(gap_edits)])
    ]
    while segments:
        low, high = segments.pop()
        first, last = chain[low], chain[high]
        left_len, source_left_len, left_edits = extend(
            words[: first.position][::-1], source[: first.source][::-1]
        )
        right_len, source_right_len, right_edits = extend(
            words[last.position :], source[last.source :]
        )
        start = first.position - left_len
        stop = last.position + right_len
        if stop - start < min_words:
            continue
        max_len = max(
            stop - start,
            last.source + source_right_len - first.source + source_left_len,
        )
        identity = 1 - (sum(gap_edits[low:high]) + left_edits + right_edits) / max_len
        if identity >= min_identity:
            yield Alignment(start, stop, identity)
        elif low < high:
            _, _, worst_gap = max(
                (gap_edits[i], -abs(2 * i - low - high), i) for i in range(low, high)
            )
            segments += [(low, worst_gap), (worst_gap + 1, high)]


def edit_distance(
    left: Sequence[int], right: Sequence[int], max_edits: int
) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds ``max_edits``."""
    if left == right:
        return 0
    for edits, front in enumerate(islice(_iter_wavefronts(left, right), max_edits + 1)):
        if front.get(len(right) - len(left)) == len(left):
            return edits
    return None


def extend(left: Sequence[int], right: Sequence[int]) -> tuple[int, int, int]:
    """Run an X-drop extension and return the lengths of the best-aligning prefixes and their edit count."""
    best_score, best = -1, (0, 0, 0)
    for edits, front in enumerate(_iter_wavefronts(left, right)):
        aligned_len, _, diag = max(
            (min(offset, offset + diag), -abs(diag), diag)
            for diag, offset in front.items()
        )
        score = aligned_len - EDIT_COST * edits
        if score > best_score:
            best_score = score
            best = (front[diag], front[diag] + diag, edits)
        elif score <= best_score - X_DROP_THRESHOLD:
            break
    return best


def may_cross(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the flank pairs (one per row) that :func:`extend` might cross, with no false negatives.

    Crossing requires a longest common subsequence (LCS) covering all but ``FLANK_EDITS`` words. Coarser word codes
    and arbitrary padding past the end of a text are safe, as they can only add matches.
    """
    lcs_lengths = np.zeros((FLANK_WORDS + 1, len(left)), np.uint8)
    right_words = np.ascontiguousarray(right.T)
    for word in np.ascontiguousarray(left.T):
        lcs_lengths[1:] = np.maximum(
            lcs_lengths[1:], lcs_lengths[:-1] + (right_words == word)
        )
        for column in range(FLANK_WORDS):
            np.maximum(
                lcs_lengths[column],
                lcs_lengths[column + 1],
                out=lcs_lengths[column + 1],
            )
    return lcs_lengths[-1] >= FLANK_WORDS - FLANK_EDITS


def _iter_wavefronts(
    left: Sequence[int], right: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest offset into ``left`` on each diagonal after 0, 1, 2, ... edits (Ukkonen, 1985)."""
    front = {0: 0}
    left_size = len(left)
    right_size = len(right)
    while front:
        for diag, offset in front.items():
            while (
                offset < left_size
                and offset + diag < right_size
                and left[offset] == right[offset + diag]
            ):
                offset += 1
            front[diag] = offset
        yield front
        next_front = {}
        for diag, offset in front.items():
            for next_diag, next_offset in (
                (diag, offset + 1),
                (diag - 1, offset + 1),
                (diag + 1, offset),
            ):
                if (
                    next_front.get(next_diag, -1) < next_offset <= left_size
                    and next_offset + next_diag <= right_size
                ):
                    next_front[next_diag] = next_offset
        front = next_front


def _gap(earlier: Anchor, later: Anchor) -> int:
    return max(later.position - earlier.position, later.source - earlier.source)
