"""Collinear chaining and alignment of the matches between two texts. All positions are word offsets."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from fleetpulse.llm.arrays import sizes_to_offsets

# Score per matched word. The gap penalty is one point per skipped word in either text.
MATCH_POINTS = 8
# Alignment merges two matches if the gap between them has at most this many unmatched words.
MAX_UNMATCHED = 10
# A passage extends past its last match across an edit of up to 3 words if the next 4 words match.
RESYNC_WORDS = 4
_MAX_EDIT = RESYNC_WORDS - 1
_EDITS = sorted(filter(any, product(range(_MAX_EDIT + 1), repeat=2)), key=max)
_EPSILON = 1e-6


class Match(NamedTuple):
    """A word span [``start``, ``end``) aligned to a span of the source, with ``equal`` matching words."""

    start: int
    end: int
    source_start: int
    source_end: int
    equal: int

    @property
    def identity(self) -> float:
        return self.equal / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries over positions 1 to n."""

    def __init__(self, size: int):
        self._nodes = [(0, -1)] * (size + 1)

    def put(self, position: int, entry: tuple[int, int]) -> None:
        nodes = self._nodes
        while position < len(nodes) and nodes[position] < entry:
            nodes[position] = entry
            position += position & -position

    def best(self, position: int) -> tuple[int, int]:
        max_entry = self._nodes[0]
        while position:
            if self._nodes[position] > max_entry:
                max_entry = self._nodes[position]
            position -= position & -position
        return max_entry


def compute_chain_scores(anchors: list[Match]) -> tuple[list[int], list[int]]:
    """Return the score of the best chain ending at each anchor, and the index of its predecessor or -1.

    Anchors must be sorted by start. The gap penalty is the sum of the gap lengths in both texts, so it separates
    into one term per endpoint. A sweep over the text indexes completed anchors by their source end in a Fenwick
    tree, which is queried for the best compatible predecessor.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    pending = sorted(range(len(anchors)), key=lambda idx: -anchors[idx].end)
    tree = _PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            completed = anchors[idx := pending.pop()]
            tree.put(
                bisect_right(source_ends, completed.source_end),
                (scores[idx] + completed.end + completed.source_end, idx),
            )
        prefix_max, idx = tree.best(bisect_right(source_ends, anchor.source_start))
        score_after_gap = prefix_max - anchor.start - anchor.source_start
        scores.append(MATCH_POINTS * anchor.equal + max(score_after_gap, 0))
        predecessors.append(idx if score_after_gap > 0 else -1)
    return scores, predecessors


def chains(anchors: list[Match]) -> Iterator[list[Match]]:
    """Partition the anchors into collinear chains, yielding the highest-scoring chain first."""
    anchors = sorted(anchors)
    scores, predecessors = compute_chain_scores(anchors)
    unassigned = set(range(len(anchors)))
    for idx in sorted(unassigned, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: list[Match], words: list[int], source: list[int]
) -> Iterator[Match]:
    """Yield a chain's passages by merging anchors across gaps that align and extending both ends."""
    passage = chain[0]
    for anchor in chain[1:]:
        gap = words[passage.end : anchor.start]
        source_gap = source[passage.source_end : anchor.source_start]
        n_matched = (
            lcs_length(gap, source_gap)
            if abs(len(gap) - len(source_gap)) <= MAX_UNMATCHED
            else 0
        )
        if max(len(gap), len(source_gap)) - n_matched <= MAX_UNMATCHED:
            n_matched += passage.equal + anchor.equal
            passage = Match(
                passage.start,
                anchor.end,
                passage.source_start,
                anchor.source_end,
                n_matched,
            )
        else:
            yield _extend_match(passage, words, source)
            passage = anchor
    yield _extend_match(passage, words, source)


def may_align(
    runs: np.ndarray,
    words: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_identity: float,
) -> bool:
    """Return whether a passage could span from one of the shared ``runs`` to another, ignoring word order.

    Texts that repeat a word share a run at every offset. Such runs rarely form a passage, so this prefilter avoids
    the cost of chaining them.
    """
    starts, ends, source_starts, source_ends, _ = runs.T
    feasible = _mark_feasible_starts(
        starts,
        ends,
        words,
        source[source_starts.min() : source_ends.max()],
        min_words,
        min_identity,
    )
    if not feasible.any():
        return False
    candidate_words = words[starts[feasible].min() : ends.max()]
    min_length = int(min_words * min_identity)
    return bool(
        _mark_feasible_starts(
            source_starts[feasible],
            source_ends,
            source,
            candidate_words,
            min_length,
            min_identity,
        ).any()
    )


def find_high_identity_spans(
    chain: list[Match], words: list[int], source: list[int], min_identity: float
) -> Iterator[Match]:
    """Yield the longest anchor-to-anchor spans that meet ``min_identity``."""
    starts, ends, source_starts, source_ends, anchor_matches = (
        np.array(chain).reshape(-1, 5).T
    )
    gaps = zip(ends, starts[1:], source_ends, source_starts[1:])
    gap_matches = [
        lcs_length(words[start:end], source[source_start:source_end])
        for start, end, source_start, source_end in gaps
    ]
    cumulative_matches = np.cumsum(anchor_matches + [0, *gap_matches])
    last_idx = -1
    for first_idx, anchor in enumerate(chain):
        match_counts = (
            cumulative_matches[first_idx:]
            - cumulative_matches[first_idx]
            + anchor.equal
        )
        lengths = np.maximum(
            ends[first_idx:] - anchor.start,
            source_ends[first_idx:] - anchor.source_start,
        )
        offset = np.flatnonzero(match_counts / lengths >= min_identity).max(initial=0)
        if first_idx + offset > last_idx:
            last_anchor = chain[last_idx := first_idx + offset]
            yield Match(
                anchor.start,
                last_anchor.end,
                anchor.source_start,
                last_anchor.source_end,
                int(match_counts[offset]),
            )


def lcs_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP row stored in one integer."""
    position_masks: dict[int, int] = defaultdict(int)
    for pos, word in enumerate(left):
        position_masks[word] |= 1 << pos
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        matches = row & position_masks.get(word, 0)
        row = (row + matches | row - matches) & full_mask
    return len(left) - row.bit_count()


def _mark_feasible_starts(
    starts: np.ndarray,
    ends: np.ndarray,
    words: np.ndarray,
    other_words: np.ndarray,
    min_length: int,
    min_overlap: float,
) -> np.ndarray:
    """Mark starts of spans with at least ``min_length`` words and a ``min_overlap`` fraction in ``other_words``."""
    words, other_words = words[(offset := starts.min()) : ends.max()], np.sort(
        other_words
    )
    is_shared = other_words.take(other_words.searchsorted(words), mode="clip") == words
    surplus = sizes_to_offsets(is_shared) - min_overlap * np.arange(len(is_shared) + 1)
    ends = ends[ends > offset] - offset
    max_surplus = np.full(len(surplus) + min_length, -np.inf)
    max_surplus[ends] = surplus[ends]
    max_surplus = np.maximum.accumulate(max_surplus[::-1])[::-1]
    return (
        max_surplus[starts - offset + min_length] - surplus[starts - offset] > -_EPSILON
    )


def _extend_match(passage: Match, words: list[int], source: list[int]) -> Match:
    start, source_start, left_matches = _reach(
        words, source, passage.start - 1, passage.source_start - 1, -1
    )
    end, source_end, right_matches = _reach(
        words, source, passage.end, passage.source_end, 1
    )
    return Match(
        start + 1,
        end,
        source_start + 1,
        source_end,
        passage.equal + left_matches + right_matches,
    )


def _reach(
    words: list[int], source: list[int], pos: int, source_pos: int, step: int
) -> tuple[int, int, int]:
    """Extend a match in one direction. Return the first position past it in each text and the matched word count."""

    def count_matches(pos: int, source_pos: int) -> int:
        count = 0
        while (
            0 <= pos < len(words)
            and 0 <= source_pos < len(source)
            and words[pos] == source[source_pos]
        ):
            pos = pos + step
            source_pos = source_pos + step
            count = count + 1
        return count

    n_matched = 0
    while True:
        count = count_matches(pos, source_pos)
        pos, source_pos, n_matched = (
            pos + step * count,
            source_pos + step * count,
            n_matched + count,
        )
        if not _may_resume(
            words, source, pos + step * _MAX_EDIT, source_pos + step * _MAX_EDIT
        ):
            return pos, source_pos, n_matched
        candidates = (
            (pos + step * skip, source_pos + step * source_skip)
            for skip, source_skip in _EDITS
        )
        if (
            resync_point := next(
                (pair for pair in candidates if count_matches(*pair) >= RESYNC_WORDS),
                None,
            )
        ) is None:
            return pos, source_pos, n_matched
        pos, source_pos = resync_point


def _may_resume(words: list[int], source: list[int], pos: int, source_pos: int) -> bool:
    """Return whether the word at each position also occurs nearby in the other text.

    The first words past the longest edit lie in the resync window of every edit, so both must have a match.
    """
    return (
        0 <= pos < len(words)
        and 0 <= source_pos < len(source)
        and words[pos]
        in source[max(source_pos - _MAX_EDIT, 0) : source_pos + _MAX_EDIT + 1]
        and source[source_pos] in words[max(pos - _MAX_EDIT, 0) : pos + _MAX_EDIT + 1]
    )
