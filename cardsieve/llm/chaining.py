"""Task-local collinear chaining and alignment of seed matches between two texts."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

# Chain penalty per word between two matches, in either text. Each matched word scores 1.
GAP_COST = 0.1

# X-drop extension settings: the penalty per edited word, the maximum number of words skipped to
# resynchronize the texts, and the maximum drop below the best score before the extension stops.
EDIT_COST = 2
MAX_SKIP = 8
MAX_DROP = 24

# Maximum gap, in words, across which two alignments in a chain can be merged into one passage.
MAX_GAP = 32

# Exact word matches required at both ends of a passage: the minimum that outweighs one edit.
ANCHOR_WORDS = 3

# Number of words the prefilters inspect. Candidates not rejected by then get a full alignment.
LOOKAHEAD_WORDS = 256

# Tolerance on the pruning bounds, so that rounding errors never reject a valid passage.
ROUNDING_TOLERANCE = 0.01


class Match(NamedTuple):
    """A match of `length` words at position `x` in a text and position `y` in its origin."""

    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    """Two aligned spans that differ by `edits` word insertions, deletions and substitutions."""

    start: int
    end: int
    origin_start: int
    origin_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.origin_end - self.origin_start, 1
        )


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._nodes = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the maximum at the 1-based `index` with `value`."""
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def best(self, index: int) -> tuple:
        max_value = self._nodes[0]
        while index:
            max_value = max(max_value, self._nodes[index])
            index &= index - 1
        return max_value


def merge_diagonals(
    seeds: Iterable[tuple[int, int]], seed_length: int, max_distance: int
) -> list[Match]:
    """Merge neighbouring (x, y) seeds on the same diagonal into matches. Seeds must be sorted by x."""
    merged = []
    for x, y in seeds:
        if (
            merged
            and x - y == merged[-1][0] - merged[-1][1]
            and x - merged[-1][2] <= max_distance
        ):
            merged[-1][2] = x
        else:
            merged.append([x, y, x])
    return [Match(x, y, last_x - x + seed_length) for x, y, last_x in merged]


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and its predecessor's index (-1 if none).

    Matches must be sorted by x. The gap cost separates into one term per match, so a sweep along x
    finds the best predecessor in logarithmic time with a prefix maximum query over y.
    """
    y_ends = sorted({match.y + match.length for match in matches})
    pending = sorted(
        range(len(matches)),
        key=lambda i: matches[i].x + matches[i].length,
        reverse=True,
    )
    tree = PrefixMaximum(len(y_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for match in matches:
        while (candidate := matches[pending[-1]]).x + candidate.length <= match.x:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                candidate.x + candidate.y + 2 * candidate.length
            )
            tree.offer(
                bisect_right(y_ends, candidate.y + candidate.length),
                (adjusted_score, index),
            )
        adjusted_score, predecessor = tree.best(bisect_right(y_ends, match.y))
        gain = adjusted_score - GAP_COST * (match.x + match.y)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def extract_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Yield chains, highest score first. Every match belongs to exactly one chain."""
    scores, predecessors = score_chains(matches)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    text: memoryview, origin: memoryview, chain: Sequence[Match], min_identity: float
) -> list[Alignment]:
    """Extend the chain's matches in both directions and align the gaps that remain between them.

    A gap that is too long, or would push the identity below `min_identity`, starts a new alignment.
    """
    alignments: list[Alignment] = []
    prev_x_end = prev_y_end = 0
    for x, y, length in chain:
        overlap = max(prev_x_end - x, prev_y_end - y, 0)
        if overlap >= length:
            continue
        x, y = x + overlap, y + overlap
        left_x, left_y, left_edits = _extend_match(
            text[prev_x_end:x][::-1], origin[prev_y_end:y][::-1]
        )
        right_x, right_y, right_edits = _extend_match(text[x:], origin[y:])
        current = Alignment(
            x - left_x, x + right_x, y - left_y, y + right_y, left_edits + right_edits
        )
        if (
            alignments
            and max(current.start - prev_x_end, current.origin_start - prev_y_end)
            <= MAX_GAP
        ):
            gap_edits = edit_distance(
                text[prev_x_end : current.start],
                origin[prev_y_end : current.origin_start],
            )
            last = alignments[-1]
            merged = last._replace(
                end=current.end,
                origin_end=current.origin_end,
                edits=last.edits + gap_edits + current.edits,
            )
            if merged.identity >= min_identity:
                current = merged
                alignments.pop()
        alignments.append(current)
        prev_x_end = current.end
        prev_y_end = current.origin_end
    return alignments


def leading_passage(
    text: memoryview, origin: memoryview, min_words: int, min_identity: float
) -> Alignment | None:
    """Return the minimum-edit alignment of the longest approximately matching prefix, or None.

    Tracks the furthest position on each diagonal for increasing edit counts (Ukkonen, "Algorithms for
    approximate string matching", 1985). A diagonal is pruned once its score drops so far that only
    another full passage could recover it.
    """
    max_error_rate = 1 - min_identity
    slack = max_error_rate * min_words + 1
    best_score = 0.0
    best = None
    furthest = {}
    frontier = {0: 0}
    edits = 0
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, x in frontier.items():
            limit = min(len(text), len(origin) - diagonal)
            prev_x = furthest.get(diagonal, -1)
            x = min(x, limit)
            if x <= prev_x or x + diagonal < 0:
                continue
            while x < limit and text[x] == origin[x + diagonal]:
                x += 1
            furthest[diagonal] = x
            score = max_error_rate * max(x, x + diagonal) - edits
            best_score = max(best_score, score)
            if score < max(best_score - slack, 0) - slack:
                continue
            for end in range(x, max(prev_x, best.end if best else min_words - 1), -1):
                candidate = Alignment(0, end, 0, end + diagonal, edits)
                if candidate.identity < min_identity:
                    break
                if (
                    text[:end][-ANCHOR_WORDS:]
                    == origin[: end + diagonal][-ANCHOR_WORDS:]
                ):
                    best = candidate
                    break
            for next_diagonal, next_x in (
                (diagonal - 1, x + 1),
                (diagonal, x + 1),
                (diagonal + 1, x),
            ):
                if next_x > next_frontier.get(next_diagonal, -1):
                    next_frontier[next_diagonal] = next_x
        frontier, edits = next_frontier, edits + 1
    return best


def max_excess_edits(min_words: int, min_identity: float) -> float:
    """Return a strict upper bound on the edits `leading_passage` explores beyond what `min_identity` allows."""
    return (1 - min_identity) * min_words + 3


def may_start_passage(
    text: memoryview, origin: memoryview, min_words: int, min_identity: float
) -> bool:
    """Prefilter by bag-of-words overlap. Return False only if `leading_passage` would find no passage."""
    count_diffs = defaultdict(int)
    common = 0
    min_score = -max_excess_edits(min_words, min_identity)
    for length, (word, origin_word) in enumerate(zip_longest(text, origin), 1):
        if word == origin_word:
            common += 1
        else:
            count_diffs[word] += 1
            count_diffs[origin_word] -= 1
            common += (count_diffs[word] <= 0) + (count_diffs[origin_word] >= 0)
            if common - min_identity * length < min_score:
                return False
        if length >= min_words and 1 - (length - common) / length >= min_identity:
            return True
    return False


def may_reach_length(
    text: memoryview,
    origin: memoryview,
    min_end: int,
    min_words: int,
    min_identity: float,
) -> bool:
    """Return False only if `leading_passage` would find no passage of at least `min_end` words.

    Inspects only the prefixes returned by `get_lookahead`. Each column of the edit distance matrix is
    encoded as two bit vectors, marking its positive and negative vertical deltas
    (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    text, origin = get_lookahead(text, origin, min_words, min_identity)
    word_masks = defaultdict(int)
    for position, word in enumerate(origin):
        word_masks[word] |= 1 << position
    max_error_rate = 1 - min_identity
    max_excess = max_excess_edits(min_words, min_identity)
    v_pos = full_mask = (1 << len(origin)) - 1
    v_neg = unigrams = bigrams = 0

    def prefix_distance(end: int, origin_end: int) -> int:
        prefix_mask = (1 << origin_end) - 1
        return (
            end + (v_pos & prefix_mask).bit_count() - (v_neg & prefix_mask).bit_count()
        )

    for end, word in enumerate(text, 1):
        match_mask = word_masks[word]
        unigrams, bigrams, anchors = (
            match_mask,
            match_mask & unigrams << 1,
            match_mask & bigrams << 1,
        )
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos, v_neg = (
            h_neg | ~(diag_zero | h_pos)
        ) & full_mask, h_pos & diag_zero & full_mask
        if anchors and end >= min_end:
            anchors &= (2 << int(end / min_identity)) - 1
            while (origin_end := anchors.bit_length()) > max(min_identity * end - 1, 0):
                if (
                    1 - prefix_distance(end, origin_end) / max(end, origin_end)
                    >= min_identity
                ):
                    return True
                anchors ^= 1 << origin_end - 1
        if end % (LOOKAHEAD_WORDS // 4) == 0:
            # The excess changes by less than 2 per origin position, so it is safe to skip ahead.
            origin_end = 0
            while (
                excess := prefix_distance(end, origin_end)
                - max_error_rate * max(end, origin_end)
                - max_excess
            ) > 0:
                origin_end += int(excess / 2) + 1
                if origin_end > len(origin):
                    return False
    return len(text) == LOOKAHEAD_WORDS


def get_lookahead(
    text: memoryview, origin: memoryview, min_words: int, min_identity: float
) -> tuple[memoryview, memoryview]:
    """Return the first `LOOKAHEAD_WORDS` words of the text and the longest origin prefix they could align to."""
    text = text[:LOOKAHEAD_WORDS]
    return (
        text,
        origin[
            : math.ceil(
                (len(text) + max_excess_edits(min_words, min_identity)) / min_identity
            )
        ],
    )


def edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _extend_match(a: memoryview, b: memoryview) -> tuple[int, int, int]:
    """Run a greedy X-drop extension and return the aligned prefix lengths of `a` and `b` and the edit count."""
    i = j = edits = score = best_score = 0
    best = (0, 0, 0)
    while score >= best_score - MAX_DROP:
        match_length = 0
        for word_a, word_b in zip(a[i:], b[j:]):
            if word_a != word_b:
                break
            match_length += 1
        i = i + match_length
        j = j + match_length
        score = score + match_length
        if score > best_score:
            best_score, best = score, (i, j, edits)
        resync_points = _find_resync_points(
            a[i : i + MAX_SKIP + 2].tolist(), b[j : j + MAX_SKIP + 2].tolist()
        )
        if not resync_points:
            break
        cost, skip_a, skip_b = min(resync_points)
        i = i + skip_a
        j = j + skip_b
        edits = edits + cost
        score = score - EDIT_COST * cost
    return best


def _find_resync_points(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Return (edit count, offset in `a`, first offset in `b`) for each bigram of `a` that occurs in `b`."""
    offsets = {bigram: j for j, bigram in reversed(list(enumerate(zip(b, b[1:]))))}
    return [
        (max(i, offsets[bigram]), i, offsets[bigram])
        for i, bigram in enumerate(zip(a, a[1:]))
        if bigram in offsets
    ]
