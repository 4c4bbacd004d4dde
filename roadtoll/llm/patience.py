"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

# Strip width for the bit-parallel longest common subsequence (LCS), at one bit per item.
STRIP_ITEMS = 4096


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return index pairs of matching items, in ascending order for both sequences.

    The common prefix and suffix are matched first. Among the remaining items that are unique on
    both sides, the longest subsequence in the same order is matched, and the gaps are aligned in
    the same way. A gap without such items falls back to a longest common subsequence.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a_start, a_end, b_start, b_end = gaps.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a_start == a_end or b_start == b_end:
            continue
        a_positions = _places(a, a_start, a_end)
        b_positions = _places(b, b_start, b_end)
        if anchors := _longest_increasing_subsequence(
            _find_anchors(a_positions, b_positions)
        ):
            matches += anchors
            boundaries = [(a_start - 1, b_start - 1), *anchors, (a_end, b_end)]
            gaps += [
                (i + 1, k, j + 1, m)
                for (i, j), (k, m) in zip(boundaries, boundaries[1:])
            ]
        elif not a_positions.keys().isdisjoint(b_positions):
            # Reverse both sides so that the earliest occurrences of repeated items are matched.
            reversed_gaps = a[a_start:a_end][::-1], b[b_start:b_end][::-1]
            lcs = _consolidate_runs(
                _longest_common_subsequence(*reversed_gaps), *reversed_gaps
            )
            matches += [(a_end - 1 - i, b_end - 1 - j) for i, j in lcs]
    return sorted(matches)


def _places(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions_by_item = defaultdict(list)
    for pos in range(start, end):
        positions_by_item[items[pos]].append(pos)
    return positions_by_item


def _find_anchors(a_positions: dict, b_positions: dict) -> list[tuple[int, int]]:
    """Return the index pairs of items that occur exactly once on each side."""
    common = [
        (positions, b_positions[item])
        for item, positions in a_positions.items()
        if item in b_positions
    ]
    return sorted(
        (left[0], right[0]) for left, right in common if len(left) == len(right) == 1
    )


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence of sorted (i, j) pairs with increasing j by patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = []
    pair = pile_tops[-1] if pile_tops else None
    while pair:
        subsequence.append(pair)
        pair = predecessors[pair]
    return subsequence[::-1]


def _consolidate_runs(
    matches: list[tuple[int, int]], a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Shift each match to extend the previous run where possible, keeping the alignment length."""
    consolidated = matches[:1]
    for pair in matches[1:]:
        i, j = consolidated[-1]
        consolidated.append((i + 1, j + 1) if a[i + 1] == b[j + 1] else pair)
    return consolidated


def _longest_common_subsequence(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of an LCS, using a bit-parallel algorithm (Crochemore et al., 2001).

    Each row has a zero bit for every item of ``b`` that extends the subsequence. Large inputs are
    split where the optimal alignment crosses the midpoint (Hirschberg, 1975) to keep memory linear.
    """
    if not a or not b:
        return []
    if len(b) > max(len(a), STRIP_ITEMS):
        return [(i, j) for j, i in _longest_common_subsequence(b, a)]
    if len(a) > STRIP_ITEMS:
        mid = len(a) // 2
        scores = _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
        split = int(scores.argmax())
        suffix_matches = [
            (mid + i, split + j)
            for i, j in _longest_common_subsequence(a[mid:], b[split:])
        ]
        return _longest_common_subsequence(a[:mid], b[:split]) + suffix_matches
    masks = _build_position_masks(b)
    rows = [(1 << len(b)) - 1]
    for item in a:
        match_bits = rows[-1] & masks.get(item, 0)
        rows.append(((rows[-1] + match_bits) | (rows[-1] - match_bits)) & rows[0])
    matches, i, j = [], len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if a[i] == b[j]:
            matches.append((i, j))
            i, j = i - 1, j - 1
        elif (rows[i + 1] >> j) & 1:
            j -= 1
        else:
            i -= 1
    return matches[::-1]


def _lcs_lengths(a: Sequence[Hashable], b: Sequence[Hashable]) -> np.ndarray:
    """Return the LCS length of ``a`` and each prefix of ``b``."""
    increments, carries = [False], [0] * len(a)
    for start in range(0, len(b), STRIP_ITEMS):
        strip = b[start : start + STRIP_ITEMS]
        masks, width = _build_position_masks(strip), len(strip)
        row = full_mask = (1 << width) - 1
        for i, item in enumerate(a):
            match_bits = row & masks.get(item, 0)
            total = row + match_bits + carries[i]
            carries[i], row = total >> width, (total | (row - match_bits)) & full_mask
        increments += [bit == "0" for bit in reversed(f"{row:0{width}b}")]
    return np.cumsum(increments)


def _build_position_masks(items: Sequence[Hashable]) -> dict[Hashable, int]:
    positions_by_item = _places(items, 0, len(items))
    return {
        item: sum(1 << pos for pos in positions)
        for item, positions in positions_by_item.items()
    }
