"""Utilities for word spans, represented as half-open (start, end) intervals."""

from collections.abc import Iterable, Sequence


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
