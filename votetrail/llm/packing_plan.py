"""Plan sequence packing using only a histogram of item lengths.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Planning
cost and plan size depend on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 64
PATTERN_DEPTH = 6


class Layout(NamedTuple):
    """A layout of ordered ``(length, count)`` runs, shared by ``repeats`` sequences."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: np.ndarray, depth: int = PATTERN_DEPTH) -> list[Layout]:
    """Return layouts with exactly ``histogram[n]`` slots of length n in total.

    The histogram's last index is the sequence capacity. There are too many patterns of exact
    lengths to enumerate, so lengths are rounded to classes. All patterns of up to ``depth`` classes
    that fill a sequence are fitted to the histogram, and their repeat counts are rounded down. Each
    pattern is then assigned actual lengths that fill the sequence exactly. The remaining items are
    packed with best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    capacity = len(remaining) - 1
    n_classes = min(LENGTH_CLASSES, capacity)
    length_to_class = np.rint(np.arange(capacity + 1) * n_classes / capacity).astype(
        int
    )
    class_lengths = [np.flatnonzero(length_to_class == c) for c in range(n_classes + 1)]
    demand = np.bincount(length_to_class, remaining, n_classes + 1)
    layouts = []
    for pattern, repeats in fit_patterns(demand, depth):
        layouts += _allocate_lengths(
            [class_lengths[c] for c in pattern], repeats, remaining
        )
    return layouts + best_fit_decreasing(remaining)


def fit_patterns(demand: np.ndarray, depth: int) -> list[tuple[tuple[int, ...], int]]:
    """Return the ``(pattern, repeats)`` pairs that best approximate ``demand``, longest first."""
    n_classes = len(demand) - 1
    patterns = list(_integer_partitions(n_classes, n_classes, depth))
    packing_matrix = np.zeros((n_classes + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        for length_class in pattern:
            packing_matrix[length_class, column] += 1
    # Weight by length: leftover long items cost more, since short ones fit easily into gaps.
    weights = np.arange(n_classes + 1) / n_classes
    repeats = non_negative_least_squares(
        packing_matrix * weights[:, None], demand * weights
    )
    rounded = np.floor(repeats + 1e-6).astype(np.int64)
    return [
        (patterns[column], int(rounded[column])) for column in np.flatnonzero(rounded)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||`` (Lawson and Hanson, 1974).

    An active-set solution has no more non-zeros than the matrix has rows, limiting rounding error.
    """
    active, values = np.empty(0, int), np.empty(0)
    tolerance = 1e-10 * np.abs(target).sum()
    for _ in range(30 * len(target)):
        gradient = (target - matrix[:, active] @ values) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        values = np.append(values, 0)
        while (
            (trial := np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]) < 0
        ).any():
            infeasible = np.flatnonzero(trial < 0)
            steps = values[infeasible] / (values[infeasible] - trial[infeasible])
            values = values + steps.min() * (trial - values)
            leaving_idx = infeasible[steps.argmin()]
            active = np.delete(active, leaving_idx)
            values = np.delete(values, leaving_idx)
        values = trial
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack items, longest first, into the fullest sequence they fit, batching equal lengths."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, Layout]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        count = int(histogram[length])
        while count:
            idx = bisect_left(bins, (length,))
            has_open_bin = idx < len(bins)
            free_space, layout = (
                bins.pop(idx) if has_open_bin else (capacity, Layout((), count))
            )
            per_bin = min(free_space // length, count)
            n_bins = min(layout.repeats, count // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    Layout((*layout.runs, (length, per_bin)), n_bins),
                ),
            )
            if has_open_bin and n_bins < layout.repeats:
                insort(bins, (free_space, Layout(layout.runs, layout.repeats - n_bins)))
            count -= n_bins * per_bin
    return [layout for _, layout in bins]


def _integer_partitions(
    total: int, max_value: int, max_parts: int
) -> Iterator[tuple[int, ...]]:
    """Yield descending partitions of ``total`` into up to ``max_parts`` values <= ``max_value``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in _integer_partitions(total - first, first, max_parts - 1):
            yield first, *rest


def _allocate_lengths(
    slots: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> Iterator[Layout]:
    """Fill up to ``repeats`` sequences from each slot's lengths, updating ``remaining`` in place."""
    while repeats and (runs := _find_exact_fit(slots, remaining)):
        n_sequences = min(
            repeats,
            *(int(remaining[length]) // count for length, count in runs.items()),
        )
        for length, count in runs.items():
            remaining[length] -= n_sequences * count
        repeats -= n_sequences
        yield Layout(tuple(runs.items()), n_sequences)


def _find_exact_fit(
    slots: list[np.ndarray], remaining: np.ndarray
) -> Counter[int] | None:
    """Greedily pick frequent lengths that sum to the capacity, or return None.

    The last length compensates for the rounding error of the others.
    """
    free_space = len(remaining) - 1
    available = remaining.copy()
    lengths = []
    if len(slots) == 1:
        return Counter([free_space]) if available[free_space] else None
    for slot in slots[:-2]:
        length = int(slot[available[slot].argmax()])
        if not available[length]:
            return None
        available[length] -= 1
        free_space -= length
        lengths.append(length)
    candidates = slots[-2][slots[-2] < free_space]
    pair_counts = np.minimum(
        available[candidates], available[free_space - candidates]
    ) // (1 + (2 * candidates == free_space))
    if not pair_counts.any():
        return None
    length = int(candidates[pair_counts.argmax()])
    return Counter([*lengths, length, free_space - length])
