"""Plan a bin packing from a length histogram. The cost depends on the capacity, not on the item counts.

A *configuration* is a multiset of lengths that fits into one sequence. The configuration LP chooses how
often to use each one so that all items are covered by as few sequences as possible (Gilmore and Gomory,
1961). There are too many configurations to enumerate, so the LP is solved by multiplicative weights
(Garg and Könemann, 1998): every length has a price, and each iteration solves a knapsack to find the most
valuable configuration, increases its usage by a small step, and lowers the prices of the lengths it covers.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# Lengths are bucketed into at most this many classes. The size of a class is its maximum length.
LENGTH_CLASSES = 128

# The solver covers each class's demand `COVERS` times and averages. Each cover multiplies its price by `PRICE_DECAY`.
COVERS = 24
PRICE_DECAY = 0.9

# Rounding strategies to try: (fraction of the LP solution to follow, whether a pair of items may fill a gap).
# Classes slightly overestimate lengths, so when short items are plentiful it helps to reserve some as fillers.
ROUNDINGS = ((1.0, False), (0.75, True), (0.75, False), (0.5, True), (0.5, False))

SequenceLayout = tuple[Counter[int], int]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Return (length counts, number of sequences) layouts that together use every item exactly once."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    class_width = (
        1 if len(lengths) <= LENGTH_CLASSES else math.ceil(capacity / LENGTH_CLASSES)
    )
    _, class_starts = np.unique((lengths - 1) // class_width, return_index=True)
    sizes = np.maximum.reduceat(lengths, class_starts)
    demand = np.add.reduceat(
        np.array([histogram[length] for length in lengths], float), class_starts
    )
    solution = solve_relaxation(sizes, demand, capacity)
    plans = []
    total_tokens = sum(length * count for length, count in histogram.items())
    for fraction, fill_with_pairs in ROUNDINGS:
        plans.append(
            _round_solution(
                solution,
                fraction,
                sizes.tolist(),
                _Stock(histogram, capacity, fill_with_pairs),
                capacity,
            )
        )
        if (sequence_count(plans[-1]) - 1) * capacity < total_tokens:
            break
    return min(plans, key=sequence_count)


def sequence_count(layouts: list[SequenceLayout]) -> int:
    return sum(repeats for _, repeats in layouts)


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[tuple[int, ...], float]:
    """Return the fractional sequence count of each configuration, keyed by its sizes in descending order."""
    coverage = np.zeros(len(sizes))
    solution = defaultdict(float)
    while (is_active := coverage < COVERS - 1e-9).any():
        # Initialize prices to the sizes, which is the dual optimum if the items can be packed without waste.
        item_counts = find_best_configuration(
            sizes, is_active * sizes * PRICE_DECAY**coverage, capacity
        )
        step = 1 / (item_counts / demand).max()
        coverage += step * item_counts / demand
        solution[tuple(np.repeat(sizes, item_counts)[::-1].tolist())] += step / COVERS
    return solution


def find_best_configuration(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack over ascending `sizes` and return the counts that maximize the total price."""
    best_value = np.zeros(capacity + 1)
    undominated = []
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price > best_value[size]:
            undominated.append(item)
            while size <= capacity:
                np.maximum(
                    best_value[size:], best_value[:-size] + price, out=best_value[size:]
                )
                size, price = 2 * size, 2 * price
    item_counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    items = np.array(undominated, np.int64)
    while len(items := items[sizes[items] <= remaining]):
        item = items[np.argmax(prices[items] + best_value[remaining - sizes[items]])]
        copies = np.arange(1, remaining // sizes[item] + 1)
        totals = copies * prices[item] + best_value[remaining - copies * sizes[item]]
        best_count = copies[totals >= totals[0] * (1 - 1e-12)][-1]
        item_counts[item] += best_count
        remaining -= best_count * sizes[item]
    return item_counts


def _round_solution(
    solution: Mapping[tuple[int, ...], float],
    fraction: float,
    sizes: list[int],
    stock: "_Stock",
    capacity: int,
) -> list[SequenceLayout]:
    """Round a `fraction` of the LP solution to whole sequences of actual item lengths.

    Each sequence starts with the longest remaining item. Of the configurations that start with its class,
    the one with the largest remaining quota is used, and each slot gets the longest item that fits. Best
    fit handles the last slot, any space left by shorter items, and sequences not covered by the solution.
    To keep the number of layouts small, each is repeated until its quota or one of its lengths runs out.
    """
    quotas: dict[int, dict[tuple[int, ...], float]] = defaultdict(dict)
    for configuration, repeats in solution.items():
        quotas[configuration[0]][configuration] = fraction * repeats
    layouts = []
    while longest := stock.longest(capacity):
        class_quotas = quotas[sizes[bisect_left(sizes, longest)]]
        configuration = max(class_quotas, key=class_quotas.get, default=())
        layout = stock.take_sequence((longest, *configuration[1:-1]), capacity)
        repeats = 1 + stock.take_repeats(
            layout,
            (
                max(round(class_quotas[configuration]) - 1, 0)
                if class_quotas
                else math.inf
            ),
        )
        layouts.append((layout, repeats))
        if class_quotas:
            class_quotas[configuration] -= repeats
            if class_quotas[configuration] < 0.5:
                del class_quotas[configuration]
    return layouts


class _Stock:
    """Counts, by length, of the items not yet assigned to a sequence."""

    def __init__(
        self, histogram: Mapping[int, int], capacity: int, fill_with_pairs: bool
    ):
        self._fills_by_pairs = fill_with_pairs
        self._left = np.zeros(capacity + 1, np.int64)
        self._left[list(histogram)] = list(histogram.values())

    def longest(self, limit: int) -> int:
        """Return the length of the longest remaining item up to `limit`, or 0 if there is none."""
        return max((self._left[: limit + 1] > 0).tobytes().rfind(1), 0)

    def take_sequence(
        self, slot_sizes: tuple[int, ...], free_space: int
    ) -> Counter[int]:
        """Allocate the longest item that fits each slot, fill the remaining space by best fit, and return the layout."""
        layout, limits = Counter(), list(slot_sizes[::-1])
        while limits or self.longest(free_space):
            length = (
                self.longest(min(limits.pop(), free_space))
                if limits
                else self._best_filler(free_space)
            )
            if length:
                layout[length] += 1
                self._left[length] -= 1
                free_space -= length
        return layout

    def take_repeats(self, layout: Counter[int], max_repeats: float) -> int:
        """Allocate items for up to `max_repeats` more copies of `layout`, and return the number of copies made."""
        repeats = min(
            max_repeats,
            *(int(self._left[length]) // count for length, count in layout.items()),
        )
        for length, count in layout.items():
            self._left[length] -= count * repeats
        return repeats

    def _best_filler(self, free_space: int) -> int:
        """Return a length that fills the space exactly, alone or (if enabled) in a pair; else the longest that fits."""
        if self._left[free_space] or not self._fills_by_pairs:
            return self.longest(free_space)
        longer = np.arange((free_space + 1) // 2, free_space)
        pairable = longer[
            (self._left[longer] > (2 * longer == free_space))
            & (self._left[free_space - longer] > 0)
        ]
        return int(pairable[0]) if len(pairable) else self.longest(free_space)
