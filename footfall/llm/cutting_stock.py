"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

A *pattern* is a list of lengths that fit into one sequence together. The problem has one constraint per
distinct length, so its size depends only on the capacity, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-7
_COLUMNS_PER_PRICING = 64


def plan_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    gap: float = 5e-4,
    max_pricings: int = 100,
) -> Counter[Pattern]:
    """Return pattern counts that exactly meet the demand for each length.

    The LP relaxation is solved to within ``gap`` of its optimum, or for at most ``max_pricings`` pricing rounds.
    Its pattern counts are then rounded, and the small residual demand is packed greedily.
    """
    if not histogram:
        return Counter()
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths])
    columns, amounts = solve_relaxation(lengths, demand, capacity, gap, max_pricings)
    plan: Counter[Pattern] = Counter()

    def add_pattern(column: np.ndarray, count: int) -> None:
        count = min(count, (demand[column > 0] // column[column > 0]).min())
        demand[:] -= count * column
        plan[tuple(np.repeat(lengths, column)[::-1].tolist())] += int(count)

    for column, amount in zip(columns, amounts):
        add_pattern(column, int(amount))
    for index in np.argsort(-(amounts % 1), kind="stable"):
        add_pattern(columns[index], int(amounts[index] % 1 >= 0.5))
    for column, count in list(_greedy_patterns(lengths, demand, capacity)):
        add_pattern(column, count)
    return +plan


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float,
    max_pricings: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the revised simplex method and return the basic patterns (counts per length) and their fractional amounts."""
    # Perturb the demands so that the simplex method does not stall on degenerate pivots.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
    columns = _build_initial_basis(lengths, demand, capacity)
    basis_inverse = np.linalg.inv(columns.T.astype(float))
    amounts = np.maximum(basis_inverse @ demand, 0)
    lower_bound = lengths @ demand / capacity
    for _ in range(max_pricings):
        prices = basis_inverse.sum(axis=0)
        candidates = price_patterns(lengths, prices, capacity)
        # Dividing the prices by the best pattern's value makes them dual feasible (Farley, 1990).
        lower_bound = max(lower_bound, prices @ demand / max(candidates[0] @ prices, 1))
        if amounts.sum() <= max(lower_bound * (1 + gap), np.ceil(lower_bound)):
            break
        for column in candidates:
            used = np.flatnonzero(column)
            direction = basis_inverse[:, used] @ column[used]
            if direction.sum() > 1 + _EPSILON:
                columns[_pivot(basis_inverse, amounts, direction)] = column
    return columns, amounts


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Return the highest-value patterns, best first, using a single unbounded knapsack table."""
    values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    capacities = range(lengths[0], capacity + 1)
    for space, num_fitting in zip(
        capacities, np.searchsorted(lengths, capacities, "right").tolist()
    ):
        options = prices[:num_fitting] + values[space - lengths[:num_fitting]]
        if options[best := options.argmax()] > 0:
            values[space], last_item[space] = options[best], best

    def backtrack_pattern(item: int) -> np.ndarray:
        column = np.zeros(len(lengths), np.int64)
        space = capacity
        while item >= 0:
            column[item] += 1
            space -= lengths[item]
            item = last_item[space]
        return column

    ranking = np.argsort(-(prices + values[capacity - lengths]), kind="stable")
    return [backtrack_pattern(item) for item in ranking[:_COLUMNS_PER_PRICING]]


def _pivot(
    basis_inverse: np.ndarray, amounts: np.ndarray, direction: np.ndarray
) -> int:
    """Pivot a pattern into the basis in place and return its basis index."""
    eligible = np.flatnonzero(direction > _EPSILON)
    leaving = eligible[(amounts[eligible] / direction[eligible]).argmin()]
    row = basis_inverse[leaving] / direction[leaving]
    amount = amounts[leaving] / direction[leaving]
    changed = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[changed] -= np.outer(direction[changed], row)
    amounts[:] = np.maximum(amounts - amount * direction, 0)
    basis_inverse[leaving], amounts[leaving] = row, amount
    return leaving


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible basis from greedy patterns. It is triangular because each pattern exhausts one length."""
    columns = np.eye(len(lengths), dtype=np.int64)
    remaining = demand.copy()
    for column, amount in _greedy_patterns(lengths, demand, capacity):
        used = np.flatnonzero(column)
        columns[used[(remaining[used] / column[used]).argmin()]] = column
        remaining -= amount * column
    return columns


def _greedy_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield ``(pattern, amount)`` pairs using first-fit decreasing. Integer demands give integer amounts."""
    remaining = demand.copy()
    divide = np.floor_divide if remaining.dtype.kind == "i" else np.divide
    while remaining.any():
        column = np.zeros(len(lengths), np.int64)
        space = capacity
        while len(
            fitting := np.flatnonzero(
                (remaining > 0) & (column == 0) & (lengths <= space)
            )
        ):
            item = fitting[-1]
            column[item] = min(space // lengths[item], max(int(remaining[item]), 1))
            space -= column[item] * lengths[item]
        used = np.flatnonzero(column)
        limits = divide(remaining[used], column[used])
        remaining -= limits.min() * column
        if divide is np.divide:
            remaining[used[limits.argmin()]] = 0
        np.maximum(remaining, 0, out=remaining)
        yield column, limits.min()
