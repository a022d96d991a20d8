"""Column generation solver for the cutting-stock problem over a histogram of lengths.

A pattern gives the number of items of each size packed into one sequence. The method follows
Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). Its cost
depends on the capacity and the number of distinct sizes, not on the number of items.
"""

import numpy as np

MAX_PRICING_ROUNDS = 100
COLUMNS_PER_ROUND = 16
OPTIMALITY_GAP = 1e-4
EPSILON = 1e-9

Plan = list[tuple[np.ndarray, int]]


def build_size_classes(
    histogram: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending sizes to round lengths up to, and the item count for each size.

    While there are more than ``max_classes``, merge a class into the next larger one, choosing
    the merge that adds the least padding.
    """
    sizes = np.flatnonzero(histogram)
    demand = histogram[sizes]
    while len(sizes) > max_classes:
        merge_idx = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_idx + 1] += demand[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demand = np.delete(demand, merge_idx)
    return sizes, demand


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Return (pattern, use count) pairs that meet the demand exactly.

    The LP solution is rounded down. The remaining demand, less than one sequence per size,
    is packed greedily.
    """
    if len(sizes) == 0:
        return []
    plan, remaining = [], demand.copy()
    for pattern, fractional_uses in zip(*solve_lp_relaxation(sizes, demand, capacity)):
        uses = min(int(fractional_uses + 1e-6), _max_pattern_uses(pattern, remaining))
        if uses > 0:
            plan.append((pattern, uses))
            remaining -= uses * pattern
    return plan + _build_greedy_plan(sizes, remaining, capacity)


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional uses that meet demand with the fewest sequences.

    The master problem is seeded with greedy patterns. Each round prices the sizes with its dual
    values and adds patterns with negative reduced cost, until Farley's bound shows that the
    optimality gap is small.
    """
    master = _MasterProblem(np.diag(capacity // sizes), demand)
    columns = np.array(
        [pattern for pattern, _ in _build_greedy_plan(sizes, demand, capacity)], float
    )
    lower_bound = float(sizes @ demand) / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        master.optimise(columns)
        candidates = _solve_pricing_problem(sizes, master.prices, capacity)
        values = candidates @ master.prices
        n_sequences = master.uses.sum()
        lower_bound = max(lower_bound, n_sequences / max(values.max(), 1))
        if n_sequences <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        columns = np.concatenate(
            [columns, candidates[np.argsort(-values)[:COLUMNS_PER_ROUND]]]
        )
    return master.patterns, master.uses


class _MasterProblem:
    """Revised simplex solver that minimizes the sequence count while meeting demand exactly."""

    def __init__(self, patterns: np.ndarray, demand: np.ndarray):
        self.patterns = patterns
        self._inverse = np.linalg.inv(patterns.T)
        self.uses = self._inverse @ demand
        self.prices = self._inverse.sum(axis=0)

    def optimise(self, columns: np.ndarray) -> None:
        """Pivot on the best column until optimal. The iteration limit guards against cycling."""
        for _ in range(10 * len(self.uses)):
            gains = columns @ self.prices - 1
            if gains.max() <= EPSILON:
                return
            self._enter(columns[gains.argmax()], gains.max())

    def _enter(self, pattern: np.ndarray, gain: float) -> None:
        nonzero = np.flatnonzero(pattern)
        direction = self._inverse[:, nonzero] @ pattern[nonzero]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(self.uses[candidates] / direction[candidates])]
        row, step = (
            array[leaving] / direction[leaving] for array in (self._inverse, self.uses)
        )
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-13)
        self._inverse[affected_rows] -= direction[affected_rows, None] * row
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[leaving], self._inverse[leaving], self.uses[leaving] = (
            pattern,
            row,
            step,
        )
        self.prices -= gain * row


def _build_greedy_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    plan, remaining = [], demand.copy()
    while remaining.any():
        pattern = _best_fill_pattern(sizes, remaining, capacity)
        plan.append((pattern, uses := _max_pattern_uses(pattern, remaining)))
        remaining -= uses * pattern
    return plan


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    in_pattern = pattern > 0
    return int((remaining[in_pattern] // pattern[in_pattern]).min())


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size] + EPSILON:
            continue
        while size <= capacity:
            new_value = best_value[:-size] + price
            improved = new_value > best_value[size:] + EPSILON
            best_value[size:][improved], last_added[size:][improved] = (
                new_value[improved],
                index,
            )
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(last_added[free_space] >= 0)):
        added = last_added[free_space[active]]
        patterns[active, added] += 1
        free_space[active] -= sizes[added]
    return patterns


def _best_fill_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern from the longest remaining item and the best-fitting subset of the rest."""
    longest, *others = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining, capacity // sizes)
    )[::-1]
    free_space = int(capacity - sizes[longest])
    # Subset-sum bitset: bit s of reachable[i] is set if a subset of others[:i] has total size s.
    reachable, mask = [1], (2 << free_space) - 1
    for size in sizes[others].tolist():
        if reachable[-1] >> free_space:
            break
        reachable.append((reachable[-1] | reachable[-1] << size) & mask)
    selected = [longest]
    total = reachable[-1].bit_length() - 1
    for position in reversed(range(len(reachable) - 1)):
        if not reachable[position] >> total & 1:
            selected.append(others[position])
            total -= int(sizes[others[position]])
    return np.bincount(selected, minlength=len(sizes))
