"""Solve the cutting-stock problem for a histogram of widths by column generation (Gilmore and Gomory, 1961).

``demand[w]`` items of each width ``w`` must be packed into as few bins as possible. A pattern is one way to fill a bin.
The linear program chooses how often to use each pattern; its dual prices assign a value to each width, and a knapsack
subproblem finds patterns with negative reduced cost. The running time depends only on the bin capacity.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

COLUMNS_PER_PRICING = 256
# Interior-point step parameters: the target fraction of the duality gap, and the fraction-to-boundary factor.
CENTRING, STEP_SHARE = 0.15, 0.99


def solve_cutting_stock(demand: np.ndarray, gap: float = 1e-3) -> Counter[Pattern]:
    """Return the number of bins per pattern needed to pack all items. The bin capacity is ``len(demand) - 1``.

    The LP relaxation is solved until it is provably within the relative ``gap``, or one bin, of its optimum.
    """
    remaining = demand.astype(np.int64)
    plan: Counter[Pattern] = Counter()
    if not remaining.any():
        return plan
    widths = np.flatnonzero(remaining)
    initial_patterns = np.column_stack(
        [
            np.bincount(pattern, minlength=len(remaining))[widths]
            for pattern in _pack_greedily(remaining)
        ]
    )
    patterns, usage = _solve_lp_relaxation(
        initial_patterns, widths, remaining[widths], len(demand) - 1, gap
    )
    # Round down, then round up where the remaining demand allows, largest fractional parts first.
    rounded_up = [
        (column, 1)
        for column in np.argsort(-(usage % 1), stable=True)
        if usage[column] % 1 > 0.25
    ]
    for column, target_bins in [*enumerate(usage.astype(np.int64)), *rounded_up]:
        item_counts = patterns[:, column]
        if n_bins := min(
            target_bins,
            (remaining[widths][item_counts > 0] // item_counts[item_counts > 0]).min(),
        ):
            plan[tuple(np.repeat(widths, item_counts)[::-1].tolist())] += int(n_bins)
            remaining[widths] -= n_bins * item_counts
    return plan + _pack_greedily(remaining)


def _solve_lp_relaxation(
    patterns: np.ndarray,
    widths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial and generated patterns, as columns of item counts, and the fractional usage of each."""
    scaled_demand = demand / demand.mean()
    lower_bound = scaled_demand @ widths / capacity
    while True:
        usage, prices = _solve_restricted_master(patterns, scaled_demand, gap / 10)
        candidates = _solve_pricing_problem(widths, prices, capacity)
        candidate_values = prices @ candidates
        # Scaling the dual prices so that no pattern's value exceeds 1 gives a lower bound (Farley, 1990).
        lower_bound = max(lower_bound, prices @ scaled_demand / candidate_values.max())
        if usage.sum() - lower_bound <= max(gap * lower_bound, 1 / demand.mean()):
            return patterns, usage * demand.mean()
        patterns = np.hstack(
            [patterns, np.unique(candidates[:, candidate_values > 1], axis=1)]
        )


def _solve_restricted_master(
    patterns: np.ndarray, demand: np.ndarray, tol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal usage and dual prices for these patterns, using a primal-dual interior-point method.

    The LP is highly degenerate, which stalls the simplex method. Well-centred dual prices also need far fewer pricing
    iterations (Gondzio, González-Brevis and Munari, 2013).
    """
    # Append zero-cost surplus variables.
    matrix = np.hstack([patterns, -np.eye(len(demand))])
    cost = np.append(np.ones(patterns.shape[1]), np.zeros(len(demand)))
    usage = np.ones(len(cost))
    slack = np.ones(len(cost))
    prices = np.zeros(len(demand))
    while True:
        primal_residual = demand - matrix @ usage
        dual_residual = cost - prices @ matrix - slack
        if (
            max(usage @ slack, np.abs(primal_residual).sum()) <= tol * cost @ usage
            and np.abs(dual_residual).max() <= tol
        ):
            return usage[: patterns.shape[1]], np.maximum(prices, 0)
        centring_term = (CENTRING * np.mean(usage * slack) - usage * slack) / slack
        scaled = matrix * np.sqrt(usage / slack)
        price_step = np.linalg.solve(
            scaled @ scaled.T,
            primal_residual + matrix @ (usage / slack * dual_residual - centring_term),
        )
        slack_step = dual_residual - price_step @ matrix
        usage_step = centring_term - usage / slack * slack_step
        alpha_primal = _step_length(usage, usage_step)
        alpha_dual = _step_length(slack, slack_step)
        usage = usage + alpha_primal * usage_step
        slack = slack + alpha_dual * slack_step
        prices = prices + alpha_dual * price_step


def _step_length(iterate: np.ndarray, step: np.ndarray) -> float:
    return STEP_SHARE / max(STEP_SHARE, (-step / iterate).max())


def _solve_pricing_problem(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern, plus the best patterns constrained to include some other item."""
    item_values = np.zeros(capacity + 1)
    item_values[widths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for free_space in range(1, capacity + 1):
        candidate_values = item_values[free_space:0:-1] + best_value[:free_space]
        remainder = candidate_values.argmax()
        best_value[free_space], last_item[free_space] = (
            candidate_values[remainder],
            free_space - remainder,
        )
    items = widths[
        np.argsort(-(item_values[widths] + best_value[capacity - widths]), stable=True)[
            :COLUMNS_PER_PRICING
        ]
    ]
    item_counts = np.zeros((capacity + 1, len(items)), np.int64)
    free_space = np.full(len(items), capacity)
    while items.any():
        item_counts[items, np.arange(len(items))] += item_values[items] > 0
        free_space = free_space - items
        items = last_item[free_space]
    return item_counts[widths]


def _pack_greedily(remaining: np.ndarray) -> Counter[Pattern]:
    """Repeatedly pack the widest remaining item with the subset of other items that best fills its bin.

    Equivalent to a knapsack with prices equal to widths. Provides the initial columns and packs rounding leftovers.
    """
    plan: Counter[Pattern] = Counter()
    capacity = len(remaining) - 1
    while remaining.any():
        widths = np.flatnonzero(remaining)[::-1]
        max_width, *other_widths = np.repeat(
            widths, np.minimum(remaining[widths], capacity // widths)
        ).tolist()
        # Subset-sum bitsets: bit n of entry i is set if a subset of the first i items sums to n.
        subset_sums = [1]
        capacity_mask = (2 << capacity - max_width) - 1
        for width in other_widths:
            subset_sums.append(
                (subset_sums[-1] | subset_sums[-1] << width) & capacity_mask
            )
        pattern = [max_width]
        target_sum = subset_sums[-1].bit_length() - 1
        for width, previous_sums in reversed(list(zip(other_widths, subset_sums))):
            if not previous_sums >> target_sum & 1:
                pattern.append(width)
                target_sum -= width
        item_counts = np.bincount(pattern, minlength=len(remaining))
        n_bins = (remaining[item_counts > 0] // item_counts[item_counts > 0]).min()
        plan[tuple(sorted(pattern, reverse=True))] += int(n_bins)
        remaining = remaining - n_bins * item_counts
    return plan
