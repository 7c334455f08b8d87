"""Compute source quotas and fill them by min-cost flow when documents belong to multiple sources.

Both steps work on aggregates: one total per source and one per membership pattern (a document's set of sources).
"""

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases within each pass over a pattern's documents.
COST_STEPS_PER_PASS = 16


def compute_capped_targets(
    limits: Mapping[Source, int], weights: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit to the other sources."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(limits, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            limits[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_quota_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, Counter]:
    """Return the number of words each source draws from each pattern in a min-cost max-flow solution.

    Words flow from a pattern to any of its sources, up to the source's quota. The per-word cost increases with
    the pattern's usage, so repetition is spread as evenly as the overlaps allow. Only edges into patterns have
    a cost, so successive shortest paths are found by increasing the capacity of those edges step by step.
    """
    network = _FlowNetwork(quotas)
    flow = Counter()
    for step in range(1, max_passes * COST_STEPS_PER_PASS + 1):
        for pattern, size in pattern_sizes.items():
            capacity = size * step // COST_STEPS_PER_PASS
            while flow[pattern] < capacity and (
                pushed := network.augment(pattern, capacity - flow[pattern])
            ):
                flow[pattern] += pushed
    return {source: +allocation for source, allocation in network.drawn.items()}


class _FlowNetwork:
    """Flow network that tracks the current flow and residual capacities."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = dict(quotas)
        self.drawn = {source: Counter() for source in quotas}
        self._saturated: set[Source] = set()

    def augment(self, pattern: Pattern, max_words: int) -> int:
        """Push up to ``max_words`` from ``pattern`` along one augmenting path and return the amount pushed."""
        # BFS predecessors: visited source -> (pattern that would supply it, source that the flow is diverted from).
        predecessors = {
            source: (pattern, source)
            for source in pattern
            if source not in self._saturated
        }
        queue = deque(predecessors)
        while queue:
            source = queue.popleft()
            if self.unmet[source]:
                return self._send(predecessors, source, max_words)
            for supplier in +self.drawn[source]:
                unvisited = [
                    other
                    for other in supplier
                    if other not in predecessors and other not in self._saturated
                ]
                predecessors |= dict.fromkeys(unvisited, (supplier, source))
                queue.extend(unvisited)
        self._saturated.update(predecessors)
        return 0

    def _send(
        self,
        predecessors: Mapping[Source, tuple[Pattern, Source]],
        path_end: Source,
        amount: int,
    ) -> int:
        transfers, source = [], path_end
        while predecessors[source][1] != source:
            transfers.append((source, *predecessors[source]))
            source = predecessors[source][1]
        amount = min(
            amount,
            self.unmet[path_end],
            *(
                self.drawn[from_source][supplier]
                for _, supplier, from_source in transfers
            ),
        )
        self.drawn[source][predecessors[source][0]] += amount
        for to_source, supplier, from_source in transfers:
            self.drawn[to_source][supplier] += amount
            self.drawn[from_source][supplier] -= amount
        self.unmet[path_end] -= amount
        return amount
