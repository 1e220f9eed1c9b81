"""Allocate words from document groups to source quotas using min-cost max-flow."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction
from math import ceil

Source = Hashable
Pattern = tuple[Source, ...]


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: float
) -> dict[Pattern, dict[Source, int]]:
    """Compute the min-cost max-flow of words from membership patterns to source quotas.

    A pattern can supply any of its sources. It has one arc per pass over its documents, and a word
    costs ``2k - 1`` in pass ``k``, so the cost of repetition grows quadratically. Only those arcs
    have a cost. A shortest augmenting path is therefore any path from the cheapest pass that has
    one, and successive shortest paths exhaust the passes in order.
    """
    flows: dict[Source, dict[Pattern, int]] = defaultdict(lambda: defaultdict(int))
    demand = dict(quotas)
    for pass_index in range(ceil(max_passes)):
        for pattern, size in sizes.items():
            supply = min(size, int(size * Fraction(max_passes)) - size * pass_index)
            while supply and (path := _find_augmenting_path(pattern, flows, demand)):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                target = path[-1][1]
                bottleneck = min(
                    supply,
                    demand[target],
                    *(flows[dest][supplier] for supplier, dest in reverse_arcs),
                )
                for supplier, source in path:
                    flows[source][supplier] += bottleneck
                for supplier, source in reverse_arcs:
                    flows[source][supplier] -= bottleneck
                supply -= bottleneck
                demand[target] -= bottleneck
    return {
        pattern: {source: flows[source][pattern] for source in pattern}
        for pattern in sizes
    }


def _find_augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Mapping[Pattern, int]],
    demand: Mapping[Source, int],
) -> list[tuple[Pattern, Source]]:
    """Find the forward arcs of a path from ``start`` to an unfilled quota by breadth-first search.

    Each pattern on the path reroutes its flow to free capacity for the previous one.
    """
    source_parents: dict[Source, Pattern] = {}
    pattern_parents: dict[Pattern, Source] = {}
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if source in source_parents:
                continue
            source_parents[source] = pattern
            if demand[source]:
                path = [(pattern, source)]
                while path[-1][0] != start:
                    source = pattern_parents[path[-1][0]]
                    path.append((source_parents[source], source))
                return path[::-1]
            for supplier, flow in flows[source].items():
                if flow and supplier != start and supplier not in pattern_parents:
                    pattern_parents[supplier] = source
                    queue.append(supplier)
    return []
