"""Quotas for simultaneous node moves between shards that respect shard capacity, computed from counts alone."""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple


class Route(NamedTuple):
    """A move of a node with ``weight`` rows from ``shard`` to ``target``."""

    shard: int
    target: int
    weight: int


def compute_move_quotas(
    demand: dict[Route, int], spare_capacity: list[int]
) -> dict[Route, int]:
    """Return the moves allowed per route, so that no shard's net inflow of rows exceeds its ``spare_capacity``.

    Cycles of equal-weight nodes need no spare capacity and are always allowed. Of the remaining moves, a shard that
    would overflow rejects those listed last in ``demand``, which may in turn overflow their source shards.
    """
    quotas = dict(demand)
    available = [max(n_rows, 0) for n_rows in spare_capacity]
    incoming = defaultdict(list)
    for route, n_nodes in _cancel_cycles(demand).items():
        available[route.shard] += n_nodes * route.weight
        available[route.target] -= n_nodes * route.weight
        incoming[route.target].append((route, n_nodes))
    pending_shards = list(incoming)
    while pending_shards:
        shard = pending_shards.pop()
        while available[shard] < 0:
            route, n_nodes = incoming[shard].pop()
            n_rejected = min(n_nodes, -(available[shard] // route.weight))
            if n_rejected < n_nodes:
                incoming[shard].append((route, n_nodes - n_rejected))
            quotas[route] -= n_rejected
            available[shard] += n_rejected * route.weight
            available[route.shard] -= n_rejected * route.weight
            pending_shards.append(route.shard)
    return {route: n_nodes for route, n_nodes in quotas.items() if n_nodes}


def _cancel_cycles(demand: dict[Route, int]) -> Counter[Route]:
    """Cancel every cycle of equal-weight routes using depth-first search, and return the residual demand."""
    residual = Counter(demand)
    outgoing = defaultdict(list)
    for route in reversed(demand):
        outgoing[route.shard, route.weight].append(route)
    for shard, weight in list(outgoing):
        path = {}
        while (next_routes := outgoing[shard, weight]) or path:
            if shard in path:
                cycle = [path.popitem()[1]]
                while cycle[-1].shard != shard:
                    cycle.append(path.popitem()[1])
                residual.subtract(
                    dict.fromkeys(cycle, min(residual[route] for route in cycle))
                )
            elif not next_routes:
                shard, _ = path.popitem()
                outgoing[shard, weight].pop()
            elif not residual[next_routes[-1]]:
                next_routes.pop()
            else:
                path[shard] = next_routes[-1]
                shard = next_routes[-1].target
    return +residual
