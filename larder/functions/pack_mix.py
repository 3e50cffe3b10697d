"""Find the cheapest combination of whole packs that covers a required quantity."""

import heapq
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MIX_TYPE = pa.struct(
    [("cost_cents", pa.int64()), ("bought", pa.int64()), ("mix", pa.string())]
)


def cheapest_mix(need: Column | str, packs: Column | str) -> Column:
    """Return the cheapest mix of (size, cents, product_id) packs as (cost_cents, bought, mix)."""
    return F.arrow_udf(_solve_batch, "cost_cents bigint, bought bigint, mix string")(
        need, packs
    )


def solve(need: int, packs: list[dict]) -> dict:
    """Return the cheapest mix totalling at least ``need``, breaking ties by smallest quantity.

    Runs Dijkstra's algorithm over cumulative quantities. It expands at most ``need`` states, and
    usually far fewer because common pack sizes produce few distinct totals.
    """
    best_by_quantity = {0: (0, None)}
    heap = [(0, 0)]
    while True:
        cost, quantity = heapq.heappop(heap)
        if quantity >= need:
            break
        if cost > best_by_quantity[quantity][0]:
            continue
        for pack in packs:
            next_quantity = quantity + pack["size"]
            next_cost = cost + pack["cents"]
            if (
                next_quantity not in best_by_quantity
                or next_cost < best_by_quantity[next_quantity][0]
            ):
                best_by_quantity[next_quantity] = (next_cost, pack)
                heapq.heappush(heap, (next_cost, next_quantity))

    pack_counts, remaining = Counter(), quantity
    while remaining:
        pack = best_by_quantity[remaining][1]
        pack_counts[pack["product_id"]] += 1
        remaining -= pack["size"]
    mix = ",".join(
        f"{product_id}:{count}" for product_id, count in sorted(pack_counts.items())
    )
    return {
        "cost_cents": cost if cost < 2**63 else None,
        "bought": quantity,
        "mix": mix,
    }


def _solve_batch(needs: pa.Array, packs: pa.Array) -> pa.Array:
    return pa.array(list(map(solve, needs.to_pylist(), packs.to_pylist())), _MIX_TYPE)
