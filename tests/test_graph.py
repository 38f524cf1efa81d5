"""Test graph operators against standard reference algorithms."""

from __future__ import annotations

from decimal import Decimal
from itertools import pairwise, product

import numpy as np
import pytest

from curbtime.operators import graph
from curbtime.session import create_local_df
from tests.builders import make_trip, make_trips_df, values

ROUTE_DDL = "pu_location_id smallint, do_location_id smallint"


def floyd_warshall(costs):
    shortest = {edge: (cost, 1) for edge, cost in costs.items()}
    nodes = sorted({node for edge in costs for node in edge})
    for via, src, dst in product(nodes, repeat=3):
        if (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(map(sum, zip(shortest[src, via], shortest[via, dst])))
            shortest[src, dst] = min(shortest.get((src, dst), candidate), candidate)
    return {
        pair: (*path, costs.get(pair))
        for pair, path in shortest.items()
        if pair[0] != pair[1]
    }


def test_fastest_paths_match_floyd_warshall(spark):
    rng = np.random.default_rng(3)
    edges = rng.integers(1, 16, (50, 2)).tolist()
    costs = {
        tuple(edge): Decimal(int(rng.integers(1, 5))) * Decimal("1.005")
        for edge in edges
    }
    costs |= dict.fromkeys(pairwise(range(15, 40)), Decimal(240))
    costs |= {(100, 100): Decimal(3), (200, 265): Decimal(7)}
    rows = [(*edge, cost) for edge, cost in costs.items()]
    medians_df = create_local_df(spark, rows, f"{ROUTE_DDL}, median_min decimal(9,3)")
    paths_df = graph.fastest_zone_paths(medians_df)
    assert {row[:2]: row[2:] for row in paths_df.collect()} == floyd_warshall(costs)


def test_flow_scores_match_stationary_distribution(spark):
    # Location 4 is a dangling node, 5 has only a self-loop, and 6 and 7 form a cycle with no exit.
    flows = {
        (1, 2): 5,
        (1, 3): 1,
        (2, 1): 2,
        (2, 2): 3,
        (3, 4): 1,
        (5, 5): 2,
        (6, 7): 1,
        (7, 6): 1,
    }
    flows[3, 6] = 1
    counts = np.zeros((7, 7))
    for (src, dst), count in flows.items():
        counts[src - 1, dst - 1] = count
    pickups = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        pickups > 0, 0.85 * counts / np.maximum(pickups, 1) + 0.15 / 7, 1 / 7
    )

    rows = [
        make_trip(route=edge) for edge, count in flows.items() for _ in range(count)
    ]
    ranks = graph.zone_flow_rank(
        make_trips_df(spark, [*rows, make_trip(0, route=(9, 9))])
    )
    ranks = np.array(ranks.orderBy("location_id").collect())
    assert ranks[:, 1].tolist() == counts.sum(axis=1).tolist()
    assert ranks[:, 2].tolist() == counts.sum(axis=0).tolist()
    assert ranks[:, 3] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 1000)[0], abs=1e-10
    )


def test_corridors_are_weakly_connected_components_of_unreliable_routes(spark):
    chain = [30, 12, 27, 15, 24, 18, 21, 11, 29, 10]
    edges = [edge[:: 1 if i % 2 else -1] for i, edge in enumerate(pairwise(chain))]
    rows = [(*edge, 200, 60) for edge in edges]
    rows += [(10, 1, 200, 59), (2, 2, 200, 100), (3, 4, 200, 70), (4, 3, 200, 70)]
    reliability_df = create_local_df(
        spark, rows, f"{ROUTE_DDL}, trips bigint, late_trips bigint"
    )
    corridors_df = graph.unreliable_corridors(reliability_df)
    assert sorted(values(corridors_df, *corridors_df.columns)) == [
        (1, 1, 1, 0),
        (2, 2, 1, 1),
        (3, 3, 2, 2),
        (4, 3, 2, 2),
        *((location, 10, 10, 9) for location in sorted(chain)),
    ]


def test_random_path_through_all_locations_forms_single_corridor(spark):
    chain = np.random.default_rng(1).permutation(range(1, 266)).tolist()
    rows = [(*edge, 200, 70) for edge in pairwise(chain)]
    reliability_df = create_local_df(
        spark, rows, f"{ROUTE_DDL}, trips bigint, late_trips bigint"
    )
    assert {
        row[1:] for row in graph.unreliable_corridors(reliability_df).collect()
    } == {(1, 265, 264)}
