"""Graph algorithms on the route network, with locations as nodes and routes as edges.

A single aggregation reduces any number of trips to at most 70,225 edges. Each iteration joins on
that edge list. Intermediate results are written to shared storage to keep query plans short and
to avoid rescanning the trips after an executor failure.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.schemas import LAST_LOCATION_ID, ROUTE_KEYS
from curbtime.storage.scratch import checkpoint_reliably, new_workspace
from curbtime.storage.tables import write_new_table

# Path cost (`price`) is encoded as thousandths of a minute times this radix, plus the leg count.
# Costs are additive, and the minimum selects the fastest path, with ties broken by fewest legs.
_LEG_RADIX = 1024

# Virtual node that redistributes the score of dangling nodes uniformly. No trip uses this ID.
_TELEPORT_NODE_ID = 0

_STEPS_PER_CHECKPOINT = 5


def _collect_scalar(df: DataFrame, agg_expr: str) -> float:
    return df.selectExpr(f"coalesce({agg_expr}, 0)").collect()[0][0]


def _extend_shortest_paths(paths: DataFrame) -> DataFrame:
    """Self-join paths, partitioned by origin, and keep the minimum cost per pair of endpoints."""
    first_segments = paths.selectExpr(
        "pu_location_id", "do_location_id AS via", "price AS first"
    )
    second_segments = paths.selectExpr(
        "pu_location_id AS via", "do_location_id", "price AS second"
    )
    num_partitions = min(
        paths.sparkSession.sparkContext.defaultParallelism, LAST_LOCATION_ID
    )
    return (
        first_segments.repartition(num_partitions, "pu_location_id")
        .join(F.broadcast(second_segments), "via")
        .groupBy(*ROUTE_KEYS)
        .agg(F.expr("min(first + second) AS price"))
    )


def fastest_zone_paths(medians: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths, using each route's median duration as its edge weight.

    Each iteration doubles the maximum number of legs, so 265 locations need at most nine.
    """
    routes = checkpoint_reliably(
        medians.selectExpr(*ROUTE_KEYS, "median_min AS direct_min")
    )
    # Zero-cost self-loops preserve the paths that an iteration does not improve.
    paths = routes.selectExpr(
        f"""stack(3, pu_location_id, do_location_id, bigint(direct_min * 1000) * {_LEG_RADIX} + 1,
                     pu_location_id, pu_location_id, 0L,
                     do_location_id, do_location_id, 0L)
            AS (pu_location_id, do_location_id, price)"""
    ).distinct()
    leg_limit = longest_path_legs = 1
    while longest_path_legs == leg_limit:
        paths = checkpoint_reliably(_extend_shortest_paths(paths))
        leg_limit = 2 * leg_limit
        longest_path_legs = _collect_scalar(paths, f"max(price % {_LEG_RADIX})")
    return (
        paths.filter("pu_location_id != do_location_id")
        .join(F.broadcast(routes), ROUTE_KEYS, "left")
        .selectExpr(
            *ROUTE_KEYS,
            f"CAST((price DIV {_LEG_RADIX}) * 0.001 AS decimal(12,3)) AS best_min",
            f"int(price % {_LEG_RADIX}) AS legs",
            "direct_min",
        )
    )


def _count_trips_by_location(route_counts: DataFrame) -> DataFrame:
    endpoints = "stack(2, pu_location_id, true, do_location_id, false) AS (location_id, is_pickup)"
    return (
        route_counts.selectExpr(endpoints, "count")
        .groupBy("location_id")
        .agg(
            F.expr("sum(IF(is_pickup, count, 0)) AS pickups"),
            F.expr("sum(IF(is_pickup, 0, count)) AS dropoffs"),
        )
    )


def _compute_transition_probabilities(
    route_counts: DataFrame, locations: DataFrame, num_locations: int
) -> DataFrame:
    """Return the undamped transition probability (`chance`) from `location_id` to `target`."""
    trip_edges = route_counts.join(
        F.broadcast(locations), F.expr("pu_location_id = location_id")
    ).selectExpr("location_id", "do_location_id AS target", "count / pickups AS chance")
    teleport_edges = locations.selectExpr(
        f"""stack(2, location_id, {_TELEPORT_NODE_ID}S, double(pickups = 0),
                     {_TELEPORT_NODE_ID}S, location_id, 1 / {num_locations}) AS (location_id, target, chance)"""
    )
    return trip_edges.union(teleport_edges)


def zone_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank of each location, with edges weighted by trip count.

    With probability `damping`, the random walk follows a trip from its current location.
    Otherwise, or if there are no outgoing trips, it teleports to a random location. Iteration
    stops once the total absolute score change between checkpoints is within `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    route_counts = checkpoint_reliably(trips.groupBy(*ROUTE_KEYS).count())
    locations = checkpoint_reliably(_count_trips_by_location(route_counts))
    num_locations = max(locations.count(), 1)
    # Partition by target once to avoid further shuffles in the iterations between checkpoints.
    edges = checkpoint_reliably(
        _compute_transition_probabilities(route_counts, locations, num_locations)
    ).repartition("target")
    teleport_score = (
        f"IF(target = {_TELEPORT_NODE_ID}, 0, {(1 - damping) / num_locations}D)"
    )
    score_expr = F.expr(f"{damping}D * sum(score * chance) + {teleport_score} AS score")
    scores = edges.selectExpr(
        "location_id", f"1 / {num_locations + 1} AS score"
    ).distinct()
    score_delta = 1.0
    while score_delta > tolerance:
        previous_scores = scores.withColumnRenamed("score", "earlier")
        for _ in range(_STEPS_PER_CHECKPOINT):
            next_scores = (
                edges.join(F.broadcast(scores), "location_id")
                .groupBy("target")
                .agg(score_expr)
            )
            scores = next_scores.withColumnRenamed("target", "location_id")
        scores = checkpoint_reliably(scores)
        joined_scores = scores.join(F.broadcast(previous_scores), "location_id")
        score_delta = _collect_scalar(joined_scores, "sum(abs(score - earlier))")
    return locations.join(F.broadcast(scores), "location_id").selectExpr(
        *locations.columns, "score / sum(score) OVER () AS flow_score"
    )


def _propagate_labels(labels: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Relabel each group of locations sharing a label with the group's minimum candidate label.

    Candidates come from neighbours and from the location whose ID is the current label. The latter
    (pointer jumping) shortens label chains.
    """
    candidate_labels = labels.selectExpr(
        "location_id AS neighbour", "corridor_id AS offer"
    )
    return (
        labels.selectExpr(
            "location_id", "corridor_id AS neighbour", "corridor_id AS held"
        )
        .unionByName(neighbours, allowMissingColumns=True)
        .join(F.broadcast(candidate_labels), "neighbour")
        .groupBy("location_id")
        .agg(
            F.expr("min(offer) AS offer"),
            F.expr("min(held) AS held"),
            F.expr("count_if(counted) AS own_routes"),
        )
        .selectExpr("*", "min(offer) OVER (PARTITION BY held) AS corridor_id")
    )


def unreliable_corridors(
    reliability: DataFrame, min_share: Decimal = Decimal("0.30")
) -> DataFrame:
    """Find the connected components formed by routes with a late share of at least `min_share`.

    Returns one row per location in `reliability`. A corridor's ID is its smallest location ID.
    """
    routes = checkpoint_reliably(
        reliability.selectExpr(
            *ROUTE_KEYS, f"late_trips >= {min_share} * trips AS unreliable"
        )
    )
    # Reliable routes become self-loops, so their endpoints are included without being connected.
    neighbours = routes.selectExpr(
        """stack(2, pu_location_id, IF(unreliable, do_location_id, pu_location_id), unreliable,
                    do_location_id, IF(unreliable, pu_location_id, do_location_id), false)
           AS (location_id, neighbour, counted)"""
    )
    labels = neighbours.groupBy("location_id").agg(
        F.expr("least(location_id, min(neighbour)) AS corridor_id")
    )
    changed = True
    while changed:
        # Unlike a checkpoint, a table also resets the size estimate, which each self-join squares.
        path = new_workspace(routes.sparkSession, "corridor-labels")
        labels = write_new_table(_propagate_labels(labels, neighbours), path)
        changed = _collect_scalar(labels, "count_if(corridor_id < held)")
    return labels.selectExpr(
        "location_id",
        "corridor_id",
        "int(count(*) OVER (PARTITION BY corridor_id)) AS corridor_zones",
        "int(sum(own_routes) OVER (PARTITION BY corridor_id)) AS corridor_routes",
    )
