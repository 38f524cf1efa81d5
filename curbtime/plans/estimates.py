"""Sketching, sampling and resampling jobs. Results are approximate within stated bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import distributions, sampling, sketches
from curbtime.sources.history import open_history
from curbtime.storage.scratch import new_workspace
from curbtime.storage.tables import SlicedTable, infer_table_spec


def approx_route_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each route's median duration and late share from one small sketch per route."""
    return sketches.approx_route_reliability(open_history(spark, folder).trips())


def approx_zone_speed_summaries(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Write speed sketches per file, zone and hour, then estimate percentiles from them alone."""
    speed_sketches = sketches.build_speed_sketches(
        open_history(spark, folder).trips("source_file")
    )
    path = workspace or new_workspace(spark, "speed-summaries")
    sketch_table = SlicedTable(spark, path, infer_table_spec(speed_sketches))
    sketch_table.replace(speed_sketches.hint("rebalance", "source_file"))
    return sketches.speed_percentiles(sketch_table.read())


def approx_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct rows and location pairs, per file and overall."""
    return sketches.approx_distinct_trips(open_history(spark, folder).raw())


def route_trip_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample 50 random trips per route, so that high-volume routes do not dominate audits."""
    return sampling.route_trip_sample(
        open_history(spark, folder).trips("source_file"), seed=seed
    )


def route_rank_stability(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Estimate each route's probability of being in the 20 least reliable, given sampling noise."""
    return distributions.route_rank_stability(
        open_history(spark, folder).trips(), seed=seed
    )
