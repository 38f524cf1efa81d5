"""An additive effects model: each prediction is a global mean plus one effect per term.

A term is a combination of features, such as the route or the weekend flag and hour. Fitting scans
the trips once, aggregating counts and sums per combination of all features. Each term is then
fitted to the mean residual of the preceding terms, shrunk towards zero for small samples. Unseen
levels have zero effect, so every trip gets a prediction.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtime.storage.folders import Folder, literal_path
from curbtime.storage.scratch import checkpoint_reliably

# Features are integers below this value. A term has at most two, which bounds its cardinality.
_FEATURE_RANGE = 512

FEATURES = {
    "origin": "pu_location_id",
    "destination": "do_location_id",
    "hour": "hour(pickup_ts)",
    "day_part": "hour(pickup_ts) DIV 4",
    "weekday": "weekday(date(pickup_ts))",
    "weekend": "weekday(date(pickup_ts)) DIV 5",
    "month_of_year": "month(date(pickup_ts))",
    "distance_band": "floor(8 * ln(1 + 4 * double(trip_distance_mi)))",
}


class Term(NamedTuple):
    """One or two features, and the trip count at which a level's effect is shrunk by half."""

    features: tuple[str] | tuple[str, str]
    prior_trips: float

    @property
    def level(self) -> str:
        first, *rest = (FEATURES[feature] for feature in self.features)
        (second,) = rest or ["0"]
        return f"int({first}) * {_FEATURE_RANGE} + int({second})"


def _aggregate_by_levels(
    trips: DataFrame, targets: Mapping[str, str], terms: Sequence[Term]
) -> DataFrame:
    """Compute each target's count and initial residual sum per combination of levels."""
    levels = (F.expr(f"{term.level} AS level_{i}") for i, term in enumerate(terms))
    counts = (f"count({expr}) AS {name}_count" for name, expr in targets.items())
    sums = (
        f"sum(double({expr})) AS {name}_unexplained" for name, expr in targets.items()
    )
    return trips.groupBy(*levels).agg(*map(F.expr, [*counts, *sums]))


def _mean_residuals(targets: Iterable[str], prior_trips: float) -> Iterator[Column]:
    """Yield each target's mean residual, shrunk towards zero by a pseudocount of `prior_trips`."""
    for name in targets:
        mean_expr = f"sum({name}_unexplained) / (sum({name}_count) + {prior_trips}D)"
        yield F.expr(f"coalesce({mean_expr}, 0) AS {name}")


def _subtract_effects(agg_df: DataFrame, targets: Collection[str]) -> DataFrame:
    """Subtract the effect columns, named after the targets, from the residual sums."""
    residuals = {
        f"{name}_unexplained": F.expr(f"{name}_unexplained - {name}_count * {name}")
        for name in targets
    }
    return agg_df.withColumns(residuals).drop(*targets)


@dataclass(frozen=True)
class EffectsModel:
    """A global mean per target and a lookup table per term (`level`, one effect per target)."""

    means: Mapping[str, float]
    terms: Sequence[Term]
    effects: Sequence[DataFrame]

    @classmethod
    def fit(
        cls, trips: DataFrame, targets: Mapping[str, str], terms: Sequence[Term]
    ) -> Self:
        """Fit `targets`, a mapping of names to SQL expressions. Nulls are ignored per target."""
        agg_df = checkpoint_reliably(_aggregate_by_levels(trips, targets, terms))
        means = (
            agg_df.agg(*_mean_residuals(targets, prior_trips=0)).collect()[0].asDict()
        )
        agg_df = _subtract_effects(
            agg_df.withColumns({name: F.lit(means[name]) for name in means}), targets
        )
        effects = []
        for i, term in enumerate(terms):
            level_col = f"level_{i}"
            effects_df = agg_df.groupBy(level_col).agg(
                *_mean_residuals(targets, term.prior_trips)
            )
            effects_df = checkpoint_reliably(effects_df)
            agg_df = _subtract_effects(
                agg_df.join(F.broadcast(effects_df), level_col), targets
            )
            effects.append(effects_df.withColumnRenamed(level_col, "level"))
        return cls(means, terms, effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a prediction column per target, using broadcast joins to avoid shuffling `df`."""
        summands = {name: [f"{mean!r}D"] for name, mean in self.means.items()}
        joined = df
        for i, (term, effects) in enumerate(zip(self.terms, self.effects)):
            lookup = effects.selectExpr(
                *(f"{name} AS {name}_{i}" for name in ("level", *summands))
            )
            joined = joined.join(
                F.broadcast(lookup), F.expr(f"{term.level} = level_{i}"), "left"
            )
            for name, exprs in summands.items():
                exprs.append(f"coalesce({name}_{i}, 0)")
        predictions = (
            f"{' + '.join(exprs)} AS {name}" for name, exprs in summands.items()
        )
        return joined.selectExpr(*df.columns, *predictions)

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already contain a model."""
        term_dfs = (
            table.selectExpr(f"{i} AS term", "*")
            for i, table in enumerate(self.effects)
        )
        effects = reduce(DataFrame.union, term_dfs)
        effects.write.mode("errorifexists").parquet(f"{path}/effects")
        metadata = {"means": self.means, "terms": self.terms}
        Folder(effects.sparkSession, path).add_text("model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = json.loads(Folder(spark, path).read_text("model.json"))
        means = metadata["means"]
        terms = [Term(tuple(features), prior) for features, prior in metadata["terms"]]
        schema = ", ".join(
            ["term int", "level int", *(f"{name} double" for name in means)]
        )
        effects = spark.read.schema(schema).parquet(literal_path(f"{path}/effects"))
        term_dfs = [
            effects.filter(f"term = {i}").drop("term") for i in range(len(terms))
        ]
        return cls(means, terms, term_dfs)
