"""Anomaly detection for valid trips with an inconsistent distance, duration and fare.

The data quality checks test each value separately, with the same limits for every route. This model
learns expected values by route and time, and computes three z-scores (the `*_surprise` columns):
distance, duration given distance, and fare given both. A detour with a proportionally higher
duration and fare has one large z-score rather than three, while a long trip with a low fare stands
out.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from curbtime.models.effects import EffectsModel, Term
from curbtime.schemas import ROUTE_KEYS
from curbtime.storage.folders import Folder

# asinh behaves like a logarithm for large values but is also defined for zero and negative fares.
_MEASURES = {
    "distance": "ln(double(trip_distance_mi) + 0.1D)",
    "duration": "ln(duration_min)",
    "fare": "asinh(fare_amount)",
}
_TERMS = (
    Term(("weekend", "hour"), 20),
    Term(("origin",), 5),
    Term(("destination",), 5),
    Term(("origin", "destination"), 1),
)

_OUTPUT_COLUMNS = (
    "source_file",
    "pickup_ts",
    *ROUTE_KEYS,
    "trip_distance_mi",
    "duration_min",
    "fare_amount",
)

# Added to each variance to avoid division by zero when a measure is constant.
_VARIANCE_FLOOR = 1e-4

# The norm of three independent standard normal z-scores exceeds this once in 65,000 trips.
ANOMALY_THRESHOLD = 5.0


def _compute_residuals(model: EffectsModel, trips: DataFrame) -> DataFrame:
    """Add a residual column named after each measure. A missing fare gives a null residual."""
    residuals = (f"{expr} - {name} AS {name}" for name, expr in _MEASURES.items())
    return model.predict(trips).selectExpr(*trips.columns, *residuals)


@dataclass(frozen=True)
class AnomalyModel:
    """An expected-value model and a triangular matrix that whitens its residuals into z-scores."""

    expected: EffectsModel
    whitening: list[list[float]]

    @classmethod
    def fit(cls, trips: DataFrame) -> AnomalyModel:
        expected = EffectsModel.fit(trips, _MEASURES, _TERMS)
        pairs = product(_MEASURES, repeat=2)
        moment_exprs = (f"coalesce(sum({x} * {y}) / count(*), 0)" for x, y in pairs)
        moments = (
            _compute_residuals(expected, trips).selectExpr(*moment_exprs).collect()[0]
        )
        identity = np.eye(len(_MEASURES))
        covariance = (
            np.reshape(list(moments), identity.shape) + _VARIANCE_FLOOR * identity
        )
        return cls(expected, np.linalg.inv(np.linalg.cholesky(covariance)).tolist())

    def score(
        self, trips: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Return each trip's signed z-scores, their norm, the top contributor and anomaly flag."""
        z_scores = {
            f"{name}_surprise": " + ".join(
                f"{weight!r}D * {measure}"
                for weight, measure in zip(weights[: i + 1], _MEASURES)
            )
            for i, (name, weights) in enumerate(zip(_MEASURES, self.whitening))
        }
        sum_of_squares = " + ".join(
            f"coalesce({name} * {name}, 0)" for name in z_scores
        )
        max_abs_z_score = f"greatest({', '.join(f'abs({name})' for name in z_scores)})"
        when_clauses = " ".join(
            f"WHEN abs({name}_surprise) THEN '{name}'" for name in _MEASURES
        )
        return (
            _compute_residuals(self.expected, trips.select(*_OUTPUT_COLUMNS))
            .selectExpr(
                *_OUTPUT_COLUMNS,
                *(f"{expr} AS {name}" for name, expr in z_scores.items()),
            )
            .selectExpr(
                "*",
                f"sqrt({sum_of_squares}) AS anomaly_score",
                f"CASE {max_abs_z_score} {when_clauses} END AS main_cause",
            )
            .selectExpr("*", f"anomaly_score > {threshold}D AS is_anomalous")
        )

    def save(self, path: str) -> None:
        self.expected.save(path)
        spark = self.expected.effects[0].sparkSession
        Folder(spark, path).add_text("whitening.json", json.dumps(self.whitening))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        whitening = json.loads(Folder(spark, path).read_text("whitening.json"))
        return cls(EffectsModel.load(spark, path), whitening)
