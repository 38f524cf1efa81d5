"""Predict at pickup time the probability that a trip will be late for its route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.models.effects import EffectsModel, Term
from curbtime.models.evaluation import (
    Evaluation,
    TrainTestSplit,
    record_metrics,
    save_and_reload,
)
from curbtime.operators.lateness import flag_late_trips, route_medians
from curbtime.schemas import ROUTE_KEYS
from curbtime.storage.tables import write_new_table

_TERMS = (
    Term(("weekend", "hour"), 20),
    Term(("month_of_year",), 100),
    Term(("origin", "destination"), 50),
    Term(("origin", "day_part"), 100),
)


def fit_late_risk(flagged_trips: DataFrame) -> EffectsModel:
    """Fit a late-rate model on time of week, season, route and per-zone time of day."""
    return EffectsModel.fit(flagged_trips, {"risk": "int(is_late)"}, _TERMS)


def predict_late_risk(model: EffectsModel, trips: DataFrame) -> DataFrame:
    """Add `late_probability`, predicted from route and pickup time and rounded to four decimals."""
    probability = "rint(least(greatest(risk, 0.001D), 0.999D) * 10000) / 10000"
    return model.predict(trips).selectExpr(
        *trips.columns, f"{probability} AS late_probability"
    )


def evaluate_late_risk(split: TrainTestSplit, path: str) -> Evaluation:
    """Fit the model and evaluate it on test trips whose routes have enough training data.

    The model and training medians are saved to `path`. `area_under_curve` is the ROC AUC, with ties
    counted as half. It is computed exactly from the counts at each of the 10,000 possible scores.
    """
    medians = write_new_table(route_medians(split.training), f"{path}/medians")
    model = save_and_reload(
        fit_late_risk(flag_late_trips(split.training, medians)), path
    )
    test_trips = flag_late_trips(split.test, medians).select(
        "pickup_ts", *ROUTE_KEYS, "is_late"
    )
    predictions = predict_late_risk(model, test_trips)
    counts_by_score = (
        predictions.groupBy("late_probability")
        .agg(
            F.expr("double(count_if(is_late)) AS late"),
            F.expr("count_if(NOT is_late) AS others"),
        )
        .selectExpr(
            "*",
            "sum(others) OVER (ORDER BY late_probability) - others / 2 AS outscored",
        )
    )
    metrics = record_metrics(
        counts_by_score,
        path,
        test_trips="coalesce(sum(late + others), 0)",
        area_under_curve="try_divide(sum(late * outscored), sum(late) * sum(others))",
        late_share="sum(late) / sum(late + others)",
        mean_probability="sum(late_probability * (late + others)) / sum(late + others)",
    )
    return Evaluation(predictions, metrics)
