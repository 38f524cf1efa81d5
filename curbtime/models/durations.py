"""Trip duration models: distance-based predictions, time budgets and sparse-route estimates.

All three are fitted on a log scale, so effects are multiplicative and predictions are positive.
Converting back to minutes gives a typical duration rather than a mean skewed by long delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.models.effects import EffectsModel, Term
from curbtime.models.evaluation import (
    Evaluation,
    TrainTestSplit,
    duration_quantile,
    record_metrics,
    save_and_reload,
)
from curbtime.operators.gates import MAX_MINUTES, MIN_MINUTES
from curbtime.operators.lateness import MIN_ROUTE_TRIPS
from curbtime.schemas import ROUTE_KEYS
from curbtime.storage.scratch import checkpoint_reliably

_TIME_OF_WEEK_TERM = Term(("weekend", "hour"), 20)
_ORIGIN_DAY_PART_TERM = Term(("origin", "day_part"), 50)
_ROUTE_MARGIN_TERM = Term(("origin", "destination"), 50)

# Without distance, the route is the strongest predictor, so even a single trip carries weight.
_LOCATION_TERMS = (
    Term(("origin",), 5),
    Term(("destination",), 5),
    Term(("origin", "destination"), 1),
)

# Pickup and drop-off overhead is roughly equivalent to driving an extra half mile.
_ADJUSTED_MILES = "(double(trip_distance_mi) + 0.5D)"


def _clamp_duration(minutes_expr: str) -> str:
    return f"least(greatest({minutes_expr}, {MIN_MINUTES}D), {MAX_MINUTES}D)"


def _mae_aggregates(prediction_col: str, training: DataFrame) -> dict[str, str]:
    return {
        "test_trips": "count(*)",
        "mean_absolute_error": f"avg(abs(duration_min - {prediction_col}))",
        "baseline_error": f"avg(abs(duration_min - {duration_quantile(training, 0.5)}D))",
    }


def fit_duration(training: DataFrame) -> EffectsModel:
    """Fit a model of log pace (minutes per mile) on distance, time of week and locations."""
    terms = [
        Term(("distance_band",), 5),
        _TIME_OF_WEEK_TERM,
        _ORIGIN_DAY_PART_TERM,
        Term(("destination",), 20),
    ]
    return EffectsModel.fit(
        training, {"log_pace": f"ln(duration_min / {_ADJUSTED_MILES})"}, terms
    )


def predict_duration(model: EffectsModel, trips: DataFrame) -> DataFrame:
    """Add `predicted_min` based on each trip's locations, pickup time and distance."""
    minutes_expr = _clamp_duration(f"exp(log_pace) * {_ADJUSTED_MILES}")
    return model.predict(trips).selectExpr(
        *trips.columns, f"{minutes_expr} AS predicted_min"
    )


def evaluate_duration(split: TrainTestSplit, path: str) -> Evaluation:
    """Fit the duration model, save it to `path` and evaluate it against a median baseline."""
    model = save_and_reload(fit_duration(split.training), path)
    test_df = split.test.select(
        "pickup_ts", *ROUTE_KEYS, "trip_distance_mi", "duration_min"
    )
    scored = predict_duration(model, test_df)
    metric_exprs = _mae_aggregates("predicted_min", split.training)
    return Evaluation(scored, record_metrics(scored, path, **metric_exprs))


def _compute_route_margins(
    base_model: EffectsModel, training: DataFrame, coverage: float
) -> DataFrame:
    """Return each route's trip count and the `coverage` quantile of its log-duration residuals."""
    residual_expr = "rint((ln(duration_min) - log_minutes) * 100) / 100"
    return (
        base_model.predict(training)
        .groupBy(
            F.expr(f"{_ROUTE_MARGIN_TERM.level} AS level"),
            F.expr(f"{residual_expr} AS excess"),
        )
        .count()
        .groupBy("level")
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr(f"percentile(excess, {coverage}D, count) AS margin"),
        )
    )


def fit_time_budget(training: DataFrame, coverage: float = 0.9) -> EffectsModel:
    """Fit typical durations without distance, plus margins targeting the `coverage` quantile.

    Unreliable routes need wider margins, so each route has its own, shrunk towards the mean across
    routes. Weights in that mean are bounded so that high-volume routes do not dominate it.
    """
    terms = [_TIME_OF_WEEK_TERM, *_LOCATION_TERMS, _ORIGIN_DAY_PART_TERM]
    base_model = EffectsModel.fit(training, {"log_minutes": "ln(duration_min)"}, terms)
    weight_expr = f"(trips - 1) / (trips + {_ROUTE_MARGIN_TERM.prior_trips}D)"
    margins = checkpoint_reliably(
        _compute_route_margins(base_model, training, coverage).withColumn(
            "trust", F.expr(weight_expr)
        )
    )
    mean_margin_expr = (
        "coalesce(try_divide(sum(trust * trust * margin), sum(trust * trust)), 0)"
    )
    ((global_margin,),) = margins.selectExpr(mean_margin_expr).collect()
    route_effects = margins.selectExpr(
        "level", f"trust * (margin - {global_margin}D) AS log_minutes"
    )
    means = {"log_minutes": base_model.means["log_minutes"] + global_margin}
    return EffectsModel(
        means, [*terms, _ROUTE_MARGIN_TERM], [*base_model.effects, route_effects]
    )


def predict_time_budget(model: EffectsModel, trips: DataFrame) -> DataFrame:
    """Add `budget_min` based on each trip's locations and pickup time."""
    minutes_expr = _clamp_duration("exp(log_minutes)")
    return model.predict(trips).selectExpr(
        *trips.columns, f"{minutes_expr} AS budget_min"
    )


def evaluate_time_budget(
    split: TrainTestSplit, path: str, coverage: float = 0.9
) -> Evaluation:
    """Fit the budget model, save it to `path` and evaluate it against a citywide baseline."""

    def pinball_loss(budget_expr: str) -> str:
        residual_expr = f"(duration_min - {budget_expr})"
        return f"avg(greatest({coverage}D * {residual_expr}, {coverage - 1}D * {residual_expr}))"

    model = save_and_reload(fit_time_budget(split.training, coverage), path)
    scored = predict_time_budget(
        model, split.test.select("pickup_ts", *ROUTE_KEYS, "duration_min")
    )
    metrics = record_metrics(
        scored,
        path,
        test_trips="count(*)",
        coverage="avg(int(duration_min <= budget_min))",
        mean_loss=pinball_loss("budget_min"),
        baseline_loss=pinball_loss(f"{duration_quantile(split.training, coverage)}D"),
    )
    return Evaluation(scored, metrics)


def _find_sparse_routes(training: DataFrame, min_trips: int) -> DataFrame:
    """Return pairs of known locations (at most 70,225) with under `min_trips` training trips."""
    counts = checkpoint_reliably(
        training.groupBy(*ROUTE_KEYS).agg(F.expr("count(*) AS training_trips"))
    )
    location_ids_expr = (
        "array_union(collect_set(pu_location_id), collect_set(do_location_id))"
    )
    return (
        counts.selectExpr(f"{location_ids_expr} AS ids")
        .selectExpr("explode(ids) AS pu_location_id", "ids")
        .selectExpr("pu_location_id", "explode(ids) AS do_location_id")
        .join(F.broadcast(counts), ROUTE_KEYS, "left")
        .fillna(0, ["training_trips"])
        .filter(f"training_trips < {min_trips}")
    )


def evaluate_sparse_routes(
    split: TrainTestSplit, path: str, min_trips: int = MIN_ROUTE_TRIPS
) -> Evaluation:
    """Estimate and evaluate durations for routes with too few trips, or none, for a median.

    Each estimate pools all trips that share the route's origin or destination, and gives more
    weight to the route's own trips as their count grows.
    """
    model = save_and_reload(
        EffectsModel.fit(
            split.training, {"log_minutes": "ln(duration_min)"}, _LOCATION_TERMS
        ),
        path,
    )
    estimates = checkpoint_reliably(
        model.predict(_find_sparse_routes(split.training, min_trips)).selectExpr(
            *ROUTE_KEYS,
            "training_trips",
            f"{_clamp_duration('exp(log_minutes)')} AS estimated_min",
        )
    )
    scored = split.test.join(F.broadcast(estimates), ROUTE_KEYS)
    metric_exprs = _mae_aggregates("estimated_min", split.training)
    return Evaluation(estimates, record_metrics(scored, path, **metric_exprs))
