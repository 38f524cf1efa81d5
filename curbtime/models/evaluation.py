"""Time-based train/test splits and model evaluation metrics."""

from __future__ import annotations

import json
import logging
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.models.effects import EffectsModel
from curbtime.operators.histograms import percentile
from curbtime.operators.lateness import duration_histograms
from curbtime.storage.folders import Folder

log = logging.getLogger(__name__)


class TrainTestSplit(NamedTuple):
    training: DataFrame
    test: DataFrame


class Evaluation(NamedTuple):
    """A saved model's predictions and test metrics (averages are None for an empty test set)."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def hold_out_latest_files(
    trips: DataFrame, files: DataFrame, num_files: int = 3
) -> TrainTestSplit:
    """Split `trips`, holding out the last `num_files` `source_file` names in `files` for testing.

    File names sort by month, so this measures performance on future data. If the training set is
    empty there is nothing to evaluate, and the test set is empty too.
    """
    latest = (
        files.select("source_file")
        .distinct()
        .orderBy(F.desc("source_file"))
        .limit(num_files)
    )
    is_held_out = F.col("source_file").isin(
        [row.source_file for row in latest.collect()]
    )
    train_df = trips.filter(~is_held_out)
    test_df = trips.filter(is_held_out)
    return TrainTestSplit(train_df, test_df.limit(0) if train_df.isEmpty() else test_df)


def save_and_reload(model: EffectsModel, path: str) -> EffectsModel:
    """Save and reload a model so that evaluation uses the same artifact that consumers load."""
    model.save(path)
    return EffectsModel.load(model.effects[0].sparkSession, path)


def duration_quantile(trips: DataFrame, quantile: float) -> float:
    """Return an exact quantile of all durations as a baseline, or 0 if there are no trips."""
    histogram = duration_histograms(trips, keys=[], min_trips=1)
    rows = histogram.selectExpr(percentile(Decimal(str(quantile)))).collect()
    return rows[0][0] if rows else 0.0


def record_metrics(
    scored: DataFrame, path: str, **aggregates: str
) -> dict[str, float | None]:
    """Compute named aggregates in one pass, log them and save them with the model at `path`."""
    metric_exprs = (
        f"double({aggregate}) AS {name}" for name, aggregate in aggregates.items()
    )
    metrics = scored.selectExpr(*metric_exprs).collect()[0].asDict()
    Folder(scored.sparkSession, path).add_text("metrics.json", json.dumps(metrics))
    log.info("Test metrics of %s: %s", path, metrics)
    return metrics
