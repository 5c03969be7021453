"""Predict the probability that a cell has uplinks from nearby probed cells."""

import logging
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from cellreach.functions import cells
from cellreach.operators.signals import with_signals
from cellreach.scratch import materialize

HOLDOUT_DIGIT = 3
# A cell's neighbourhoods are its ancestors at these resolutions, each with at most 2,401 cells. The coarsest comes
# first so that all windows share one shuffle.
_SURROUNDINGS = (4, 5, 6, 7)
_MAX_ITERATIONS = 100


def _build_features() -> list[Column]:
    """Build features from a cell's population and hotspot flag, and from aggregates over its neighbourhoods.

    The aggregates cover population, hotspots and training labels. The cell's own hotspot and label are excluded.
    """
    log_population = log1p(greatest("population", lit(0)))
    hotspot = col("explorer_coverage").cast("double")
    is_train = col("cell_set") == "train"
    positive = (is_train & col("label")).cast("double")
    negative = (is_train & ~col("label")).cast("double")
    features = [log_population, hotspot]
    for depth in range(len(_SURROUNDINGS)):
        window = Window.partitionBy(
            *(f"ancestor_{resolution}" for resolution in _SURROUNDINGS[: depth + 1])
        )
        other_positives, other_negatives, other_hotspots = (
            F.sum(indicator).over(window) - indicator
            for indicator in (positive, negative, hotspot)
        )
        features += [
            log((other_positives + 1) / (other_negatives + 1)),
            other_hotspots / count("*").over(window),
            avg(log_population).over(window),
        ]
    return features


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``features`` and return its log-odds column, or a constant if a class is missing."""
    num_positive, num_negative = train_df.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    if not num_positive or not num_negative:
        return lit(math.log((num_positive + 1) / (num_negative + 1)))
    examples = train_df.select(
        col("label").cast("double"), array_to_vector("features").alias("features")
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, maxIter=_MAX_ITERATIONS, tol=1e-6
    )
    model = regression.fit(examples)
    if model.summary.numIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the uplink model did not converge in {_MAX_ITERATIONS} iterations"
        )
    logging.getLogger(__name__).info(
        "the uplink model converged in %d iterations", model.summary.numIterations
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def score_cells(grid: DataFrame, signals: DataFrame) -> DataFrame:
    """Return ``(h3_index, cell_set, label, probability)`` for ``unsurveyed`` cells and a ``holdout`` of probed cells.

    One in seven child cells is held out. Its probes are excluded from both training and features to prevent leakage.
    """
    cell = col("cell")
    cell_set = (
        when(~col("surveyed"), "unsurveyed")
        .when(cells.get_digit(cell, cells.RESOLUTION) == HOLDOUT_DIGIT, "holdout")
        .otherwise("train")
    )
    features_df = materialize(
        with_signals(
            grid.select(
                "h3_index", "population", cells.hex_to_long("h3_index").alias("cell")
            ),
            signals,
        )
        .withColumns(
            {
                "cell_set": cell_set,
                "label": when(col("surveyed"), col("mappers_coverage")),
            }
            | {
                f"ancestor_{resolution}": cells.ancestor(cell, resolution)
                for resolution in _SURROUNDINGS
            }
        )
        .select(
            "h3_index", "cell_set", "label", array(*_build_features()).alias("features")
        )
    )
    log_odds = _fit_logistic_regression(features_df.filter("cell_set = 'train'"))
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return features_df.filter("cell_set != 'train'").select(
        "h3_index", "cell_set", "label", probability
    )


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return the holdout set's cell count, ROC AUC, mean predicted probability and fraction of positive labels."""
    holdout = scores.filter("cell_set = 'holdout'").select(
        col("label").cast("double"), "probability"
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        holdout
    )
    return holdout.agg(
        count("*").alias("cells"),
        lit(roc_auc).alias("roc_area"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("true_share"),
    )
