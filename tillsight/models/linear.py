"""Linear models that are fitted with MLlib, stored in a table, and scored as column expressions."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, lit

from tillsight.models.features import FEATURES
from tillsight.operators.grids import create_literal_df
from tillsight.sources.stored import StoredTable

log = logging.getLogger(__name__)

# The ridge penalty is this value divided by the row count, so it mainly regularises small datasets.
PRIOR_STRENGTH = 20.0
MIN_PENALTY = 1e-6

# Convergence is quadratic, so the error in the weights is far below this bound on the last update.
TOLERANCE = 0.01


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature. A logistic model predicts a probability."""

    logistic: bool
    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the column expression that scores a snapshot row."""
        terms = (expr(FEATURES[name]) * weight for name, weight in self.weights.items())
        margin = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-margin)) if self.logistic else margin


def fit(snapshot: DataFrame, label: str, logistic: bool) -> LinearModel:
    """Fit an L2-regularised linear or logistic regression to the SQL expression ``label``.

    Each iteration only aggregates a small matrix over the rows. Falls back to an intercept-only
    model if there are too few rows or the label is constant.
    """
    features = array_to_vector(expr(f"array({', '.join(FEATURES.values())})"))
    train_df = snapshot.select(
        expr(f"double({label}) AS label"), features.alias("features")
    )
    family = "binomial" if logistic else "gaussian"
    train_df.persist()
    try:
        row_count, mean, stddev = train_df.selectExpr(
            "count(*)", "avg(label)", "std(label)"
        ).first()
        if row_count <= len(FEATURES) or not stddev:
            log.warning(
                "%d examples of %s teach nothing but their average", row_count, label
            )
            return _fit_intercept_only_model(row_count, mean or 0.0, logistic)
        penalty = max(PRIOR_STRENGTH / row_count, MIN_PENALTY)
        regression = GeneralizedLinearRegression(
            family=family, regParam=penalty, tol=TOLERANCE
        )
        fitted = regression.fit(train_df)
    finally:
        train_df.unpersist()
    weights = dict(zip(FEATURES, fitted.coefficients.tolist()))
    return LinearModel(logistic, fitted.intercept, weights)


def _fit_intercept_only_model(
    row_count: int, mean: float, logistic: bool
) -> LinearModel:
    if not logistic:
        return LinearModel(False, mean, {})
    # Add a pseudocount of 0.5 to each class to keep the log-odds finite.
    return LinearModel(
        True, math.log((mean * row_count + 0.5) / ((1 - mean) * row_count + 0.5)), {}
    )


def save(models: Mapping[date, LinearModel], table: StoredTable) -> None:
    """Overwrite the stored models, writing one row per cutoff."""
    rows = [
        {
            "cutoff_date": cutoff,
            "logistic": model.logistic,
            "intercept": model.intercept,
            "features": lit(list(model.weights)).cast("array<string>"),
            "weights": lit(list(model.weights.values())).cast("array<double>"),
        }
        for cutoff, model in models.items()
    ]
    table.replace(create_literal_df(table.spark, rows))


def load(table: StoredTable) -> dict[date, LinearModel]:
    """Load the stored models, keyed by cutoff date."""
    return {
        cutoff: LinearModel(logistic, intercept, dict(zip(features, weights)))
        for cutoff, logistic, intercept, features, weights in table.read().collect()
    }
