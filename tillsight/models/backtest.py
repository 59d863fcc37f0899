"""Backtesting of prior-year predictions against observed outcomes."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from tillsight.operators.grids import create_literal_df
from tillsight.sources.stored import StoredTable

log = logging.getLogger(__name__)


def evaluate_probabilities(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute calibration and ranking metrics for ``probability`` over rows with a non-null label.

    ``roc_auc`` is the probability that a positive row scores higher than a negative one. It is
    approximated from a histogram with a bin width of 0.001, counting pairs in the same bin as half.
    """
    label = col(label_col)
    histogram = (
        predictions.filter(label.isNotNull())
        .groupBy(floor(col("probability") * 1000))
        .agg(count_if(label), count_if(~label), F.sum("probability"))
    )
    concordant_pairs = positives = negatives = expected_positives = 0
    for _, bin_positives, bin_negatives, probability_sum in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        expected_positives += probability_sum
    customer_count = positives + negatives
    return {
        "customers": customer_count,
        "mean_probability": (
            expected_positives / customer_count if customer_count else None
        ),
        "observed_share": positives / customer_count if customer_count else None,
        "roc_auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def report_backtest_metrics(
    spark: SparkSession, target: str, metrics: Mapping[str, float | None]
) -> None:
    """Log backtest metrics and write them to the single-row ``backtest`` table under ``target``."""
    log.info(
        "Backtest: %s",
        ", ".join(f"{name} = {value}" for name, value in metrics.items()),
    )
    row = {name: lit(value).cast("double") for name, value in metrics.items()}
    StoredTable(spark, f"{target}/backtest").replace(create_literal_df(spark, [row]))
