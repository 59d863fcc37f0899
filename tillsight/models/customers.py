"""Customer-level predictions for the next twelve months.

Every job predicts at two cutoffs: the run date, and a backtest cutoff one year earlier, for which
the outcomes are known. Each cutoff's model is trained on the feature snapshot from one year before
it. Those labels are fully observed by the cutoff date, which prevents data leakage.

Each job writes the ``models``, ``predictions`` and ``backtest`` tables under its ``target``.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expm1, greatest, least, lit, when

from tillsight.functions.money import to_euros
from tillsight.functions.periods import add_months
from tillsight.models import linear
from tillsight.models.backtest import evaluate_probabilities, report_backtest_metrics
from tillsight.models.features import HORIZON_MONTHS, build_feature_snapshots
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Source, Warehouse

IS_ACTIVE = "visits_12m > 0"

# Cap on log revenue, above any storable amount. Keeps extrapolated forecasts finite.
MAX_LOG_REVENUE = 40.0


@dataclass(frozen=True)
class PredictionTask:
    """A prediction task, defined by SQL expressions over the feature snapshot columns.

    Attributes:
        population: Filter that selects the customers to train on and score.
        answer: The label expression.
        yes_or_no: True to predict the probability of a binary label, False for regression.
        with_tickets: Whether the snapshot must include ticket counts.
    """

    population: str
    answer: str
    yes_or_no: bool = True
    with_tickets: bool = False


def _log_revenue(amount: str) -> str:
    return f"log1p(greatest({amount}, 0))"


CHURN = PredictionTask(IS_ACTIVE, "NOT future_purchase")
WINBACK = PredictionTask("visits_12m = 0 AND visits_24m > 0", "future_purchase")
OMNI_CONVERSION = PredictionTask(
    f"{IS_ACTIVE} AND online_lines_12m = 0",
    "future_online_lines > 0",
    with_tickets=True,
)
VALUE = PredictionTask(IS_ACTIVE, _log_revenue("future_cents / 100"), yes_or_no=False)


def churn_propensity(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Predict which active customers will make no purchase in the next twelve months."""
    warehouse = Warehouse.open(spark, source)
    return _score_propensity(
        warehouse, CHURN, run_date, target, shown="recency_days", answer="lost"
    )


def winback_propensity(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Predict which lost customers will purchase again within twelve months."""
    warehouse = Warehouse.open(spark, source)
    shown = "recency_days AS dormant_days"
    return _score_propensity(
        warehouse, WINBACK, run_date, target, shown, answer="came_back"
    )


def omni_conversion_propensity(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Predict which of the past year's store-only customers will buy online within twelve months."""
    warehouse = Warehouse.open(spark, source)
    shown = "tickets_12m AS tickets"
    return _score_propensity(
        warehouse, OMNI_CONVERSION, run_date, target, shown, answer="converted"
    )


def _score_propensity(
    warehouse: Warehouse,
    task: PredictionTask,
    run_date: date,
    target: str | None,
    shown: str,
    answer: str,
) -> DataFrame:
    """Write and return propensity scores, and report their backtest metrics.

    ``shown`` is a SQL expression for an extra output column. ``answer`` names the label column,
    which is populated for backtest rows only.
    """
    spark = warehouse.spark
    target = target or create_scratch_folder(spark, "propensity")
    scored = _predict(warehouse, task, run_date, target)
    predictions = StoredTable(spark, f"{target}/predictions").replace(
        scored.selectExpr(
            "cutoff_date",
            "customer_id",
            shown,
            "prediction AS probability",
            f"if(is_backtest, {task.answer}, null) AS {answer}",
        )
    )
    _report_backtest(spark, target, evaluate_probabilities(predictions, answer))
    return predictions


def customer_value_forecast(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Predict each active customer's revenue over the next twelve months.

    The model is fitted on log revenue, so it predicts a typical outcome rather than the mean. The
    forecasts are suitable for ranking customers, but their sum underestimates the expected total.
    """
    target = target or create_scratch_folder(spark, "value-forecast")
    scored = _predict(Warehouse.open(spark, source), VALUE, run_date, target)
    forecast = expm1(least(greatest("prediction", lit(0.0)), lit(MAX_LOG_REVENUE)))
    predictions = StoredTable(spark, f"{target}/predictions").replace(
        scored.select(
            "cutoff_date",
            "customer_id",
            to_euros("cents_12m").alias("past_revenue"),
            forecast.alias("predicted_revenue"),
            when(col("is_backtest"), to_euros("future_cents")).alias("actual_revenue"),
        )
    )

    actual = _log_revenue("actual_revenue")
    metrics = predictions.filter("actual_revenue IS NOT NULL").selectExpr(
        "count(*) AS customers",
        f"sqrt(avg(pow({_log_revenue('predicted_revenue')} - {actual}, 2))) AS log_error",
        f"sqrt(avg(pow({_log_revenue('past_revenue')} - {actual}, 2))) AS log_error_of_last_year",
        f"stddev_pop({actual}) AS log_error_of_best_constant",
    )
    _report_backtest(spark, target, metrics.first().asDict())
    return predictions


def _report_backtest(
    spark: SparkSession, target: str, metrics: dict[str, float | None]
) -> None:
    """Report the backtest metrics along with the number of intercept-only models."""
    models = linear.load(StoredTable(spark, f"{target}/models")).values()
    constant_models = sum(not model.weights for model in models)
    report_backtest_metrics(
        spark, target, {**metrics, "constant_models": constant_models}
    )


def _predict(
    warehouse: Warehouse, task: PredictionTask, run_date: date, target: str
) -> DataFrame:
    """Train and save a model per cutoff; return the population's snapshots with ``prediction``."""
    cutoffs = [add_months(run_date, -HORIZON_MONTHS), run_date]
    training_dates = {cutoff: add_months(cutoff, -HORIZON_MONTHS) for cutoff in cutoffs}
    all_dates = sorted({*cutoffs, *training_dates.values()})
    snapshots = build_feature_snapshots(warehouse, all_dates, task.with_tickets)
    customers = materialize(snapshots.filter(task.population))
    cutoff_col = col("cutoff_date")

    def train_model(cutoff: date) -> linear.LinearModel:
        train_df = customers.filter(cutoff_col == training_dates[cutoff])
        return linear.fit(train_df, task.answer, task.yes_or_no)

    table = StoredTable(warehouse.spark, f"{target}/models")
    with ThreadPoolExecutor() as pool:
        linear.save(dict(zip(cutoffs, pool.map(train_model, cutoffs))), table)
    by_cutoff = [
        when(cutoff_col == day, model.prediction())
        for day, model in linear.load(table).items()
    ]
    return customers.filter(cutoff_col.isin(cutoffs)).withColumns(
        {"prediction": coalesce(*by_cutoff), "is_backtest": cutoff_col < run_date}
    )
