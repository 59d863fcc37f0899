"""Behavioural segmentation of active customers."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    datediff,
    expr,
    lit,
    stddev_pop,
    zeroifnull,
)

from tillsight.functions.money import to_euros, safe_divide
from tillsight.functions.periods import trailing_months_range
from tillsight.operators.grids import create_literal_df
from tillsight.operators.totals import (
    last_date,
    line_count,
    online_line_count,
    revenue,
    distinct_ticket_count,
    aggregate_measures,
)
from tillsight.rules import DEFAULT_RUN_DATE
from tillsight.sources.scratch import materialize, create_scratch_folder
from tillsight.sources.stored import StoredTable
from tillsight.sources.warehouse import Source, Warehouse

CLUSTER_FEATURES = (
    "recency_days",
    "log1p(tickets)",
    "log1p(greatest(revenue, 0))",
    "online_share",
)

# K-means converges when no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.005
MAX_ATTEMPTS = 10


@dataclass(frozen=True)
class SegmentationModel:
    """Feature scaling parameters and cluster centroids in the standardised feature space."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]

    def position(self) -> list[Column]:
        """Return the standardised feature columns. Zero-variance features are set to 0."""
        return [
            (expr(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                CLUSTER_FEATURES, self.means, self.deviations
            )
        ]

    def nearest_centre(self) -> Column:
        """Return the zero-based index of each customer's nearest centroid."""
        scaled_features = self.position()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def behaviour_clusters(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    segments: int = 5,
    target: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Cluster the last twelve months' customers by recency, frequency, spend and online share.

    Clusters are fitted with k-means and numbered from most to least recently active. The scaling
    parameters and centroids are saved to ``target`` and reused when ``refit`` is false.
    """
    trailing_year = trailing_months_range(run_date, 12)
    customer_metrics = aggregate_measures(
        Warehouse.open(spark, source),
        last=last_date(trailing_year),
        tickets=distinct_ticket_count(trailing_year),
        cents=revenue(trailing_year),
        lines=line_count(trailing_year),
        online_lines=online_line_count(trailing_year),
    )
    customers = materialize(
        customer_metrics.select(
            "customer_id",
            datediff(lit(run_date), "last").alias("recency_days"),
            "tickets",
            to_euros("cents").alias("revenue"),
            safe_divide("online_lines", "lines").alias("online_share"),
        )
    )
    model_table = StoredTable(
        spark, target or create_scratch_folder(spark, "segmentation")
    )
    if refit:
        model_table.replace(
            create_literal_df(spark, [asdict(_fit(customers, segments))])
        )
    model = SegmentationModel(**model_table.read().first().asDict())
    return customers.withColumn("cluster_id", model.nearest_centre())


def _fit(customers: DataFrame, segments: int) -> SegmentationModel:
    means, stddevs = customers.agg(
        *(
            array(*(zeroifnull(agg(expr(feature))) for feature in CLUSTER_FEATURES))
            for agg in (avg, stddev_pop)
        )
    ).first()
    scaler = SegmentationModel(means, stddevs, [[0.0] * len(CLUSTER_FEATURES)])
    if not any(stddevs):
        return scaler

    features_df = customers.select(
        array_to_vector(array(*scaler.position())).alias("features")
    )
    # Random initialisation can leave a cluster empty. Retry unless every point is at a centroid.
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=segments,
            seed=attempt,
            initSteps=3 + 2 * attempt,
            maxIter=200,
            tol=CENTRE_TOLERANCE,
        ).fit(features_df)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_clusters == segments or model.summary.trainingCost < 1e-20:
            break
    return SegmentationModel(
        means, stddevs, sorted(c.tolist() for c in model.clusterCenters())
    )
