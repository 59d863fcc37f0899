"""Predictions: who gets one, how good they are on held-out time, and that nothing leaks."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.by_hand import (
    get_buyers_in_range,
    purchases_by_customer,
    spend_of,
    subtract_one_year,
)
from tests.compare import assert_same_rows, collect_rows, query_rows
from tests.sessions import run_concurrently
from tests.tables import DEFAULT_ROWS, make_sale
from tillsight.models import (
    behaviour_clusters,
    churn_propensity,
    customer_value_forecast,
    next_category_recommendations,
    omni_conversion_propensity,
    season_revenue_forecast,
    winback_propensity,
)
from tillsight.sources.stored import StoredTable

BACKTEST = date(2019, 11, 15)
LIVE = date(2020, 11, 15)
PREDICTION_JOBS = [
    churn_propensity,
    winback_propensity,
    omni_conversion_propensity,
    customer_value_forecast,
    next_category_recommendations,
    season_revenue_forecast,
]


def run_all_models(spark, source):
    return run_concurrently(
        lambda job: collect_rows(job(spark, source)),
        [*PREDICTION_JOBS, behaviour_clusters],
    )


@pytest.fixture(scope="module")
def on_awkward(spark, awkward_tables):
    return run_all_models(spark, awkward_tables)


@pytest.fixture(scope="module")
def without_the_future(spark, tables, awkward_rows):
    """The results from sales that end on each job's backtest cutoff."""

    def run(job):
        cutoff = 20191117 if job is season_revenue_forecast else 20191115
        past = [
            row
            for row in awkward_rows["fact_sales"]
            if row["transaction_date_key"] <= cutoff
        ]
        return collect_rows(job(spark, tables(fact_sales=past)))

    return run_concurrently(run, PREDICTION_JOBS)


@pytest.fixture(scope="module")
def on_large(spark, large_tables, tmp_path_factory):
    """Each job's backtest rows, and the quality that it reported for them."""
    folder = tmp_path_factory.mktemp("models")

    def run(job):
        result = job(spark, large_tables, target=f"{folder}/{job.__name__}")
        reported = (
            StoredTable(spark, f"{folder}/{job.__name__}/backtest").read().first()
        )
        return result.where(result.cutoff_date < LIVE).toArrow().to_pandas(), reported

    return run_concurrently(run, PREDICTION_JOBS)


@pytest.fixture(scope="module")
def histories(awkward_rows):
    """Cutoff, customer, their purchases by then, those of the last year, and those of the next."""
    bought = purchases_by_customer(awkward_rows["fact_sales"])
    future = get_buyers_in_range(bought, BACKTEST + timedelta(1), LIVE)
    return [
        (
            cutoff,
            who,
            past,
            [line for line in past if line.day >= subtract_one_year(cutoff)],
            future.get(who, []) if cutoff == BACKTEST else None,
        )
        for cutoff in (BACKTEST, LIVE)
        for who, past in sorted(get_buyers_in_range(bought, date.min, cutoff).items())
    ]


def days_since_last_purchase(lines, cutoff):
    return (cutoff - max(line.day for line in lines)).days


def known(future, outcome):
    return None if future is None else outcome(future)


def get_non_prediction_values(outcome, highest):
    found = outcome.result()
    assert all(0 <= row[3] <= highest for row in found)
    return [(*row[:3], row[4]) for row in found]


def auc(scores, outcomes):
    happened = outcomes.astype(bool)
    mean_rank = pd.Series(scores).rank()[happened].mean()
    return (mean_rank - (happened.sum() + 1) / 2) / (~happened).sum()


def rmse(predicted, actual):
    return math.sqrt(((predicted - actual) ** 2).mean())


def test_churn_is_predicted_for_the_active(on_awkward, histories):
    assert get_non_prediction_values(on_awkward[churn_propensity], 1) == [
        (
            cutoff,
            who,
            days_since_last_purchase(past, cutoff),
            known(future, lambda lines: not lines),
        )
        for cutoff, who, past, year, future in histories
        if year
    ]


def test_a_comeback_is_predicted_for_the_lost(on_awkward, histories):
    assert get_non_prediction_values(on_awkward[winback_propensity], 1) == [
        (cutoff, who, days_since_last_purchase(past, cutoff), known(future, bool))
        for cutoff, who, past, year, future in histories
        if not year
        and max(line.day for line in past)
        >= subtract_one_year(subtract_one_year(cutoff))
    ]


def test_conversion_is_predicted_for_shop_only_customers(on_awkward, histories):
    def any_online(lines):
        return any(line.online for line in lines)

    assert get_non_prediction_values(on_awkward[omni_conversion_propensity], 1) == [
        (
            cutoff,
            who,
            len({line.transaction_id for line in year}),
            known(future, any_online),
        )
        for cutoff, who, _, year, future in histories
        if year and not any_online(year)
    ]


def test_value_is_predicted_for_the_active(on_awkward, histories):
    assert get_non_prediction_values(on_awkward[customer_value_forecast], 1e18) == [
        (cutoff, who, spend_of(year), known(future, spend_of))
        for cutoff, who, _, year, future in histories
        if year
    ]


def test_suggestions_are_new_to_the_customer_but_not_to_the_shop(on_awkward, histories):
    names = {
        row["product_id"]: f"{row['department_code']}/{row['category_name']}"
        for row in DEFAULT_ROWS["dim_product"]
        if row["department_code"] and row["category_name"]
    }

    def categories(lines):
        return {names[line.product_id] for line in lines if line.product_id in names}

    sold = defaultdict(set)
    suggested = defaultdict(dict)
    for cutoff, _, past, _, _ in histories:
        sold[cutoff] |= categories(past)
    for cutoff, who, rank, category in on_awkward[
        next_category_recommendations
    ].result():
        suggested[cutoff, who][category] = rank
    for cutoff, who, past, year, _ in histories:
        candidates = sold[cutoff] - categories(past) if categories(year) else set()
        own = suggested.pop((cutoff, who), {})
        assert own.keys() <= candidates
        assert list(own.values()) == [1, 2, 3][: len(candidates)]
    assert not suggested


def test_every_store_is_forecast_to_the_end_of_the_season(on_awkward, awkward_rows):
    weekly = Counter()
    for lines in purchases_by_customer(awkward_rows["fact_sales"]).values():
        for line in lines:
            weekly[
                line.store_id, line.day + timedelta(6 - line.day.weekday())
            ] += line.amount
    found = on_awkward[season_revenue_forecast].result()
    assert (
        len({row[:3] for row in found})
        == len(found)
        == 2 * 11 * len(DEFAULT_ROWS["dim_store"])
    )
    for cutoff, store, week, forecast, actual, last_year in found:
        assert (week - cutoff).days in range(7, 78, 7)
        assert 0 <= forecast < math.inf
        assert actual == (None if cutoff == LIVE else weekly[store, week])
        assert last_year == weekly[store, week - timedelta(364)]


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_sales_after_the_cutoff_do_not_influence_a_prediction(
    on_awkward, without_the_future, job
):
    with_all, with_past = (
        [row[:4] for row in results[job].result() if row[0] < LIVE]
        for results in (on_awkward, without_the_future)
    )
    assert with_all
    assert_same_rows(with_all, with_past)


@pytest.mark.parametrize(
    "days", [[], ["2018-06-01", "2020-06-01"]], ids=["none", "two"]
)
def test_models_cope_with_next_to_no_sales(spark, tables, days):
    source = tables(fact_sales=[make_sale(1, day) for day in days])
    sizes = {
        job: len(outcome.result())
        for job, outcome in run_all_models(spark, source).items()
    }
    assert sizes.pop(season_revenue_forecast) == 2 * 11 * len(DEFAULT_ROWS["dim_store"])
    assert sizes.pop(next_category_recommendations) == 0
    assert set(sizes.values()) == {1 if days else 0}


@pytest.mark.parametrize(
    ("job", "outcome", "least_auc", "most_bias"),
    [
        (churn_propensity, "lost", 0.72, 0.08),
        (winback_propensity, "came_back", 0.56, 0.05),
        (omni_conversion_propensity, "converted", 0.70, 0.03),
    ],
)
def test_probabilities_rank_well_and_are_calibrated(
    on_large, job, outcome, least_auc, most_bias
):
    backtest, reported = on_large[job].result()
    achieved = auc(backtest.probability, backtest[outcome])
    assert achieved >= least_auc
    assert abs(backtest.probability.mean() - backtest[outcome].mean()) <= most_bias
    assert reported.roc_auc == pytest.approx(achieved, abs=0.002)


def test_the_churn_model_beats_recency_alone(on_large):
    backtest, _ = on_large[churn_propensity].result()
    assert auc(backtest.probability, backtest.lost) > auc(
        backtest.recency_days, backtest.lost
    )


def test_the_value_forecast_beats_last_year_and_any_constant(on_large):
    backtest, reported = on_large[customer_value_forecast].result()
    predicted, past, actual = (
        np.log1p(backtest[f"{kind}_revenue"].astype(float).clip(lower=0))
        for kind in ("predicted", "past", "actual")
    )
    assert rmse(predicted, actual) <= 0.95 * min(
        rmse(past, actual), rmse(actual.mean(), actual)
    )
    assert reported.log_error == pytest.approx(rmse(predicted, actual))


def test_the_store_forecast_beats_last_year(on_large):
    backtest, reported = on_large[season_revenue_forecast].result()
    forecast, last_year, actual = (
        backtest[f"{kind}_revenue"].astype(float)
        for kind in ("forecast", "py", "actual")
    )
    assert rmse(forecast, actual) <= 0.95 * rmse(last_year, actual)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert reported.error == pytest.approx(rmse(forecast, actual))


def test_suggestions_beat_the_best_sellers(on_large, large_tables):
    owned, later = defaultdict(set), defaultdict(set)
    for who, category, is_past in query_rows(
        large_tables,
        """
        SELECT DISTINCT
            customer_id,
            department_code || '/' || category_name AS category,
            sale_date <= DATE '2019-11-15'
        FROM purchases JOIN dim_product USING (product_id)
        WHERE category IS NOT NULL AND sale_date <= DATE '2020-11-15'
        """,
    ):
        (owned if is_past else later)[who].add(category)
    buyers = Counter(category for own in owned.values() for category in own)
    best_sellers = sorted(buyers, key=lambda category: (-buyers[category], category))

    backtest, reported = on_large[next_category_recommendations].result()
    hits = sum(row.category in later[row.customer_id] for row in backtest.itertuples())
    hits_of_best_sellers = sum(
        len(
            later[who].intersection(
                [c for c in best_sellers if c not in owned[who]][:3]
            )
        )
        for who in set(backtest.customer_id)
    )
    assert hits >= 1.1 * hits_of_best_sellers
    assert (reported.hits, reported.hits_of_best_sellers) == (
        hits,
        hits_of_best_sellers,
    )


def test_clusters_describe_each_active_customer(on_awkward, histories):
    found = on_awkward[behaviour_clusters].result()
    assert {row[5] for row in found} == set(range(5))
    assert [row[:5] for row in found] == [
        (
            who,
            days_since_last_purchase(year, LIVE),
            len({line.transaction_id for line in year}),
            spend_of(year),
            sum(line.online for line in year) / len(year),
        )
        for cutoff, who, _, year, _ in histories
        if year and cutoff == LIVE
    ]


def test_clusters_are_tight_and_settled(spark, medium_tables):
    found = np.array(
        collect_rows(behaviour_clusters(spark, medium_tables)), dtype=float
    )
    points, labels = found[:, 1:5], found[:, 5].astype(int)
    points[:, 1:3] = np.log1p(points[:, 1:3].clip(min=0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    means = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - means[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_five_kinds_of_customer_give_five_clusters_that_later_weeks_keep(
    spark, tables, target
):
    crowd = [make_sale(who, "2020-10-01") for who in range(10, 400)]
    loners = [make_sale(who, f"2020-0{who}-01") for who in range(1, 5)]
    first = behaviour_clusters(spark, tables(fact_sales=crowd + loners), target=target)
    segments = dict(collect_rows(first, "customer_id", "cluster_id"))
    assert [segments[who] for who in (10, 4, 3, 2, 1)] == [0, 1, 2, 3, 4]

    later = behaviour_clusters(
        spark, tables(fact_sales=loners[:2]), target=target, refit=False
    )
    assert collect_rows(later, "customer_id", "cluster_id") == [(1, 4), (2, 3)]


def test_models_with_too_few_examples_are_reported_as_constant(
    spark, tables, target, caplog
):
    churn_propensity(
        spark, tables(fact_sales=[make_sale(1, "2019-03-01")]), target=target
    )
    assert StoredTable(spark, f"{target}/backtest").read().first().constant_models == 2
    assert "teach nothing but their average" in caplog.text
