"""Tests comparing the shared operators with brute-force reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.by_hand import get_buyers_in_range, purchases_by_customer, spend_of
from tests.compare import collect_rows
from tests.sessions import configured
from tests.tables import DAYS, make_sale
from tillsight.dashboard import revenue_metrics
from tillsight.functions.periods import DateRange
from tillsight.models.features import build_feature_snapshots
from tillsight.operators.changes import compute_row_changes
from tillsight.operators.components import find_connected_components
from tillsight.operators.joins import (
    HotKeys,
    can_broadcast,
    apply_bloom_filter,
    lookup_join,
)
from tillsight.operators.ranking import with_positions
from tillsight.operators.totals import line_count, aggregate_stacked, trade_totals
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Warehouse

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"

SPANS = [
    DateRange(date(2019, 11, 15), date(2020, 11, 15)),
    DateRange(date(2018, 11, 15), date(2019, 11, 15)),
    DateRange(date(2020, 2, 29), date(2020, 2, 29)),
    DateRange(end=date(2017, 1, 1)),
    DateRange(start=date(2020, 11, 1)),
]


@pytest.mark.parametrize("spans", [SPANS[:1], SPANS[1:3], SPANS], ids=len)
def test_totals_match_reference_for_few_and_many_date_ranges(
    spark, awkward_tables, awkward_rows, spans
):
    purchases = purchases_by_customer(awkward_rows["fact_sales"])
    agg_specs = [
        {"span": index, **trade_totals(span)} for index, span in enumerate(spans)
    ]
    result_df = aggregate_stacked(Warehouse(spark, awkward_tables), agg_specs)
    assert collect_rows(
        result_df.dropna(how="all", subset=["cents", "items", "tickets"])
    ) == sorted(
        (
            customer_id,
            index,
            spend_of(lines) * 100,
            sum(line.quantity for line in lines),
            len({line.transaction_id for line in lines}),
        )
        for index, span in enumerate(spans)
        for customer_id, lines in get_buyers_in_range(
            purchases, span.start or DAYS[0], span.end or DAYS[-1]
        ).items()
    )


def test_totals_support_more_than_64_date_ranges(spark, tables):
    start_date = date(2020, 1, 1)
    source = tables(
        fact_sales=[make_sale(1, start_date + timedelta(days)) for days in range(70)]
    )
    agg_specs = [
        {"lines": line_count(DateRange(start_date, start_date + timedelta(days)))}
        for days in range(70)
    ]
    result_df = aggregate_stacked(Warehouse(spark, source), agg_specs)
    assert collect_rows(result_df) == [(1, days + 1) for days in range(70)]


def test_maximum_amounts_are_summed_without_precision_loss(spark, tables):
    sales = [
        make_sale(1, "2020-10-01", amount) for amount in ("9999999999999999.99", "0.02")
    ]
    result_df = revenue_metrics(spark, tables(fact_sales=sales)).agg(F.max("revenue"))
    assert str(result_df.first()[0]) == "10000000000000000.01"


def test_sum_overflow_raises_with_ansi_mode_disabled(spark, tables):
    source = tables(fact_sales=[make_sale(1, "2020-10-01", "9999999999999999.99")] * 10)
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match="OVERFLOW"):
            revenue_metrics(spark, source).collect()


def test_visits_are_counted_over_any_length_of_history(spark, tables):
    start_date = date(2015, 3, 1)
    visit_weeks = {1: range(150), 2: (0, 64), 3: (296, 296, 297)}
    sales = [
        make_sale(customer_id, start_date + timedelta(weeks=week))
        for customer_id in visit_weeks
        for week in visit_weeks[customer_id]
    ]
    features_df = build_feature_snapshots(
        Warehouse(spark, tables(fact_sales=sales)), [date(2020, 11, 15)], True
    )
    columns = ("customer_id", "visits", "visits_3m", "tickets_12m")
    assert collect_rows(features_df, *columns) == [
        (1, 150, 0, 0),
        (2, 2, 0, 0),
        (3, 2, 2, 3),
    ]


def test_ticket_spanning_multiple_dates_is_counted_once(spark, tables):
    sales = [
        make_sale(1, day, transaction_id=7) for day in ("2019-11-20", "2020-11-10")
    ]
    features_df = build_feature_snapshots(
        Warehouse(spark, tables(fact_sales=sales)), [date(2020, 11, 15)], True
    )
    assert collect_rows(features_df, "visits_12m", "tickets_12m") == [(2, 1)]


def test_keys_filling_half_a_partition_are_detected_as_hot(spark, huge):
    facts_df = spark.range(60_000).selectExpr(
        "id % 1500 AS frequent", "id % 6000 AS rare"
    )
    with configured(
        spark, {"spark.sql.shuffle.partitions": "1000", COALESCE_PARTITIONS_KEY: "true"}
    ):
        hot_keys = HotKeys(facts_df.coalesce(1), "frequent", "rare")
        assert (len(hot_keys.hashes("frequent")), len(hot_keys.hashes("rare"))) == (
            1500,
            0,
        )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    facts_df = spark.range(20_000).selectExpr("id % 2000 AS key", "id DIV 2000 AS kind")
    join_keys_df = facts_df.filter("key % 10 = kind").selectExpr(
        "int(key)", "int(kind)"
    )
    filtered_rows = collect_rows(
        apply_bloom_filter(facts_df, join_keys_df, ["key", "kind"])
    )
    assert set(collect_rows(join_keys_df)) <= set(filtered_rows)
    assert len(filtered_rows) < 2400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, huge, how):
    facts_df = spark.range(900).selectExpr(
        "id", "array(7, null, id % 200)[int(id % 3)] AS key"
    )
    lookup_df = spark.range(5, 100).selectExpr("int(id) AS key", "id * 2 AS value")
    assert collect_rows(lookup_join(facts_df, lookup_df, "key", how)) == collect_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_identical_rows_across_partitions(spark, huge):
    facts_df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    joined_df = lookup_join(facts_df, spark.range(4000).toDF("key"), "key")
    by_partition = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
    )
    assert max(count for _, count in collect_rows(by_partition.count())) < 1000


def test_broadcast_requires_small_measured_size(spark):
    assert can_broadcast(materialize(spark.range(100)))
    assert not can_broadcast(spark.range(10**9))


def test_positions_are_contiguous_across_range_partitions(spark, huge):
    df = spark.range(500).selectExpr(
        "id", "int(id % 5 = 0) AS part", "id * 37 % 11 AS value"
    )
    result_df = with_positions(df, ["part"], [desc("value"), "id"])
    expected = []
    for partition in (0, 1):
        partition_rows = sorted(
            (row for row in collect_rows(df) if row[1] == partition),
            key=lambda row: -row[2],
        )
        expected += [
            (*row, position, len(partition_rows))
            for position, row in enumerate(partition_rows, 1)
        ]
    assert collect_rows(result_df) == sorted(expected)


def make_shuffled_chain(length):
    ids = random.Random(3).sample(range(10_000), length)
    return list(zip(ids, ids[1:]))


def make_random_edges(count):
    rng = random.Random(4)
    return [(rng.randrange(-5, 600), rng.randrange(600)) for _ in range(count)]


GRAPHS = {
    "no links": [],
    "only loops and nulls": [(1, 1), (2, None), (None, None)],
    "rising chain": [(i, i + 1) for i in range(400)],
    "shuffled chain": make_shuffled_chain(400),
    "star around the lowest id": [(0, i) for i in range(400)],
    "star around the highest id": [(2**63 - 1, i) for i in range(400)],
    "random with repeats": make_random_edges(350) * 2,
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_reference(spark, huge, graph):
    component_by_node = {}
    for edge in (edge for edge in GRAPHS[graph] if None not in edge):
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(GRAPHS[graph], "one bigint, other bigint")
    assert collect_rows(find_connected_components(edges_df)) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def test_row_changes_use_null_safe_equality(spark):
    old_df = spark.sql(
        "FROM VALUES (1, null), (2, 'a'), (3, 'a'), (4, null) AS t(key, value)"
    )
    new_df = spark.sql(
        "FROM VALUES (1, null), (2, 'a'), (3, null), (5, null) AS t(key, value)"
    )
    actual = collect_rows(compute_row_changes(old_df, new_df, ["key"]), "key", "action")
    assert actual == [(3, "update"), (4, "delete"), (5, "insert")]
