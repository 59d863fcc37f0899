"""Data quality checks for the loyalty card history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lag, lead, row_number

from tillsight.operators.cards import repeated_cards
from tillsight.sources.warehouse import Source, Warehouse


def card_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate cards in the history and the customer id that each one excludes.

    Counts rows rather than distinct holders, so a renewal for the same customer is also a duplicate.
    """
    return repeated_cards(Warehouse.open(spark, source).cards)


def card_holder_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Build validity intervals for each card's holders, distinguishing transfers from renewals.

    Same-day assignments are deduplicated by keeping the highest customer id, which limits even a
    dummy card to one row per day. History rows containing nulls are ignored.
    """
    card_window = Window.partitionBy("card_number").orderBy("valid_from")
    holder_changes = (
        Warehouse.open(spark, source)
        .cards.dropna()
        .groupBy("card_number", "valid_from")
        .agg(F.max("customer_id").alias("customer_id"))
        .withColumn("previous_customer_id", lag("customer_id").over(card_window))
        .filter("customer_id IS DISTINCT FROM previous_customer_id")
    )
    return holder_changes.select(
        "card_number",
        row_number().over(card_window).alias("spell_number"),
        "customer_id",
        "valid_from",
        date_sub(lead("valid_from").over(card_window), 1).alias("valid_to"),
        "previous_customer_id",
    )
