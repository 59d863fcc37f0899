"""Duplicate loyalty cards and the links between customers who share a card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillsight.operators.joins import HotKeys, lookup_join


def aggregate_card_history(cards: DataFrame) -> DataFrame:
    """Return the row count and maximum customer id per card. Null card numbers form one group."""
    return cards.groupBy("card_number").agg(
        F.max("customer_id").alias("dedupe_id"), count("*").alias("duplicate_count")
    )


def repeated_cards(cards: DataFrame) -> DataFrame:
    """Return cards with multiple history rows, whose ``dedupe_id`` might not be a new customer."""
    return aggregate_card_history(cards).filter(col("duplicate_count") > 1)


def get_card_holders(cards: DataFrame) -> DataFrame:
    """Return distinct pairs of card and identified customer, with the card's ``lowest_holder``.

    Linking each holder to the minimum customer id connects all holders of a card with one edge
    each, even for a dummy card shared by a large fraction of customers.
    """
    valid_cards = cards.filter("card_number IS NOT NULL AND customer_id > 0")
    min_holders = valid_cards.groupBy("card_number").agg(
        F.min("customer_id").alias("lowest_holder")
    )
    pairs = valid_cards.select("card_number", "customer_id").distinct()
    return lookup_join(
        pairs, min_holders, "card_number", hot=HotKeys(valid_cards, "card_number")
    )
