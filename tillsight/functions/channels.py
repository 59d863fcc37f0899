"""Customer channel classification and channel filtering."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillsight.functions import ColumnOrName, as_column

ONLINE = "Online"
OFFLINE = "Offline"
OMNI = "Omni"
UNCLASSIFIED = "Unclassified"
INACTIVE = "Inactive"
ALL = "All"

CLASSES = (ONLINE, OFFLINE, OMNI)
CHANNEL_CHOICES = (*CLASSES, ALL)


def channel_class(
    cents: str = "cents",
    online_cents: str = "online_cents",
    otherwise: str | None = None,
) -> Column:
    """Classify a customer by the channels with positive revenue: Online, Offline or Omni (both).

    The amounts are column names or SQL expressions, and ``cents`` is the total across channels.
    Customers without positive revenue in either channel, such as those who only received gifts,
    get ``otherwise``.
    """
    has_online = f"{online_cents} > 0"
    has_offline = f"{cents} > {online_cents}"
    channel = expr(
        f"CASE WHEN {has_online} THEN if({has_offline}, '{OMNI}', '{ONLINE}')"
        f" WHEN {has_offline} THEN '{OFFLINE}' END"
    )
    return channel if otherwise is None else coalesce(channel, lit(otherwise))


def channel_status(prefix: str, absent: str | None) -> Column:
    """Classify a customer from ``<prefix>cents`` and ``<prefix>online_cents``, with fallbacks.

    Buyers without a channel class are Unclassified. Customers without purchases get ``absent``.
    """
    customer_class = channel_class(
        f"{prefix}cents", f"{prefix}online_cents", UNCLASSIFIED
    )
    return when(col(f"{prefix}cents").isNotNull(), customer_class).otherwise(absent)


def store_channel(is_online: ColumnOrName = "online") -> Column:
    """Map a store's online flag to Online or Offline, or null if the store is unknown."""
    return when(as_column(is_online), ONLINE).when(~as_column(is_online), OFFLINE)


def matches_channel_filter(
    channel: ColumnOrName, customer_class: ColumnOrName
) -> Column:
    """Check whether a customer's class matches a channel filter. All also matches a null class."""
    return (as_column(channel) == ALL) | as_column(channel).eqNullSafe(
        as_column(customer_class)
    )
