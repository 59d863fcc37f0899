"""Structured Streaming jobs that ingest a source table's files and update tables incrementally.

Lines can arrive more than a year late and must still be counted, so no job uses a watermark. Output
does not depend on how rows are batched or ordered, and a stopped job resumes from the checkpoint
under its ``target`` without losing or duplicating rows. State grows with the number of customers,
cards or feed lines, so :mod:`tillsight.session` configures the RocksDB state store.

By default a job processes the available files and returns its table. If ``every`` sets a trigger
interval, such as ``"10 minutes"``, it keeps running. Other tables are read as of the job's start.
"""

from tillsight.streaming.customers import (
    stream_card_exclusions,
    stream_channel_state,
    stream_new_customer_validation,
    stream_reactivations,
)
from tillsight.streaming.sales import (
    stream_daily_sales,
    stream_deduplicated_sales,
    stream_feed_upsert,
)

__all__ = [
    "stream_card_exclusions",
    "stream_channel_state",
    "stream_daily_sales",
    "stream_deduplicated_sales",
    "stream_feed_upsert",
    "stream_new_customer_validation",
    "stream_reactivations",
]
