"""Pure-Python reference implementation of the KPI rules, sharing no code with the library."""

from collections import defaultdict
from datetime import date, timedelta
from types import SimpleNamespace

from tests.tables import DEFAULT_ROWS

START_MONTHS = {"FYTD": (2,), "STD": (2, 8), "YTD": (1,)}


def subtract_one_year(day):
    return date(
        day.year - 1, day.month, min(day.day, 28) if day.month == 2 else day.day
    )


def get_window_bounds(window_name, run_date, prior=False, known=False):
    """Return a window's inclusive start and end dates by stepping back through the calendar."""
    start = end = subtract_one_year(run_date) if prior else run_date
    if window_name == "L12M":
        start = subtract_one_year(end)
    else:
        while start.day != 1 or start.month not in START_MONTHS[window_name]:
            start -= timedelta(start.day - 1 or 1)
    return subtract_one_year(start) if known else start, end


def purchases_by_customer(sales):
    """Group valid purchase lines by customer, using the default date and store dimensions."""
    dates_by_key = {
        row["date_key"]: row["date_value"] for row in DEFAULT_ROWS["dim_date"]
    }
    stores = {row["store_id"] for row in DEFAULT_ROWS["dim_store"]}
    purchases = defaultdict(list)
    for line in (SimpleNamespace(**row) for row in sales):
        line.day = dates_by_key.get(line.transaction_date_key)
        line.amount = line.net_amount or 0
        line.online = line.store_id in ("801", "802", "803")
        is_valid = (
            line.day
            and line.store_id in stores
            and line.data_source not in (None, "EXCLUDE")
        )
        if is_valid and line.customer_id > 0 and (line.quantity or 0) > 0:
            purchases[line.customer_id].append(line)
    return dict(purchases)


def get_buyers_in_range(purchases, start, end):
    """Return purchases by customer from ``start`` through ``end``, omitting customers with none."""
    in_range = {
        customer_id: [line for line in lines if start <= line.day <= end]
        for customer_id, lines in purchases.items()
    }
    return {customer_id: lines for customer_id, lines in in_range.items() if lines}


def spend_of(lines):
    return sum(line.amount for line in lines)


def classify_channel(lines):
    has_online_spend = spend_of(line for line in lines if line.online) > 0
    has_offline_spend = spend_of(line for line in lines if not line.online) > 0
    return [None, "Online", "Offline", "Omni"][has_online_spend + 2 * has_offline_spend]
