"""Small warehouses for tests. All rows are made up."""

import itertools
import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillsight.sources.schemas import SALES_LINE_SCHEMA, SOURCE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

WEB = "801"
SHOP = "101"
OTHER_SHOP = "201"
OUTLET = "850"
FRANCHISE = "901"
BABY, KIDS, WOMENS, MENS, HOME = 1, 2, 3, 4, 5

_id_counter = itertools.count(1)


def make_rows(table, values):
    return [dict(zip(SOURCE_SCHEMAS[table], row)) for row in values]


def date_key(day):
    return int(str(day).replace("-", ""))


def get_season_code(day):
    if day.month == 1:
        return (day.year - 1) * 100 + 2
    return day.year * 100 + (1 if day.month < 8 else 2)


DAYS = [date(2015, 2, 1) + timedelta(days) for days in range(2373)]
DEFAULT_ROWS = {
    "dim_date": make_rows(
        "dim_date", [(date_key(day), day, get_season_code(day)) for day in DAYS]
    ),
    "dim_store": make_rows(
        "dim_store",
        [
            (WEB, "MAIN", "Web", None),
            ("802", "MAIN", "App", None),
            (SHOP, "MAIN", "High Street", "North"),
            (OTHER_SHOP, "MAIN", "Harbour", "South"),
            (OUTLET, "MAIN", "Outlet", "North"),
            (FRANCHISE, "FRANCHISE", "Island", "north"),
            ("a1", None, None, None),
            ("A1 ", "Main", "Pop-up", "South"),
            ("777", "MAIN", "Never opened", "West"),
        ],
    ),
    "dim_product": make_rows(
        "dim_product",
        [
            (BABY, "K", "BABY 0-2", "Bibs", "Bib"),
            (KIDS, "K", "KIDS 3-8", "Socks", "Striped socks"),
            (WOMENS, "W", "ADULT", "Coats", "Coat"),
            (MENS, "M", "ADULT", "Socks", "Plain socks"),
            (HOME, "H", "HOME", "Towels", "Towel"),
            (6, "H", "HOME/BABYROOM", "Bedding", "Crêpe blanket"),
            (7, "k", "Baby 0-2", "SOCKS ", None),
            (8, "K", None, None, "Grab bag"),
            (9, None, "ADULT", "Coats", "Sample"),
        ],
    ),
}


def make_sale(customer_id, day, amount="25.00", store_id=SHOP, **changes):
    """A sales line that is a ticket of its own and was loaded the next night."""
    next_night = datetime.combine(
        date.fromisoformat(str(day)), time(1), UTC
    ) + timedelta(1)
    return {
        "transaction_id": 1_000_000 + next(_id_counter),
        "line_number": 1,
        "customer_id": customer_id,
        "customer_code": customer_id,
        "transaction_date_key": date_key(day),
        "store_id": store_id,
        "product_id": WOMENS,
        "quantity": 1,
        "net_amount": None if amount is None else Decimal(amount),
        "data_source": "MAIN",
        "loaded_at": next_night,
        **changes,
    }


def make_customer(customer_id, first_purchase=None, **changes):
    return {
        "customer_id": customer_id,
        "first_purchase_date": first_purchase
        and date.fromisoformat(str(first_purchase)),
        "first_purchase_date_key": first_purchase and date_key(first_purchase),
        "data_source": "MAIN",
        **changes,
    }


def make_card(card_number, customer_id, valid_from="2019-01-01"):
    day = valid_from and date.fromisoformat(str(valid_from))
    return {"card_number": card_number, "customer_id": customer_id, "valid_from": day}


def raw_line(action, line):
    return ";".join(
        [action, *("" if line[c] is None else str(line[c]) for c in SALES_LINE_SCHEMA)]
    )


def make_feed_record(feed_id, text, file_name="sales_1.csv"):
    received = datetime(2020, 12, 2, tzinfo=UTC) + timedelta(minutes=feed_id)
    return {
        "feed_id": feed_id,
        "file_name": file_name,
        "received_at": received,
        "raw_line": text,
    }


def append_parquet_file(folder, table, rows):
    """Add a Parquet file of rows to a table's folder."""
    schema = pa.schema(
        {name: ARROW_TYPES[kind] for name, kind in SOURCE_SCHEMAS[table].items()}
    )
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(exist_ok=True)
    # Spark ignores names that start with an underscore, so a stream never sees half a file.
    unfinished = path / "_unfinished"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), unfinished)
    unfinished.rename(path / f"{next(_id_counter)}.parquet")


def write_tables(folder, **rows):
    """Write all source tables. Those not given are empty, or the default dimensions."""
    for table in SOURCE_SCHEMAS:
        append_parquet_file(folder, table, {**DEFAULT_ROWS, **rows}.get(table, []))
    return str(folder)


def generate_random_tables(seed, lines=3000, customers=260):
    """Rows crowded with boundary days, ties, nulls, repeats and unlisted keys."""
    rng = random.Random(seed)
    boundaries = [
        date(year, month, day) + timedelta(shift)
        for year in range(2016, 2021)
        for month, day in (
            (1, 1),
            (2, 1),
            (2, 28),
            (5, 18),
            (8, 1),
            (11, 8),
            (11, 15),
            (11, 20),
        )
        for shift in (-1, 0, 1)
    ]

    def mostly(usual, *odd):
        return usual if rng.random() < 0.85 else rng.choice(odd)

    def some_day():
        return rng.choice(boundaries if rng.random() < 0.6 else DAYS)

    ids = range(-1, customers)
    favourite_days = {i: [some_day() for _ in range(rng.randint(1, 7))] for i in ids}
    amounts = ["20.00", "19.99", "0.01", "10.00", "10.00", "45.50", "0.00"]
    amounts += ["-10.00", "-20.00", None]
    sales = []
    for _ in range(lines):
        buyer = 1 if rng.random() < 0.33 else rng.choice(ids)
        day = some_day() if buyer == 1 else rng.choice(favourite_days[buyer])
        store = rng.choice([WEB, "802", SHOP, SHOP, OTHER_SHOP, OUTLET])
        line = make_sale(
            buyer,
            day,
            rng.choice(amounts),
            mostly(store, FRANCHISE, "801 ", " 801", "a1", "A1", "999", "", None),
            transaction_id=rng.randrange(200 if buyer == 1 else 5),
            line_number=rng.randint(1, 60),
            customer_code=(
                buyer if rng.random() < 0.96 else rng.choice([None, rng.choice(ids)])
            ),
            product_id=mostly(rng.randint(1, 6), 7, 8, 9, 99, None),
            quantity=mostly(rng.randint(1, 3), -1, -1, -2, 0, None),
            data_source=mostly(
                "MAIN", "OUTLET", "EXCLUDE", "exclude", "EXCLUDE ", "", None
            ),
            transaction_date_key=date_key(day) if rng.random() < 0.98 else 20200230,
        )
        line["loaded_at"] += timedelta(
            hours=mostly(0, -100, 5, 23, 29, 173, 2000, 10_000)
        )
        sales.append(line)
    sales += rng.sample(sales, 60)
    sales += [
        {**s, "loaded_at": s["loaded_at"] + timedelta(9)} for s in rng.sample(sales, 60)
    ]

    master = []
    for i in rng.sample(ids, len(ids) - 15):
        first = mostly(
            min(favourite_days[i]), max(favourite_days[i]), date(1900, 1, 1), None
        )
        row = make_customer(
            i, first, data_source=mostly("MAIN", "LEGACY", "Main", "MAIN ", None)
        )
        row["first_purchase_date"] = mostly(first, some_day(), None)
        master.append(row)

    cards = [
        make_card(
            rng.choice([None, 0, *range(1, 120)]),
            mostly(rng.choice(ids), None, customers + 5),
            mostly(rng.choice(boundaries[:6]), None),
        )
        for _ in range(170)
    ]

    # Some records are corrupted on purpose, field by field.
    faults = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1,5",
        "1e3",
        "NaN",
        "٣",
        "-",
        "u",
    ]
    faults += ["1;2", "007", "-0", "9" * 9, "9" * 10, "9" * 17, "9" * 19]
    feed = []
    for feed_id in range(400):
        line = {
            **rng.choice(sales[:80]),
            "net_amount": rng.choice([*amounts, "7", "7.5"]),
        }
        line["transaction_id"] += mostly(0, 1000)
        fields = raw_line(rng.choice("UUD"), line).split(";")
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(faults)
        text = mostly(
            ";".join(fields), "", None, ";".join(fields[:-1]), ";".join(fields) + ";"
        )
        feed.append(make_feed_record(feed_id, text, f"sales_{feed_id // 100}.csv"))

    return {
        "fact_sales": sales,
        "dim_customer": master,
        "customer_cards": cards + cards[:5],
        "sales_feed": feed,
    }
