"""Generators for small tables with frequent edge-case values and key collisions.

All rows, including the corrupted payloads, are synthetic. Values are drawn from short lists so that
ties, duplicates, boundary values and join matches are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_message

NAN, INFINITY = float("nan"), float("inf")

CUSTOMERS = ["C0001"] * 5 + [
    "C0002",
    "C0003",
    "c0001",
    "C0001 ",
    "",
    "Ç🎁",
    "\uffff",
    "C" * 21,
]
PRODUCTS = ["P1"] * 4 + [
    "P2",
    "P2",
    "P3",
    "P4",
    "p1",
    "",
    "🎁",
    "\uffff",
    "P" * 21,
    None,
]
ORDER_IDS = [*(f"o{number}" for number in range(600)), "O1", "o1 ", "", "o" * 65]
QUANTITIES = [1] * 6 + [2, 5, 2**31 - 1]
PRICES = [10.0] * 6 + [5.0, 20.0, 20.0, 0.0, 1.005, 1.01, 9999999999.995, NAN, INFINITY]
TOTALS = [10.0] * 4 + [20.0, 2.675, 0.0, -5.0, 10.005, 1e10, NAN, -INFINITY, None]
MONEY = [*map(Decimal, ["10.00", "10.00", "20.00", "0.00", "-5.00", "1.01"]), None]
# The second date is the spring DST transition in the test session's time zone.
DAYS = [
    date(2025, 3, 8),
    date(2026, 3, 8),
    date(2025, 12, 31),
    date(2026, 5, 1),
    date(2026, 5, 4),
]
DAYS += [date(2026, 3, 23) + timedelta(weeks=weeks) for weeks in range(6)]
SECONDS = [0, 0, 30, 60, 60.000001, 900, 1860, 3600, 3660.000002, 5400, 79_000]
MALFORMED_PAYLOADS = [None, b"", b"\xff\xfe", b"{}", b"null"]
MALFORMED_PAYLOADS += [b'[{"order_id": "o1"}]', b'{"order_id": "o']
EDGE_CASE_PAYLOADS = [
    b'{"order_id": "o1", "customer_id": 7, "quantity": 1, "unit_price": 3, "gift": true}',
    b'{"order_id": "o2", "quantity": "2", "unit_price": "1.5", "tags": [], "box": {"a": null}}',
    b'{"ORDER_ID": "o3", "quantity": 2.5, "note": "first", "note": 2}',
]


def generate_dirty_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every table, violating any assumption its data contract does not guarantee."""
    rng = random.Random(seed)
    silver_rows = [_random_silver_row(rng, order_id) for order_id in ORDER_IDS[100:]]
    checkouts = [
        (
            f"k{n}",
            *_random_values(rng, [7, 12345, None], PRODUCTS, [0, 2, 2**31 - 1, None]),
            _random_timestamp(rng),
        )
        for n in range(60)
    ]
    categories = {"P1": "Garden", "P2": "Garden", "P3": "garden", "P4": None}
    categories |= {"🎁": "Toys", "": "Toys"}
    return {
        "order_messages": generate_dirty_messages(seed),
        "bronze_orders": _with_duplicates(
            rng, [_random_bronze_row(rng) for _ in range(700)] + [{}]
        ),
        "silver_orders": silver_rows,
        "checkouts": _with_duplicates(rng, checkouts),
        "product_catalog": [
            (p, f'"{p}", new', c, Decimal("19.99")) for p, c in categories.items()
        ],
        **_generate_warehouse_tables(rng, silver_rows),
    }


def generate_dirty_messages(seed: int = 0) -> list[dict]:
    """Generate out-of-order messages with tied arrival times and offset gaps."""
    rng = random.Random(seed)
    payloads = [_random_bronze_row(rng, ORDER_IDS[-250:]) for _ in range(900)]
    payloads += (MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS) * 3
    rng.shuffle(payloads)
    positions = [
        (partition, offset) for partition in range(3) for offset in range(-70, 270)
    ]
    return [
        make_message(
            offset,
            payload,
            msg_partition=partition,
            msg_key=rng.choice([b"a", b"b", b"\xff", None]) if partition else None,
            msg_ts=datetime(2026, 3, 8) + timedelta(minutes=50 * rng.randrange(60)),
        )
        for payload, (partition, offset) in zip(
            payloads, rng.sample(positions, len(payloads))
        )
    ]


def _random_values(rng: random.Random, *choices: list) -> list:
    return [rng.choice(values) for values in choices]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_timestamp(rng: random.Random) -> datetime | None:
    day, seconds = _random_values(rng, DAYS, SECONDS)
    timestamp = datetime(day.year, day.month, day.day, 2) + timedelta(seconds=seconds)
    return None if rng.random() < 0.08 else timestamp


def _random_silver_row(rng: random.Random, order_id: str) -> dict:
    order_ts = _random_timestamp(rng)
    columns = ("customer_id", "product_id", "quantity", "unit_price", "total_amount")
    row = dict(
        zip(
            columns,
            _random_values(rng, CUSTOMERS, PRODUCTS, QUANTITIES, PRICES, TOTALS),
        )
    )
    order_date = (
        order_ts.date()
        if order_ts and rng.random() < 0.85
        else rng.choice([*DAYS, None, None])
    )
    return {"order_id": order_id, **row, "order_ts": order_ts, "order_date": order_date}


def _random_bronze_row(rng: random.Random, order_ids: list[str] = ORDER_IDS) -> dict:
    row = _random_silver_row(rng, rng.choice(order_ids))
    if order_ts := row["order_ts"]:
        iso, day = order_ts.isoformat(), order_ts.date()
        ts_strings = [f"{iso}+00:00"] * 8 + [
            f"{iso}Z",
            f"{iso}-08:00",
            f"{iso}+05:30",
            f" {order_ts} ",
        ]
        row["order_ts"] = rng.choice(
            [*ts_strings, f"{day}", f"{day}T25:61:00", "2026-02-30", ""]
        )
    if rng.random() < 0.2:
        invalid_fields = [
            {"order_id": None},
            {"customer_id": None},
            {"quantity": 0},
            {"quantity": None},
        ]
        invalid_fields += [{"unit_price": -1.0}, {"unit_price": None}]
        row |= rng.choice(invalid_fields) | rng.choice(invalid_fields)
    return row


def _generate_warehouse_tables(
    rng: random.Random, silver_rows: list[dict]
) -> dict[str, list]:
    def build_dimension(members: list) -> list[tuple]:
        rows = members + rng.sample(members, 3)
        surrogate_keys = rng.sample(range(900), len(rows))
        return [(key, *member) for key, member in zip(surrogate_keys, rows)]

    def pick_foreign_key(dimension: list[tuple], *natural_key) -> int | None:
        matches = [
            row[0] for row in dimension if row[1 : 1 + len(natural_key)] == natural_key
        ]
        return rng.choice(
            matches if matches and rng.random() < 0.9 else [None, 999, dimension[0][0]]
        )

    calendar = [
        (d, d.day, d.month, (d.month + 2) // 3, d.year, d.weekday() > 4)
        for d in DAYS[:-1]
    ]
    dates = build_dimension([(None,) * 6, *calendar])
    customer_ids = dict.fromkeys(CUSTOMERS[:-2] + CUSTOMERS[-1:])
    customers = build_dimension(
        [(customer_id,) for customer_id in (None, "idle", *customer_ids)]
    )
    prices = (None, MONEY[0])
    products = build_dimension(
        [
            (product_id, price)
            for product_id in dict.fromkeys(PRODUCTS)
            for price in prices
        ]
    )
    facts = []
    for row in [
        _random_silver_row(rng, order_id) for order_id in ORDER_IDS[:100]
    ] + silver_rows[-250:]:
        price, total = (
            MONEY[0] if row[name] == 10 else rng.choice(MONEY)
            for name in ("unit_price", "total_amount")
        )
        foreign_keys = (
            pick_foreign_key(dates, row["order_date"]),
            pick_foreign_key(customers, row["customer_id"]),
            pick_foreign_key(products, row["product_id"]),
        )
        quantity = rng.choice([row["quantity"]] * 9 + [None])
        facts.append(
            (row["order_id"], *foreign_keys, quantity, price, total, row["order_ts"])
        )
    tables = dict(
        dim_customer=customers, dim_product=products, dim_date=dates, fact_sales=facts
    )
    return {f"wh_{name}": _with_duplicates(rng, rows) for name, rows in tables.items()}
