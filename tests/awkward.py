"""Generate a small retail dataset covering the edge cases that the schemas allow.

All names, addresses and malformed values are synthetic. Values are drawn from short lists so that
ties, zero totals and boundary timestamps are common. The data is skewed: one customer, one product and one
order each account for a large share of the rows.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import utc_timestamp
from tillroll.schema import CATEGORIES, RETURN_REASONS, SEGMENTS

CUSTOMER_IDS = [-3, 0, *range(1, 58), 2**62]
PRODUCT_IDS = [-1, *range(1, 24), 2**40]
STREAMING_ORDER_IDS = [1, 2, *range(9_001, 9_061)]
UNKNOWN_ID = 777_777

COUNTRIES = ["US"] * 6 + ["UK"] * 3 + ["us", " UK", "UK ", "", "UK"]
SEGMENT_LABELS = [*SEGMENTS, *SEGMENTS, "Retail", ""]
CATEGORY_LABELS = [*CATEGORIES[:3]] * 3 + [
    *CATEGORIES,
    "books ",
    "Beauté",
    "Beauté",
    "",
    "\U0001f381",
    "Ａ",
]
STATUSES = ["completed"] * 12 + [
    "cancelled",
    "cancelled",
    "processing",
    "Completed",
    "",
]
REASONS = [*RETURN_REASONS, "damaged ", 'said "no"\nand left', ""]
NAMES = [
    "Ann Lee",
    " ann lee ",
    "Änn",
    "änn",
    "",
    "  ",
    'Tab\t"Quote"\nLine ',
    "ル" * 500,
]
PRICES = ["10.00"] * 4 + ["20.00", "20.00", "5.05", "0.01", "0.00", "-10.00", "999.99"]
QUANTITIES = [1] * 6 + [2, 2, 3, 0, -1, 40]
RAW_DATES = ["2024-01-15", "2024-02-29", "2022-03-05", "2023-12-31"] * 9 + [
    *(
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "0000-01-01",
        "2023-02-29",
        "2024-13-01",
        "2024-1-5",
    ),
    *(" 2024-01-15", "2024-01-15\n", "2024-01-15T00:00:00", "２０２４-01-15", ""),
]
RAW_AMOUNTS = [10.0, 20.0, 5.05, 1.005, -2.675, 0.004] * 5 + [
    *(float("nan"), float("inf"), float("-inf"), 1e12, 9999999999.995, 12345678.994),
]
MINUTE_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 10, 30, 60, 75, 90, 120, 150, 200)
]
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stored_tables = _generate_stored_tables(rng)
    return {
        **stored_tables,
        **_generate_staged_tables(rng, stored_tables),
        **_generate_feeds(rng),
    }


def _random_skewed_id(rng: Random, ids: list[int]) -> int:
    draw = rng.random()
    return ids[2] if draw < 0.33 else UNKNOWN_ID if draw > 0.97 else rng.choice(ids)


def _random_date(rng: Random) -> date | None:
    if rng.random() < 0.04:
        return None
    month_start = date(
        rng.choice([2021, 2022, 2022, 2023, 2023]),
        rng.choice([1, 1, 2, 3, 6, 7, 10, 12]),
        1,
    )
    return month_start + timedelta(days=rng.choice([0, 0, 1, 29, 30]))


def _random_timestamp(rng: Random) -> datetime:
    day_offset = timedelta(days=rng.choice([0, 0, 0, 1, 3, 3, 4, 9, 30, 31, 33, 34]))
    return (
        utc_timestamp("2024-03-08 22:30")
        + day_offset
        + rng.choice(MINUTE_OFFSETS)
        + rng.choice([0, 0, 0, 1]) * ONE_MICROSECOND
    )


def _random_line_item(rng: Random) -> tuple:
    product_ids = rng.choice([PRODUCT_IDS, PRODUCT_IDS[:6]])
    return (
        _random_skewed_id(rng, product_ids),
        rng.choice(QUANTITIES),
        rng.choice(PRICES),
    )


def _random_email(rng: Random) -> str:
    personal_email = f"person{rng.randrange(150)}@mail.test"
    return rng.choice(
        [personal_email] * 6 + ["n/a", "", " Desk@Firm.test", "desk@firm.test"]
    )


def _generate_stored_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    signup_dates = [
        None,
        date(2021, 1, 1),
        date(2021, 12, 2),
        date(2022, 1, 1),
        date(2022, 6, 30),
    ]
    orders = [
        (
            key,
            _random_skewed_id(rng, CUSTOMER_IDS),
            _random_date(rng),
            choice(STATUSES),
            choice(COUNTRIES),
        )
        for key in range(1, 501)
    ]
    line_items = [
        (order[0], *_random_line_item(rng))
        for order in orders
        for _ in range(choice([0, 1, 1, 1, 2, 3, 5, 12]))
    ]
    line_items += [
        (order_id, *_random_line_item(rng))
        for order_id in (7, 7, 7, 8, UNKNOWN_ID)
        for _ in range(150)
    ]
    for key, source_order in enumerate(
        [orders[6], *rng.choices(orders, k=15)], start=600
    ):
        orders.append((key, *source_order[1:]))
        copied_items = [
            (key, *item[1:]) for item in line_items if item[0] == source_order[0]
        ]
        line_items += copied_items + copied_items[: choice([0, 0, 2])]
    rng.shuffle(line_items)
    returned_orders = [
        choice([orders[6], choice(orders), choice(orders), (UNKNOWN_ID, 0, None)])
        for _ in range(160)
    ]
    return {
        "shop_customers": [
            (
                key,
                choice(NAMES),
                _random_email(rng),
                choice(COUNTRIES),
                choice(signup_dates),
                choice(SEGMENT_LABELS),
            )
            for key in CUSTOMER_IDS
        ],
        "shop_products": [
            (
                key,
                choice(NAMES),
                choice(CATEGORY_LABELS),
                choice(PRICES),
                choice(PRICES),
            )
            for key in PRODUCT_IDS
        ],
        "shop_orders": orders,
        "shop_order_items": [
            (key, *item) for key, item in enumerate(line_items, start=1)
        ],
        "shop_returns": [
            (
                key,
                order_id,
                choice(REASONS),
                choice(
                    [
                        None,
                        *[
                            order_date
                            and order_date + timedelta(choice([-1, 0, 5, 30, 31]))
                        ]
                        * 9,
                    ]
                ),
            )
            for key, (order_id, _, order_date, *_) in enumerate(
                returned_orders, start=1
            )
        ],
    }


def _inject_nulls(rng: Random, values: tuple) -> tuple:
    return tuple(None if rng.random() < 0.03 else value for value in values)


def _inject_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_staged_tables(
    rng: Random, stored_tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    choice = rng.choice
    id_pool = [*range(5, 45), *range(5_000, 5_020)]
    staged_tables = {
        "staged_customers": [
            (
                _random_skewed_id(rng, CUSTOMER_IDS),
                choice(NAMES),
                _random_email(rng),
                choice(COUNTRIES[:7]),
                choice(RAW_DATES),
                "retail",
            )
            for _ in range(200)
        ],
        "staged_products": [
            (
                _random_skewed_id(rng, PRODUCT_IDS),
                choice(NAMES),
                choice(CATEGORY_LABELS),
                choice(RAW_AMOUNTS),
                choice(RAW_AMOUNTS),
            )
            for _ in range(120)
        ],
        "staged_orders": [
            (
                _random_skewed_id(rng, id_pool),
                _random_skewed_id(rng, CUSTOMER_IDS),
                choice(RAW_DATES),
                choice(STATUSES),
                choice(COUNTRIES),
            )
            for _ in range(200)
        ],
        "staged_order_items": [
            (
                _random_skewed_id(rng, id_pool),
                _random_skewed_id(rng, id_pool),
                *_random_line_item(rng)[:2],
                choice(RAW_AMOUNTS),
            )
            for _ in range(200)
        ],
        "staged_returns": [
            (
                _random_skewed_id(rng, id_pool),
                _random_skewed_id(rng, STREAMING_ORDER_IDS),
                choice(REASONS),
                choice(RAW_DATES),
            )
            for _ in range(150)
        ],
    }
    staged_tables["staged_orders"] += [
        (order_id, customer_id, str(order_date or "2022-01-01"), status, country)
        for order_id, customer_id, order_date, status, country in stored_tables[
            "shop_orders"
        ][100:160]
    ]
    return {name: _to_change_records(rng, rows) for name, rows in staged_tables.items()}


def _to_change_records(rng: Random, rows: list[tuple]) -> list[tuple]:
    return _inject_duplicates(
        rng,
        [
            (key, _random_timestamp(rng), *_inject_nulls(rng, row))
            for key, row in enumerate(rows)
        ],
    )


def _generate_feeds(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_event(key: int, *values) -> tuple:
        event_time = _random_timestamp(rng)
        delay = choice(
            [timedelta(seconds=5)] * 6
            + [
                -ONE_MICROSECOND,
                timedelta(hours=48),
                timedelta(hours=48) + ONE_MICROSECOND,
            ]
        )
        return key, event_time + delay, *_inject_nulls(rng, (event_time, *values))

    statuses = ["processing"] * 6 + ["completed"] * 4 + ["cancelled", "Completed"]
    order_dates = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 4, 1)]
    order_events = [
        make_event(
            key,
            _random_skewed_id(rng, STREAMING_ORDER_IDS),
            _random_skewed_id(rng, CUSTOMER_IDS[:4]),
            choice(order_dates),
            choice(statuses),
            "US",
        )
        for key in range(360)
    ]
    item_events = [
        make_event(
            key, _random_skewed_id(rng, STREAMING_ORDER_IDS), *_random_line_item(rng)
        )
        for key in range(240)
    ]
    return {
        "order_feed": _inject_duplicates(rng, order_events),
        "order_item_feed": _inject_duplicates(rng, item_events),
    }
