"""Small sample marketplace tables. All names, addresses and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tillstone.sources.schemas import SCHEMAS

# A tea shop dataset small enough to verify reports by hand. Each export is a list of CSV lines, header first.
CSV_EXPORTS = {
    "customers": [
        "customer_id,name,email,city,state,registration_date",
        "1,Ada Moss,ada@post.example,Oakford,Lowland,2024-12-31",
        "2,Bo Reed,none,Elmby,Upland,2025-01-01",
    ],
    "categories": ["category_id,category_name", "1,Tea", '2,"Pots, cups"', "3,Spoons"],
    "products": [
        "product_id,product_name,category_id,seller_id,price,stock_quantity",
        "11,Green tea,1,21,4.50,100",
        "12,Teapot,2,21,30,0",
    ],
    "sellers": [
        "seller_id,seller_name,city,rating,joining_date",
        "21,Kiln,Oakford,4.5,2023-06-01",
    ],
    "orders": [
        "order_id,customer_id,order_date,order_status",
        "501,1,2025-01-05,Delivered",
        "502,2,2025-01-20,Cancelled",
        "503,1,2025-02-27,Delivered",
    ],
    "order_items": [
        "order_id,product_id,quantity,price_at_purchase",
        "501,11,2,4.25",
        "501,12,1,30",
        "502,12,1,25",
        "503,11,4,4.50",
    ],
    "payments": [
        "payment_id,order_id,payment_method,amount,payment_status,payment_date",
        "901,501,Card,38.50,Success,2025-01-05",
        "902,502,Cash,n/a,Declined,2025-01-20",
        "903,503,Card,18,Success,2025-02-27",
    ],
}

TEXTS = [
    "Ada",
    "ada",
    " ADA ",
    "",
    " ",
    "Zoë",
    "Zoe\u0308",
    "ZOË",
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "😀",
]
EMAILS = [
    "a@x.example",
    " A@X.example",
    "b@x.example",
    "c@x.example",
    "no-at",
    "",
    "@",
    "two@@x",
    "end@",
    "a@b@c",
]
STATES = ["Delhi", "delhi", "Delhi ", "North", ""]
STATUSES = (
    ["Delivered"] * 6 + ["Cancelled"] * 2 + ["Pending", "Preparing", "Out for Delivery"]
)
STATUSES += ["delivered", "Canceled "]
DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 4, 28),
    date(2024, 12, 3),
]
DATES += [date(2024, 12, 4), date(2024, 12, 30), date(2025, 1, 1), date(2025, 1, 2)]
PRICES = [
    Decimal(text)
    for text in [
        "10",
        "10",
        "10",
        "0.01",
        "19.99",
        "250",
        "0",
        "-5",
        "9999999999999999.99",
    ]
]
QUANTITIES = [1, 1, 1, 1, 2, 2, 3, 0, -1, 2**31 - 1, -(2**31)]
AMOUNTS = ["10", "20.00", " 80 ", "-3.5", "0", "1.234", "1,250.00", "n/a", ""]
AMOUNTS += ["1e3", "+5", ".5", "5\n", "\t5", "9" * 17]
DATE_TEXTS = [
    "2024-01-01",
    "2024-01-07",
    "2024-01-08",
    " 2024-03-07 ",
    "2024-03-08",
    "2024-05-05",
    "2025-01-02",
]
DATE_TEXTS += [
    "2025-02-29",
    "0000-00-00",
    "31/01/2025",
    "2025-1-2",
    "2025-01-02T00:00",
    "2025",
    "",
]

ITEM_HEADER = "order_id,product_id,quantity,price_at_purchase"
HEADERS = [ITEM_HEADER, ' Quantity ,"ORDER_ID",product_id,price_at_purchase']
HEADERS += [f"{ITEM_HEADER},note", "order_id,quantity"]
HEADERS += [
    f"{ITEM_HEADER},Quantity",
    f"{ITEM_HEADER},x,x",
    'order_id,"product_id',
    "",
    "a b,c",
    "solo",
    "ÄB,äb",
]
HEADERS += [
    "order_id,customer_id,order_date,order_status",
    "customer_id,order_id,order_date,order_status",
    None,
]
FIELD_POOLS = [
    ["1", "-2", '"3"', "007", ""],
    ["1", " 4 ", "2147483648"],
    ["2147483647", "-2147483648", '""'],
]
FIELD_POOLS += [
    ["9223372036854775807", "1"],
    ["9223372036854775808", "1"],
    ["1.5", "2", "1.234"],
    ["2024-02-29", ""],
]
FIELD_POOLS += [
    ["2024-02-29", "1"],
    ["2023-02-29"],
    ['"a,""b"""', "x", 'st"ray', '"open', '"a"b', ' "a"', "1"],
    [""],
]


def write_empty_shop(output_dir):
    _write(output_dir, {name: [] for name in SCHEMAS})


def write_edge_case_shop(output_dir, seed=1):
    """Write tables with nulls and boundary values, using small ID ranges to produce duplicate and orphaned keys."""
    rng = random.Random(seed)

    def generate_rows(count, *pools):
        rows = [
            tuple(None if rng.random() < 0.08 else rng.choice(pool) for pool in pools)
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 6)

    order_ids = range(2**33, 2**33 + 40)
    product_ids = range(-1, 14)
    customer_ids = range(18)
    tables = {
        "categories": generate_rows(7, range(5), TEXTS),
        "sellers": generate_rows(
            12,
            range(7),
            TEXTS,
            TEXTS,
            [1.0, 5.0, 0.99, 5.1, float("nan"), float("inf")],
            DATES,
        ),
        "products": generate_rows(
            18, range(16), TEXTS, range(6), range(8), PRICES, QUANTITIES
        ),
        "customers": generate_rows(
            24,
            range(22),
            TEXTS[:8],
            EMAILS,
            TEXTS[:4],
            STATES,
            [*DATES, date(1970, 1, 1)],
        ),
        "orders": generate_rows(48, order_ids[:36], customer_ids, DATES, STATUSES),
        "order_items": generate_rows(300, order_ids, product_ids, QUANTITIES, PRICES),
        "payments": generate_rows(
            150,
            range(120),
            order_ids,
            TEXTS[:4],
            AMOUNTS,
            ["Success"] * 4 + ["success", "Declined", "Repaid"],
            DATE_TEXTS,
        ),
        "csv_lines": _generate_csv_lines(rng),
    }

    # The change feed spans the start of daylight saving time, and many updates share a timestamp.
    start = datetime(2026, 3, 8, 1, 30)
    timestamps = [
        start + timedelta(hours=hours, microseconds=micros)
        for hours in (-71, -70, 0, 1, 2)
        for micros in (0, 1)
    ]
    new_dates = [*DATES, date(2025, 1, 5), date(2025, 6, 1)]
    changed_orders = generate_rows(
        90, range(2**33 + 20, 2**33 + 55), customer_ids, new_dates, STATUSES[4:]
    )
    updates = [
        (update_id, rng.choice([1, 2, 5]), rng.choice(timestamps), *row)
        for update_id, row in enumerate(changed_orders)
    ]
    tables["order_updates"] = updates + rng.sample(updates, 20)

    for table in tables.values():
        rng.shuffle(table)
    _write(output_dir, tables)


def _generate_csv_lines(rng):
    lines = []
    for entity in ("order_items", "orders", "Orders"):
        for file_index, header in enumerate(HEADERS + HEADERS[:3] * 2):
            num_columns = (header or "").count(",") + 1
            pools = [
                rng.choice(FIELD_POOLS[: rng.choice([1, 3, 11])])
                for _ in range(num_columns)
            ]
            data_lines = [
                ",".join(map(rng.choice, pools))
                for _ in range(rng.choice([0, 6, 6, 6]))
            ]
            data_lines += (
                ["", header or "x", data_lines[0] + ",1"] if data_lines else []
            )
            numbered_lines = enumerate([header, *data_lines], start=1)
            lines += [
                (entity, f"file {file_index}.csv", line_no, text)
                for line_no, text in numbered_lines
                if text is not None
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _write(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), output_dir / f"shop_{name}.parquet"
        )
