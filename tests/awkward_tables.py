"""Small versions of all input tables, with boundary values, nulls, unusual strings and hot keys.

All rows are synthetic test data, including the deliberately corrupted CSV records.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillmine.sources.purchase_csv import PURCHASE_COLUMNS

ITEM_BUNDLES = (
    ("Jeans", "Shirt", "Belt"),
    ("Dress", "Handbag"),
    ("Hat", "\U0001f9e3 Wrap", "\uff28at"),
)
EDGE_CASE_ITEMS = (
    "",
    " Hat",
    "hat",
    "B\xe9ret",
    "Be\u0301ret",
    "Unknown",
    "Socks, 3",
    'Belt 42"',
    "*",
)
AMOUNTS = (
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -40.0,
    50.0,
    80.0,
    100.0,
    200.0,
    500.0,
    1e3,
    2e3,
    3e3,
)
RATINGS = (None, nan, inf, 0.0, 3.0, 3.5, 4.0, 5.0, 7.5)
DATES = (
    *(
        None,
        "",
        "pending",
        "29-02-2024",
        "29-02-2025",
        "29-02-1500",
        "10-10-1582",
        "1-1-0000",
    ),
    *("2025-03-09", " 9-3-2025", "9-3-2025\n", "9-3-25", "\u0669-3-2025", "31-4-2024"),
)
PAYMENT_METHODS = (
    "Cash",
    "Cash",
    "Credit Card",
    "Credit Card",
    "Debit Card",
    "cash",
    "",
    None,
)
START_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)

PURCHASE_FIELDS = [
    ("row_id", pa.int64()),
    ("customer_id", pa.int64()),
    ("item", pa.string()),
    ("amount", pa.float64()),
    ("purchase_date", pa.string()),
    ("rating", pa.float64()),
    ("payment_method", pa.string()),
    ("will_return", pa.int32()),
    ("amount_stray", pa.float64()),
]


def build_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables, keyed by name."""
    rng = random.Random(seed)
    purchases = pa.Table.from_pylist(
        [_generate_purchase(rng, row_id) for row_id in range(-20, 680)],
        pa.schema(PURCHASE_FIELDS),
    )
    outlets = pa.Table.from_pylist(
        [_generate_purchase(rng, n) for n in range(200)], purchases.schema
    )
    return {
        "purchases": purchases,
        "purchase_feed": _generate_feed(rng),
        "outlet_purchases": outlets.drop_columns(
            ["purchase_date", "will_return", "amount_stray"]
        ),
        "basket_lines": _generate_receipts(rng),
        "csv_uploads": _generate_uploads(rng),
        "item_categories": pa.table(
            {
                "item": ["Jeans", "Dress", "Hat", ""],
                "category": ["Clothing"] * 2 + ["Footwear"] * 2,
            }
        ),
        "shop_visits": _generate_visits(rng),
        "store_days": _generate_store_days(rng),
    }


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table as one Parquet file, and return the data directory."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _maybe_edge_case(
    rng: random.Random, edge_cases: tuple, default, share: float = 0.25
):
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_purchase(rng: random.Random, row_id: int) -> dict:
    customer = _maybe_edge_case(
        rng, (1, 1, 1, 1, 1, None), rng.randrange(2, 130), share=0.4
    )
    item = rng.choice(ITEM_BUNDLES[(customer or 0) % len(ITEM_BUNDLES)])
    rating = rng.randrange(10, 51) / 10
    amount = round(rng.choice((rng.uniform(5, 190), rng.uniform(900, 4200))), 2)
    return {
        "row_id": row_id,
        "customer_id": customer,
        "item": (
            item
            if customer == 1
            else _maybe_edge_case(rng, (*EDGE_CASE_ITEMS, None), item, share=0.15)
        ),
        "amount": _maybe_edge_case(rng, AMOUNTS, amount),
        "purchase_date": _maybe_edge_case(
            rng, DATES, f"{rng.randint(1, 28)}-{rng.randint(1, 12)}-2025"
        ),
        "rating": _maybe_edge_case(rng, RATINGS, rating),
        "payment_method": rng.choice(PAYMENT_METHODS),
        "will_return": _maybe_edge_case(
            rng, (None, 2, -1), int(rng.uniform(0, 6) < rating), share=0.1
        ),
        "amount_stray": _maybe_edge_case(rng, (*AMOUNTS, amount), None),
    }


def _generate_feed(rng: random.Random) -> pa.Table:
    messages = []
    for message_id in rng.sample(range(1000), 300):
        message = _generate_purchase(
            rng, _maybe_edge_case(rng, (650,), rng.randrange(600, 800), share=0.3)
        )
        message["item"] = _maybe_edge_case(
            rng, ("Never sold",), message["item"], share=0.05
        )
        received_at = START_TIME + timedelta(hours=11 * rng.randrange(30))
        messages.append(
            {"message_id": message_id, "received_at": received_at, **message}
        )
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    metadata_fields = [
        ("message_id", pa.int64()),
        ("received_at", pa.timestamp("us", "UTC")),
    ]
    return pa.Table.from_pylist(messages, pa.schema(metadata_fields + PURCHASE_FIELDS))


def _generate_receipts(rng: random.Random) -> pa.Table:
    """Generate typical receipts, three large overlapping ones, and a long chain of linked items."""
    rare_items = [f"Rare {i}" for i in range(150)]
    lines = [(None, "Jeans"), (0, None), *[(1, "Hat")] * 400]
    for receipt_id in range(2, 420):
        lines += [
            (receipt_id, item) for item in rng.choices(rng.choice(ITEM_BUNDLES), k=3)
        ]
        lines.append(
            (receipt_id, rng.choice((*EDGE_CASE_ITEMS, *rare_items[:30], None)))
        )
    for receipt_id, size in ((500, 150), (501, 90), (502, 70)):
        lines += [
            (receipt_id, item) for item in (*rng.sample(rare_items, size), "Jeans")
        ]
    chain = rng.sample([f"Link {i}" for i in range(25)], 25)
    for i, pair in enumerate(zip(chain, chain[1:])):
        lines += [(600 + 2 * i + offset, item) for offset in (0, 1) for item in pair]
    rng.shuffle(lines)
    return pa.table(list(zip(*lines)), names=["transaction_id", "item"])


def _generate_uploads(rng: random.Random) -> pa.Table:
    csv_texts = [
        *(
            None,
            "",
            "\ufeff",
            "\r\n\n",
            "Review Rating",
            "a;b\n1;2\n",
            "NA,,null\n1,2,3\n",
        ),
        '\n\nReview Rating\n""\n \n4.\n.5e+1\n1e\n"4\n"\n-\nInfinity\n1d\n0x1',
        "Will_Return,Customer Reference ID\n2147483648,1\n+1,-0007\n1,9223372036854775808\n1.0,1",
        'Item Purchased,Till Note\r\n"two\r\n\r\nlines","say ""hi"", then go"\r\n\r\n,\r\n,,\r\n',
        'Item Purchased,Review Rating\r5" heel,3\r"a"b,4\r',
        'Customer Reference ID,Item Purchased\n1,5" heel\n2,"never closed\n3,Hat\n',
        "item,transaction_id\n" + "".join(f"Hat,{i}\n" for i in range(50)),
        "transaction_id,item,Item Purchased\n1,Hat,Cap\n01,Hat,Cap\n2,NA,Cap\n3,Hat,Cap,extra",
    ]
    for _ in range(14):
        columns = rng.sample(PURCHASE_COLUMNS, rng.randint(3, 8))
        buffer = io.StringIO()
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        writer = csv.writer(buffer, quoting=quoting, lineterminator="\r\n")
        writer.writerow(column.header for column in columns)
        for _ in range(rng.randint(0, 25)):
            row = _generate_purchase(rng, 0)
            fields = [
                _maybe_edge_case(rng, ("N/A", "$4", "4,5"), row[c.name], 0.05)
                for c in columns
            ]
            writer.writerow(
                _maybe_edge_case(rng, (fields[:2], [*fields, ""]), fields, share=0.1)
            )
        csv_texts.append(rng.choice(("", "\ufeff")) + buffer.getvalue())
    csv_texts.append(csv_texts[-1])
    return pa.table(
        {
            "upload_id": range(len(csv_texts)),
            "file_name": ["export.csv"] * len(csv_texts),
            "uploaded_at": [START_TIME] * len(csv_texts),
            "csv_text": csv_texts,
        }
    )


def _generate_visits(rng: random.Random) -> pa.Table:
    visits = []
    for visit_id in rng.sample(range(-100, 2000), 500):
        tier = rng.randrange(3)
        visit = {
            "channel": rng.choice(("mall", "Mall", "mall ", "street")),
            "time_of_day": rng.choice(("morning", "evening")),
            "weather": rng.choice(("", "\U0001f327", "\uff52ain", "sun")),
            "companion": rng.choice(("alone", "fianc\xe9", "friend")),
            "promotion": rng.choice(("none", "coupon")),
            "loyalty_tier": ("basic", "gold", "guest")[tier],
            "fitting_room": rng.choice(("yes", "no")),
            "card_colour": ("yellow", "white", "green")[tier],
            "store_code": _maybe_edge_case(
                rng, ("S00",), f"S{rng.randrange(40):02d}", share=0.35
            ),
            "currency": "USD",
            "outcome": _maybe_edge_case(
                rng, ("complained", "bought"), ("browsed", "bought", "Left")[tier]
            ),
        }
        visit_with_nulls = {
            name: _maybe_edge_case(rng, (None,), value, share=0.01)
            for name, value in visit.items()
        }
        visits.append({"visit_id": visit_id, **visit_with_nulls})
    return pa.Table.from_pylist(visits)


def _generate_store_days(rng: random.Random) -> pa.Table:
    labels = [rng.choice((0, 1)) for _ in range(80)]

    def generate_feature(effect_size: float) -> list:
        return [
            _maybe_edge_case(rng, (None, nan, inf), rng.gauss(effect_size * y, 1), 0.1)
            for y in labels
        ]

    hours = generate_feature(2)
    return pa.table(
        {
            "report_id": range(len(labels)),
            "store_name": ["Corner"] * len(labels),
            "report_date": [date(2025, 1, 1)] * len(labels),
            "manager_note": pa.nulls(len(labels), pa.string()),
            "footfall": pa.array(
                [rng.randrange(100) + 40 * y for y in labels], pa.int32()
            ),
            "staff_hours": hours,
            "promo_spend": [value and -value for value in hours],
            "discount_pct": [rng.random() if y else None for y in labels],
            "stock_gaps": pa.array([3] + [None] * (len(labels) - 1), pa.int32()),
            "mean_rating": generate_feature(0.5),
            "floor_area": generate_feature(0),
            "rain_mm": generate_feature(-1),
            "meter_reading": [4 * 10**15 + rng.randrange(4) + y for y in labels],
            "tax_rate": [0.07] * len(labels),
            "legacy_score": pa.nulls(len(labels), pa.float64()),
            "high_revenue": pa.array(
                [_maybe_edge_case(rng, (None,), y, 0.05) for y in labels], pa.int32()
            ),
        }
    )
