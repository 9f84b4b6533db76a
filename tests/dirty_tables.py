"""Synthetic job input tables with far more data quality issues than real data.

Columns have very low cardinality, so ties, duplicates, overlaps and reversions to earlier values
are common. The data is skewed: one customer accounts for a third of all rows.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

HOT_CUSTOMER = "walk-in"
HIGH_DATE = datetime(9999, 12, 31, 23, 59, 59)

TEXT = pa.string()
FLAG = pa.bool_()
ID = pa.int64()
TIME = pa.timestamp("us")
INSTANT = pa.timestamp("us", "UTC")
BOX = pa.struct([(name, pa.int32()) for name in ("length_cm", "width_cm", "height_cm")])

# Includes the timestamps that the jobs query and one that falls in a US daylight saving gap.
TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:30:00",
        "2023-01-01 00:00:00",
        "2023-02-01 00:00:00",
        "2023-02-01 00:00:00.000001",
        "2023-06-15 12:30:45",
        "2023-11-05 01:30:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-02-29 08:00:00",
        "2024-03-06 02:00:00",
        "2024-03-07 02:00:00",
        "2024-03-10 02:30:00",
        "2024-04-01 00:00:00",
        "2024-06-30 23:00:00",
        "2024-07-01 00:00:00",
        "2024-07-01 02:00:00",
        "2031-05-05 05:05:05",
    )
]
LOADS = [datetime(2024, 7, day, 2) for day in (2, 3, 4)]
RAW_TIMES = [
    None,
    "2024-03-10 02:30:00",
    "2024-06-30 23:59:59",
    "2024-02-29 00:00:00",
    "0001-01-01 00:00:00",
    "2023-02-29 00:00:00",
    "2024-06-30 24:00:00",
    "2024-06-30T10:00:00",
    "2024-06-30 10:00:00\n",
    "",
]
# Sampling is heavily weighted towards the first value of each column.
ATTRIBUTES = {
    "customer_name": (TEXT, ["Zoë", "Zoe\u0308", "ZOË ", "\uff3a", "\U0001d419", None]),
    "address": (TEXT, ["1 High St", '2 "Low"\nRd', "", None]),
    "city": (TEXT, ["Gießen", "GIESSEN", None]),
    "state": (TEXT, ["AA", "BB", "aa", "UNKNOWN", None]),
    "zip_code": (TEXT, ["00001", None]),
    "email": (TEXT, [None, "", "No-Email@none.invalid", "a@b.invalid", "A @b.invalid"]),
}
CONTACT = {
    "address": ATTRIBUTES["address"],
    "phone_number": (TEXT, ["+999 000000000000", "+999 1", "a@b.invalid", None]),
    "email": (TEXT, [None, "", "c@d.invalid"]),
}
TERMS = {
    "plan_code": (TEXT, ["basic", "UNKNOWN", None]),
    "seats": (pa.int32(), [1, 2**31 - 1, -3, None]),
    "monthly_fee": (pa.decimal128(10, 2), [Decimal("9.90"), None]),
    "auto_renew": (FLAG, [True, False, None]),
}
PRODUCT = {
    "product_name": (TEXT, ["bolt", "Bolt", None]),
    "category": (TEXT, ["parts", None]),
    "list_price": (pa.decimal128(10, 2), [Decimal("1.50"), None]),
    "weight_kg": (pa.float64(), [float("nan"), 0.0, -0.0, None]),
    "tags": (pa.list_(TEXT), [["a", None], [None, "a"], [], None]),
    "box": (BOX, [(None, None, None), (1, 2, None), None]),
    "description": (TEXT, ["plain", "revised", None]),
}


def write_tables(output_dir: Path, rows: int, seed: int = 0) -> Path:
    """Write every input table, with about ``rows`` rows each, and return ``output_dir``."""
    for name, columns in _build_tables(_ColumnGenerator(Random(seed), rows)).items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return output_dir


def _build_tables(gen: _ColumnGenerator) -> dict:
    def make_customers() -> dict:
        return {"customer_id": gen.customer_ids(), **gen.attributes(ATTRIBUTES)}

    def make_subscriptions() -> dict:
        keys = {
            "customer_id": gen.customer_ids(),
            "product_id": gen.any_of(ID, [1, 1, 2]),
        }
        return {**keys, **gen.attributes(TERMS)}

    def make_contacts() -> dict:
        return {"customer_id": gen.customer_ids(), **gen.attributes(CONTACT)}

    ids = pa.array(range(gen.rows), ID)
    amounts = [Decimal("19.99"), Decimal("-5.00"), Decimal("9999999999.99"), None]
    snapshots = {
        "product_id": gen.any_of(ID, range(gen.rows // 8 + 1)),
        **gen.attributes(PRODUCT),
        "snapshot_at": gen.any_of(TIME, TIMES[-6:-1]),
    }
    return {
        "stg_customers": {**make_customers(), "last_updated_at": gen.times()},
        "dim_customers": {
            **make_customers(),
            **gen.validity("valid_from", "valid_to", "is_current"),
        },
        "customer_feed": {
            **make_customers(),
            "last_updated_at": gen.any_of(TIME, [None, *TIMES[-6:]]),
            "loaded_at": gen.any_of(TIME, LOADS),
        },
        "raw_customers": {
            "row_id": ids,
            "customer_id": gen.customer_ids(None),
            **gen.attributes(ATTRIBUTES),
            "last_updated_at": gen.any_of(TEXT, RAW_TIMES),
        },
        "stg_contacts": _first_rows(
            pa.table(make_contacts()), ["customer_id"], repeated=False
        ),
        "dim_contacts": {
            **make_contacts(),
            **gen.validity("valid_from", "valid_to", "is_active", INSTANT, HIGH_DATE),
        },
        "stg_subscriptions": {
            **make_subscriptions(),
            "source_system": gen.any_of(TEXT, ["web", "phone"]),
            "is_current": gen.any_of(FLAG, [True, False, None]),
            "last_updated_at": gen.times(),
        },
        "dim_subscriptions": {
            **make_subscriptions(),
            "billing_ref": gen.any_of(TEXT, ["ref", None]),
            **gen.validity("effective_from", "effective_to", "is_current"),
        },
        "product_snapshots": _first_rows(
            pa.table(snapshots), ["product_id", "snapshot_at"], repeated=True
        ),
        "customer_orders": {
            "order_id": ids,
            "customer_id": gen.customer_ids(None),
            "product_id": gen.any_of(ID, [1, 2, 3, None]),
            "ordered_at": gen.times(),
            "amount": gen.any_of(pa.decimal128(12, 2), amounts),
        },
        "customer_changes": {
            "change_id": ids,
            **make_customers(),
            "last_updated_at": gen.any_of(TIME, [None, *TIMES[-3:]]),
            "loaded_at": gen.any_of(TIME, LOADS),
            "__deleted": gen.any_of(FLAG, [True, False, None]),
        },
    }


class _ColumnGenerator:
    """Generates random columns of a fixed length."""

    def __init__(self, rng: Random, rows: int):
        self.random = rng
        self.rows = rows

    def any_of(self, dtype: pa.DataType, values) -> pa.Array:
        return pa.array(self.random.choices(values, k=self.rows), dtype)

    def times(self, dtype: pa.DataType = TIME) -> pa.Array:
        return self.any_of(dtype, [None, *TIMES])

    def customer_ids(self, *extra_ids) -> pa.Array:
        ids = [f"c{i}" for i in range(self.rows // 5)] + [
            "C1",
            "c1 ",
            "",
            *extra_ids * 5,
        ]
        return self.any_of(TEXT, ids * 2 + [HOT_CUSTOMER] * len(ids))

    def attributes(self, columns: dict) -> dict:
        return {
            name: self.any_of(dtype, values[:1] * 25 + values)
            for name, (dtype, values) in columns.items()
        }

    def validity(
        self, start: str, end: str, flag: str, dtype=TIME, high_date=None
    ) -> dict:
        return {
            start: self.times(dtype),
            end: self.any_of(dtype, [None, HIGH_DATE, *[high_date] * 6, *TIMES[4:]]),
            flag: self.any_of(FLAG, [True, True, False, False, False, None]),
        }


def _first_rows(table: pa.Table, keys: list[str], repeated: bool) -> pa.Table:
    """Return the first row per key, duplicated for each occurrence of the key if ``repeated``."""
    first_index: dict[tuple, int] = {}
    rows = enumerate(table.select(keys).to_pylist())
    indices = [
        first_index.setdefault(tuple(key.values()), index) for index, key in rows
    ]
    return table.take(
        pa.array(indices if repeated else sorted(first_index.values()), ID)
    )
