"""Helpers for generating and writing synthetic test exports."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import RAW_TABLES, raw_schema

Rows = Sequence[Mapping[str, object]]

_DEFAULT_TIMESTAMPS = {"created_at": "2022-01-01 00:00:00"}


def write_exports(export_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every raw table as Parquet. Values may be strings, and missing values are null."""
    for name in RAW_TABLES:
        schema = to_arrow_schema(raw_schema(name))
        rows = [{**_DEFAULT_TIMESTAMPS, **row} for row in tables.get(name, ())]
        columns = [
            _to_arrow_array([row.get(field.name) for row in rows], field.type)
            for field in schema
        ]
        pq.write_table(pa.table(columns, schema=schema), export_dir / f"{name}.parquet")
    return str(export_dir)


def read_export(export_dir: str, name: str) -> list[dict]:
    """Read one exported table as a list of dicts."""
    return pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()


def make_rows(columns: str, *values: Sequence[object]) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables in which only the IDs and ``created_at`` are guaranteed to be set.

    About 10% of all other values are null, and a third of foreign keys reference one hot key.
    """
    rng = random.Random(seed)
    dates = [date(2021, 11, 20) + timedelta(days=19 * n) for n in range(64)]
    dates += [
        date(2023, 2, 28),
        date(2024, 2, 29),
        date(2023, 6, 1),
        date(2024, 6, 1),
    ] * 3
    hour_offsets = [
        0,
        1,
        168,
        169,
        24 * 61,
        24 * 183,
        24 * 274,
        24 * 400,
        -1,
        -24 * 300,
        -24 * 700,
    ]
    value_pools = {
        "order_id": [*range(1, 260), 2**40],
        "customer_id": range(1, 46),
        "product_id": range(1, 10),
        "category_id": range(1, 6),
        "employee_id": range(1, 8),
        "territory_id": range(1, 8),
        "line_number": range(1, 4),
        "currency_code": ["USD", "USD", "EUR", "EUR", "JPY", "eur", "USD "],
        "to_currency": ["USD", "EUR", "EUR", "JPY"],
        "exchange_rate": [
            "0",
            "-1",
            "0.000125",
            "0.88",
            "0.912345",
            "8",
            "40",
            "151.370001",
        ],
        "discount_pct": ["0", "0.05", "0.1234", "1"],
        "territory_type": ["Domestic", "Domestic", "International", "domestic"],
        "status": [
            "Shipped",
            "Shipped",
            "Processing",
            "Cancelled",
            " CANCELLED ",
            "shipped",
        ],
        # Synthetic contact details.
        "contact_email": [
            "none",
            " A0@x.example",
            *(f"a{n}@x.example" for n in range(40)),
        ],
        "phone": [
            "n/a",
            "555",
            "(555) 010000",
            *(f"555-0100-{n:02d}" for n in range(40)),
        ],
        "string": [
            "North",
            "north",
            "North ",
            "",
            'a "b", c',
            "a\\b",
            "a\r\nb",
            "é",
            "e\u0301",
        ],
        "integer": [-3, 0, 1, 1, 2, 5, 400],
        "decimal": [
            "0",
            "-23",
            "23",
            "23",
            "0.01",
            "41",
            "99.99",
            "1234.56",
            "98765432.1",
        ],
        "double": [0.0, 0.1, -2.5, 1e12],
        "boolean": [True, False],
        "date": [*dates, date(2014, 5, 5), date(2033, 5, 5)],
        "timestamp_ntz": [
            datetime(2024, 1, 1) + timedelta(hours=n) for n in hour_offsets
        ],
    }

    def generate_value(column: str, type_name: str) -> object:
        is_hot_key = column.endswith("_id") and rng.random() < 1 / 3
        return (
            1
            if is_hot_key
            else rng.choice(value_pools.get(column) or value_pools[type_name])
        )

    def generate_rows(
        name: str, ids: Sequence, required_columns: Sequence[str] = ()
    ) -> list[dict]:
        key_field, *other_fields = raw_schema(name)
        return [
            {key_field.name: row_id}
            | {
                field.name: generate_value(field.name, field.dataType.typeName())
                for field in other_fields
                if field.name in (*required_columns, "created_at") or rng.random() > 0.1
            }
            for row_id in ids
        ]

    def generate_with_duplicates(
        name: str, count: int, *required_columns: str
    ) -> list[dict]:
        rows = generate_rows(name, range(1, count + 1), required_columns)
        rows += rng.choices(rows, k=count // 10) + rows[:1] * (count // 2)
        return rng.sample(rows, len(rows))

    row_counts = {
        "raw_product_categories": 4,
        "raw_products": 8,
        "raw_territories": 6,
        "raw_employees": 6,
        "raw_customers": 40,
        "raw_exchange_rates": 400,
        "raw_sales_orders": 250,
    }
    return {
        name: generate_rows(name, range(1, size + 1))
        for name, size in row_counts.items()
    } | {
        "raw_currencies": generate_rows("raw_currencies", ["USD", "eur", "EUR", "JPY"]),
        "raw_sales_order_lines": generate_with_duplicates(
            "raw_sales_order_lines", 1500, "order_id", "line_number"
        ),
        "raw_order_updates": generate_with_duplicates(
            "raw_order_updates", 200, "order_id"
        ),
        "raw_customer_updates": generate_with_duplicates(
            "raw_customer_updates", 150, "customer_id"
        ),
    }


def _to_arrow_array(values: Sequence[object], column_type: pa.DataType) -> pa.Array:
    def to_string(value: object) -> str:
        return f"{value:f}" if isinstance(value, Decimal) else str(value)

    strings = [None if value is None else to_string(value) for value in values]
    return pa.array(strings, pa.string()).cast(column_type)
