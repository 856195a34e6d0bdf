"""Builders for test extracts. All rows defined here are synthetic, including the malformed text."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from cartloom.sources.schemas import EXTRACT_COLUMNS

Record = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def at(timestamp: str | None) -> datetime.datetime | None:
    return datetime.datetime.fromisoformat(timestamp) if timestamp else None


def make_order(
    order_id: str,
    customer: str | None,
    purchased_at: str | None = "2017-06-01",
    **overrides,
) -> Record:
    """Build an order record, by default delivered and received in June 2017."""
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": "delivered",
        "order_purchase_timestamp": at(purchased_at),
        "received_at": at("2017-06-02"),
        **overrides,
    }


def make_order_item(
    order_id: str,
    line_number: int,
    product: str | None,
    price: str | None = "10.00",
    freight: str | None = "2.00",
    **overrides,
) -> Record:
    return {
        "order_id": order_id,
        "order_item_id": line_number,
        "product_id": product,
        "price": price and Decimal(price),
        "freight_value": freight and Decimal(freight),
        "received_at": at("2017-06-02"),
        **overrides,
    }


def to_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the schema of extract ``name``; missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in EXTRACT_COLUMNS[name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def write_extracts(output_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all extracts as Parquet; those not in ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in EXTRACT_COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_extracts(source_dir: Path, output_dir: Path) -> str:
    """Copy the extracts in ``source_dir`` to ``output_dir``, adding skew and edge-case rows."""
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        for name in EXTRACT_COLUMNS
    }
    _add_skew(tables)
    _add_dimension_edge_cases(tables)
    _add_sales_edge_cases(tables)
    return write_extracts(output_dir, **tables)


def _add_skew(tables: dict[str, list[Record]]) -> None:
    """Add two orders of over 512 products each and a customer who bought most of the catalogue."""
    state = tables["state_regions"][0]["state"]
    categories = [row["product_category_name"] for row in tables["category_mapping"]]
    existing_ids = [row["product_id"] for row in tables["raw_products"]]
    new_ids = [f"{i:032x}" for i in range(450)]
    tables["raw_products"] += [
        {"product_id": product_id, "product_category_name": categories[i % 2 * i % 7]}
        for i, product_id in enumerate(new_ids)
    ]
    baskets = {
        "wholesale-1": ("collector", "2017-03-01", existing_ids[5:] + new_ids[:400]),
        "wholesale-2": (
            "reseller",
            "2017-12-25",
            existing_ids[::2] + new_ids[20:] + new_ids[20:40],
        ),
        "wholesale-3": ("collector", "2018-05-01", existing_ids[:8]),
    }
    for order_id, (user_id, purchased_at, products) in baskets.items():
        customer = {
            "customer_id": order_id,
            "customer_unique_id": user_id,
            "customer_state": state,
        }
        tables["raw_customers"].append(customer)
        tables["raw_orders"].append(make_order(order_id, order_id, purchased_at))
        tables["raw_order_items"] += [
            make_order_item(order_id, *item) for item in enumerate(products, start=1)
        ]


def _add_dimension_edge_cases(tables: dict[str, list[Record]]) -> None:
    state = tables["state_regions"][1]["state"]
    tables["raw_customers"] += [
        {
            "customer_id": "anonymous",
            "customer_state": state,
            "customer_city": " \x00 são\x9f ",
        },
        {
            "customer_id": "padded",
            "customer_unique_id": "mover",
            "customer_state": f" {state}",
        },
        {"customer_id": "twin", "customer_unique_id": "mover", "customer_state": state},
    ]
    tables["raw_sellers"] += [
        {
            "seller_id": "shouting",
            "seller_city": "d'ÁGUA-sul 3B x😀y",
            "seller_state": "\tsp ",
        },
        {"seller_id": "blank", "seller_city": "", "seller_state": " "},
    ]
    tables["raw_products"].append(
        {
            "product_id": "misfit",
            "product_category_name": "unknown",
            "product_weight_g": "+7.000",
            "product_length_cm": "12\n",
            "product_height_cm": "1234567890",
            "product_width_cm": "١٢",
        }
    )


def _add_sales_edge_cases(tables: dict[str, list[Record]]) -> None:
    product_a, product_b = (row["product_id"] for row in tables["raw_products"][:2])
    dst_transition_dates = {
        "order_estimated_delivery_date": at("2017-10-14"),
        "order_delivered_customer_date": at("2017-10-15 00:30:00.25"),
    }
    tables["raw_orders"] += [
        make_order("undated", "anonymous", None, **dst_transition_dates),
        make_order("ancient", "padded", "2013-02-03 23:59:59"),
        make_order("eve", "padded", "2018-03-31 23:59:59"),
        make_order("eve-too", "twin", "2018-03-31"),
        make_order("cutoff", "twin", "2018-04-01", received_at=at("2019-01-01")),
        make_order("nobody's", None),
        make_order("misspelt", "twin", order_status="delivered "),
        make_order("unknown status", "twin", order_status=None),
    ]
    tables["raw_order_items"] += 2 * [
        make_order_item("undated", 1, product_a, price=None),
        make_order_item("undated", 2, "misfit", "0.00", "0.00"),
        make_order_item("ancient", 1, "never listed", freight=None),
        make_order_item("eve", 1, product_b),
        make_order_item("eve", 2, product_a, freight="-0.01"),
        make_order_item("eve", 3, None, received_at=at("2018-10-01")),
        make_order_item("eve-too", 1, product_a, "-30.00"),
        make_order_item("cutoff", 1, product_b),
        make_order_item("nobody's", 1, product_a),
        make_order_item("misspelt", 1, product_a),
        make_order_item("unknown status", 1, product_a),
        make_order_item(" eve\t", 1, product_a),
    ]
    tables["raw_reviews"] += [
        {
            "review_id": "r",
            "order_id": "eve",
            "review_score": score,
            "review_comment_message": text,
        }
        for score, text in [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (5, None),
            (None, 'x\r\n"y"\\'),
        ]
    ]
    tables["raw_payments"] += 2 * [
        {"order_id": "eve", "payment_sequential": 1, "payment_installments": 0}
    ]
