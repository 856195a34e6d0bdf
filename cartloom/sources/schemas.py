"""Explicit schemas for the marketplace's extracts. Schema inference is never used."""

from __future__ import annotations

EXTRACT_COLUMNS: dict[str, dict[str, str]] = {
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "decimal(10,2)",
        "freight_value": "decimal(10,2)",
        "received_at": "timestamp_ntz",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "string",
        "product_length_cm": "string",
        "product_height_cm": "string",
        "product_width_cm": "string",
        "product_photos_qty": "string",
    },
    "raw_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(10,2)",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "category_mapping": {
        "product_category_name": "string",
        "category_group_id": "bigint",
    },
    "category_groups": {
        "group_id": "bigint",
        "group_name": "string",
        "description": "string",
    },
    "state_regions": {
        "state": "string",
        "region_id": "bigint",
        "macro_region": "string",
    },
    "public_holidays": {"holiday_date": "date", "holiday_name": "string"},
}


def extract_schema(name: str) -> str:
    """Return the schema of the extract ``name`` as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in EXTRACT_COLUMNS[name].items()
    )
