"""Factories for small source tables. Defaults model a typical sale; tests override as needed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stallwise.sources.schemas import DISCOUNT_COLUMNS, SCHEMAS

# As-of date shared by all test tables.
TODAY = date(2024, 3, 15)

_id_counter = count(1_000_000)


def make_order_line(**values) -> dict:
    """Build a fulfilled, full-price retail line with its own order ID in the latest snapshot."""
    line_id = values.get("line_id") or next(_id_counter)
    return {
        "line_id": line_id,
        "order_id": line_id,
        "buyer_id": 1,
        "sku": "S1",
        "product_id": "007",
        "product_name": "Lamp",
        "business_type": "Retail",
        "seller_name": "Shop",
        "cat1": "Home",
        "cat2": "Light",
        "cat3": "Lamps",
        "cat4": "Desk",
        "order_create_date": "2024-03-01 10:00",
        "fulfillment_create_date": "2024-03-01 12:00",
        **dict.fromkeys(["unit_price", "paid_price", "list_price", "gmv", "nmv"], 10),
        **dict.fromkeys(["promotion_amount", *DISCOUNT_COLUMNS], 0),
        "payment_method": "Card",
        **dict.fromkeys(["exchange_rate", "net_order", "net_item", "is_fulfilled"], 1),
        "b2b": 0,
        "ds": "20240314",
        "loaded_at": "2024-03-01 13:00",
        **values,
    }


def make_alert_line(**values) -> dict:
    """Build an order line sold at a 90% discount on the as-of date."""
    defaults = {
        "order_create_date": "2024-03-15 10:00",
        "loaded_at": "2024-03-15 11:00",
        "paid_price": 1,
        "voucher_discount": 9,
        "voucher_code": "SAVE",
    }
    return make_order_line(**defaults | values)


def product(sku: str = "S1", **values) -> dict:
    """Build a product dimension row for a sellable SKU."""
    availability = {"is_visible": 1, "is_purchasable": 1, "stock_available": 100}
    return {
        "sku": sku,
        "product_name": "Lamp",
        "cat1": "Home",
        **availability,
        **values,
    }


def views(
    sku: str | None = "S1", page_views: int | None = 10, ds: str = "20240314"
) -> dict:
    return {"sku": sku, "page_views": page_views, "ds": ds}


def make_campaign_entry(sku: str = "S1", **values) -> dict:
    """Build an approved entry for an active campaign under the current master campaign."""
    return {
        "sku": sku,
        "campaign_id": 1,
        "campaign_name": "Spring",
        "promo_price_minor": 800,
        "master_campaign_id": 10215,
        "sku_status": 2,
        "starts_at": "2024-03-10",
        "ends_at": "2024-03-20",
        **values,
    }


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    schema = to_arrow_schema(SCHEMAS[table_name])
    columns = [
        [_coerce_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_tables(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    assert set(rows) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)
