"""Explicit schemas for the source tables. No job relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_INT = IntegerType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)

# The six discounts subtracted from unit_price to get paid_price.
DISCOUNT_COLUMNS = (
    "voucher_discount",
    "platform_discount",
    "seller_collectible_discount",
    "platform_collectible_discount",
    "cart_rule_discount",
    "bundle_discount",
)

_ORDER_LINE_TYPES = {
    "line_id": _LONG,
    "order_id": _LONG,
    "buyer_id": _LONG,
    "sku": _STRING,
    "product_id": _STRING,
    "product_name": _STRING,
    "business_type": _STRING,
    "seller_name": _STRING,
    "cat1": _STRING,
    "cat2": _STRING,
    "cat3": _STRING,
    "cat4": _STRING,
    "order_create_date": _TIMESTAMP,
    "fulfillment_create_date": _TIMESTAMP,
    "unit_price": _AMOUNT,
    "paid_price": _AMOUNT,
    "list_price": _AMOUNT,
    "promotion_amount": _AMOUNT,
    **dict.fromkeys(DISCOUNT_COLUMNS, _AMOUNT),
    "voucher_code": _STRING,
    "payment_method": _STRING,
    "gmv": _AMOUNT,
    "nmv": _AMOUNT,
    "exchange_rate": DecimalType(9, 4),
    "net_order": DecimalType(18, 4),
    "net_item": _AMOUNT,
    "is_fulfilled": _INT,
    "b2b": _INT,
}
ORDER_LINE_COLUMNS = tuple(_ORDER_LINE_TYPES)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "trade_daily": _build_schema(**_ORDER_LINE_TYPES, ds=_STRING),
    "trade_hourly": _build_schema(**_ORDER_LINE_TYPES, loaded_at=_TIMESTAMP),
    "sku_traffic_daily": _build_schema(sku=_STRING, page_views=_LONG, ds=_STRING),
    "sku_dim": _build_schema(
        sku=_STRING,
        product_name=_STRING,
        cat1=_STRING,
        is_visible=_INT,
        is_purchasable=_INT,
        stock_available=_LONG,
        updated_at=_TIMESTAMP,
    ),
    "campaign_sku_dim": _build_schema(
        sku=_STRING,
        campaign_id=_LONG,
        campaign_name=_STRING,
        promo_price_minor=_LONG,
        master_campaign_id=_LONG,
        sku_status=_INT,
        starts_at=_TIMESTAMP,
        ends_at=_TIMESTAMP,
    ),
    "trade_export": _build_schema(file_name=_STRING, line_no=_LONG, raw_line=_STRING),
    "gmv_targets": _build_schema(
        target_month=DateType(),
        target_kind=_STRING,
        target_name=_STRING,
        gmv_target=_AMOUNT,
    ),
    "score_weights": _build_schema(
        profile_name=_STRING, metric_name=_STRING, weight=DecimalType(9, 4)
    ),
    "discount_reviews": _build_schema(
        line_id=_LONG, reviewed_at=_TIMESTAMP, is_abuse=_INT, review_reason=_STRING
    ),
    "sku_stock_daily": _build_schema(sku=_STRING, opening_stock=_LONG, ds=_STRING),
}
