"""Filter predicates shared across jobs. Rows with a null in a tested column never match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from stallwise.settings import APPROVED_STATUS


def is_retail() -> Column:
    return col("b2b") == 0


def is_fulfilled() -> Column:
    return col("is_fulfilled") == 1


def is_retail_sale() -> Column:
    return is_fulfilled() & is_retail()


def is_sellable() -> Column:
    """Check whether a product dimension row is visible, purchasable and in stock."""
    is_listed = (col("is_visible") == 1) & (col("is_purchasable") == 1)
    return is_listed & (col("stock_available") > 0)


def is_approved() -> Column:
    return col("sku_status") == APPROVED_STATUS


def has_valid_period() -> Column:
    """Check whether a campaign entry starts before it ends."""
    return col("starts_at") < col("ends_at")


def is_approved_for(master_campaign_id: int) -> Column:
    return is_approved() & (col("master_campaign_id") == master_campaign_id)
