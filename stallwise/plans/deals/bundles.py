"""Market basket analysis of SKUs that are frequently bought together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallwise.clock import today
from stallwise.functions.measures import safe_divide
from stallwise.operators.pairs import find_repeated_pairs
from stallwise.plans.deals.candidates import get_recent_sales
from stallwise.settings import DealRule
from stallwise.sources.scratch import stage
from stallwise.sources.warehouse import Warehouse


def deal_bundle_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: DealRule = DealRule(),
) -> DataFrame:
    """Find bundle candidates: SKU pairs that co-occur in at least two recent retail orders.

    Confidence is the fraction of one SKU's orders that also contain the other. ``lift`` is the
    ratio of the pair's order count to the count expected if the two were bought independently.
    """
    as_of = as_of or today()
    sales = get_recent_sales(Warehouse(spark, data_dir), as_of, rule)
    basket_items = stage(
        sales.select("order_id", "sku").distinct().toDF("basket", "item")
    )
    basket_count = basket_items.select("basket").distinct().count()
    pairs = find_repeated_pairs(basket_items).toDF(
        "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b"
    )
    return pairs.withColumns(
        {
            "confidence_ab": safe_divide("pair_orders", "orders_a"),
            "confidence_ba": safe_divide("pair_orders", "orders_b"),
            "lift": safe_divide("pair_orders", "orders_a")
            * safe_divide(lit(basket_count), "orders_b"),
        }
    )
