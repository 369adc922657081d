"""Detect heavy hitters: key values that account for a large share of order lines."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    least,
    lit,
    spark_partition_id,
)

from stallwise.clock import today
from stallwise.sources.warehouse import Warehouse

KEY_COLUMNS = ("sku", "seller_name", "voucher_code")

# A sketch that tracks n items has a count error of at most _SKETCH_ERROR / n of the total rows.
_SKETCH_ERROR = 3.5

# Pre-merge the per-task sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def approx_frequent_values(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find the SKUs, sellers and vouchers that dominate order lines and skew the reports.

    Returns every value whose share of the latest snapshot's rows exceeds ``min_share``, and none
    whose share is below ``min_share - tolerance``. ``tolerance`` also bounds the count error.
    A single scan builds fixed-size frequent-item sketches, so the long tail of rare values is
    never shuffled.
    """
    as_of = as_of or today()
    if not 0 < tolerance < min_share:
        raise ValueError(f"tolerance must lie between 0 and min_share, not {tolerance}")
    max_error = tolerance / 2
    max_items_tracked = lit(math.ceil(_SKETCH_ERROR / max_error))
    top_k = least(lit(math.ceil(1 / (min_share - tolerance))), max_items_tracked)

    snapshot = Warehouse(spark, data_dir).latest_snapshot(as_of)
    key_values = snapshot.unpivot([], list(KEY_COLUMNS), "key_kind", "key_value")
    sketches = key_values.groupBy("key_kind", spark_partition_id() % _MERGE_GROUPS).agg(
        call_function(
            "approx_top_k_accumulate", col("key_value"), max_items_tracked
        ).alias("sketch"),
        count("*").alias("total_rows"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = sketches.groupBy("key_kind").agg(
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("frequent"),
        F.sum("total_rows").alias("total_rows"),
    )
    is_heavy_hitter = col("estimated_rows") >= (min_share - max_error) * col(
        "total_rows"
    )
    return frequent_items.select(
        "key_kind",
        inline("frequent").alias("key_value", "estimated_rows"),
        "total_rows",
    ).filter(col("key_value").isNotNull() & is_heavy_hitter)
