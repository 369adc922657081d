"""Monthly GMV targets: attainment tracking and allocation of next month's targets."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    when,
)

from stallwise.clock import today
from stallwise.functions.days import DayRange, shift_month
from stallwise.functions.measures import (
    CENTS_TYPE,
    INTEGER_DECIMAL_TYPE,
    from_minor_units,
    to_scaled_integer,
    or_zero,
    safe_divide,
    divide_truncated,
)
from stallwise.functions.text import fill_name_columns
from stallwise.plans.targets.sales import (
    CATEGORY_LEVELS,
    sum_line_measures,
    filter_sales,
    sales_month,
    target_sales,
    target_window,
)
from stallwise.settings import TargetRule
from stallwise.sinks.tables import replace_table
from stallwise.sources.literals import collect_bounded, literal_table
from stallwise.sources.scratch import resolve_output_folder, stage
from stallwise.sources.warehouse import Warehouse

# Target dimensions, in the order they are applied during balancing.
_TARGET_DIMENSIONS = ("business_type", "cat1")

# Balancing collects one row per (category target, business type target) pair to the driver.
MAX_TARGET_PAIRS = 100_000


def _targets(warehouse: Warehouse, dimension: str, months: list[date]) -> DataFrame:
    """Return one dimension's monthly targets, with ``target_name`` aliased to ``dimension``."""
    targets = warehouse.table("gmv_targets").filter(
        (col("target_kind") == dimension)
        & col("target_name").isNotNull()
        & col("target_month").isin(months)
    )
    keys = [
        col("target_name").alias(dimension),
        col("target_month").alias("month_start"),
    ]
    return targets.groupBy(keys).agg(
        F.sum("gmv_target").cast(CENTS_TYPE).alias("gmv_target")
    )


def _next_month_targets(warehouse: Warehouse, dimension: str, as_of: date) -> DataFrame:
    targets = _targets(warehouse, dimension, [shift_month(as_of, 1)])
    return targets.filter(col("gmv_target") > 0).drop("month_start")


def _base_gmv(sales: DataFrame, *keys: str) -> DataFrame:
    totals = sales.groupBy(fill_name_columns(*keys)).agg(*sum_line_measures("gmv"))
    return totals.filter(col("gmv") > 0).withColumnRenamed("gmv", "base_gmv")


def category_target_attainment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Compare each category's monthly GMV with its target, projecting the month in progress.

    Every month in the target window is included from its first day. Categories with sales but
    no target, or a target but no sales, are also returned.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    date_range = target_window(as_of, rule)
    months = date_range.months()
    sales = filter_sales(
        warehouse.latest_snapshot(as_of), DayRange(months[0], date_range.last), rule
    )
    monthly_gmv = sales.groupBy("cat1", sales_month()).agg(*sum_line_measures("gmv"))

    gmv = col("gmv").cast("double")
    run_rate_gmv = gmv * len(DayRange.month(date_range.last)) / date_range.last.day
    projected_gmv = when(col("month_start") == months[-1], run_rate_gmv).otherwise(gmv)
    return (
        monthly_gmv.join(
            _targets(warehouse, "cat1", months), ["cat1", "month_start"], "full"
        )
        .withColumn("gmv", or_zero("gmv"))
        .withColumn("projected_gmv", projected_gmv)
        .withColumn("attainment", safe_divide("gmv", "gmv_target"))
        .withColumn("projected_attainment", safe_divide("projected_gmv", "gmv_target"))
    )


def category_target_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Allocate next month's top-level targets to category paths in proportion to their sales.

    Uses the largest remainder method: shares are rounded down to cents and the remaining cents
    go to the largest remainders, so allocations sum exactly to each target. A target with no
    sales is allocated in full to a row with null subcategories.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    path_gmv = _base_gmv(target_sales(warehouse, as_of, rule), *CATEGORY_LEVELS)
    path_targets = _next_month_targets(warehouse, "cat1", as_of).join(
        path_gmv, "cat1", "left"
    )

    category_window = Window.partitionBy("cat1")
    target_cents = to_scaled_integer("gmv_target", 2)
    weight = coalesce(
        to_scaled_integer("base_gmv", 6), lit(1).cast(INTEGER_DECIMAL_TYPE)
    )
    total_weight = F.sum(weight).over(category_window)
    shares = path_targets.withColumns(
        {
            "cents": divide_truncated(target_cents * weight, total_weight),
            "remainder": target_cents * weight % total_weight,
        }
    )
    remaining_cents = target_cents - F.sum("cents").over(category_window)
    remainder_rank = row_number().over(
        category_window.orderBy(desc("remainder"), "cat2", "cat3")
    )
    allocated = shares.select(
        *CATEGORY_LEVELS,
        or_zero("base_gmv").alias("base_gmv"),
        from_minor_units(
            col("cents") + (remainder_rank <= remaining_cents).cast("int")
        ).alias("allocated_gmv"),
    )
    table_folder = resolve_output_folder(spark, output_dir) / "allocated_targets"
    return replace_table(
        allocated, table_folder / f"target_month={shift_month(as_of, 1)}"
    )


def _fit_scaling_factors(blocks: list[Row], iterations: int) -> list[float]:
    """Compute each block's GMV scaling factor using iterative proportional fitting."""
    base_gmv = np.array([block.base_gmv for block in blocks], dtype=float)
    marginals = []
    for dimension in _TARGET_DIMENSIONS:
        group_index: dict[str | None, int] = {}
        group_ids = [
            group_index.setdefault(block[f"{dimension}_group"], len(group_index))
            for block in blocks
        ]
        targets = [block[f"{dimension}_target"] or 0 for block in blocks]
        marginals.append(
            (np.array(group_ids, dtype=int), np.array(targets, dtype=float))
        )

    factors = np.ones(len(blocks))
    for _ in range(iterations):
        for group_ids, targets in marginals:
            group_sums = np.bincount(group_ids, base_gmv * factors)[group_ids]
            factors *= np.where(targets > 0, targets / group_sums, 1.0)
    return factors.tolist()


def target_balancing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
    iterations: int = 20,
) -> DataFrame:
    """Allocate next month's targets to (category path, business type) cells.

    Starting from historical sales, each iteration scales the cells to their business type targets
    and then to their category targets. The two may conflict, so only category targets are
    guaranteed to be met. Cells that share both targets get the same scaling factor, so fitting
    runs on one aggregate per target pair and its input does not grow with sales volume.
    """
    as_of = as_of or today()
    warehouse = Warehouse(spark, data_dir)
    cells = _base_gmv(
        target_sales(warehouse, as_of, rule), *CATEGORY_LEVELS, "business_type"
    )
    output_columns = cells.columns
    for dimension in _TARGET_DIMENSIONS:
        targets = _next_month_targets(warehouse, dimension, as_of).select(
            dimension,
            col(dimension).alias(f"{dimension}_group"),
            col("gmv_target").alias(f"{dimension}_target"),
        )
        cells = cells.join(targets, dimension, "left")
    cells = stage(cells)

    group_keys = [f"{dimension}_group" for dimension in _TARGET_DIMENSIONS]
    block_totals = cells.groupBy(
        *group_keys, *[f"{dimension}_target" for dimension in _TARGET_DIMENSIONS]
    ).agg(F.sum("base_gmv").alias("base_gmv"))
    blocks = collect_bounded(block_totals, MAX_TARGET_PAIRS, "pairs of targets")
    factor_rows = [
        {"block": [block[key] for key in group_keys], "factor": factor}
        for block, factor in zip(blocks, _fit_scaling_factors(blocks, iterations))
    ]
    factors = literal_table(spark, factor_rows, "block array<string>, factor double")
    return (
        cells.withColumn("block", array(*group_keys))
        .join(broadcast(factors), "block")
        .select(
            *output_columns, (col("base_gmv") * col("factor")).alias("balanced_gmv")
        )
    )
