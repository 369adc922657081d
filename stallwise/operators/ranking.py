"""Running totals, ranks and medians over groups of any size, including a single global group.

A window shuffles each group to a single task. These operators range-partition the rows instead,
rank each partition independently, and add the totals of the preceding partitions as an offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, spark_partition_id

from stallwise.functions.measures import or_zero
from stallwise.operators.joins import join_lookup
from stallwise.sources.scratch import stage


def _sum_preceding(measure: Column | str, window: WindowSpec) -> Column:
    return or_zero(
        F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's sum over the group's preceding rows and over the whole group.

    The new columns are ``<name>_before`` and ``<name>_total``. ``order_by`` must be unique within
    a group, and the group columns must not be null.
    """
    # Stage to pin each row's partition ID; range boundaries are sampled and vary between runs.
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    staged_df = stage(
        partitioned_df.withColumns({"_slice": spark_partition_id(), "_all": lit(0)})
    )
    group_cols = group_cols or ["_all"]
    partition_keys = [*group_cols, "_slice"]

    # After aggregation, each group has at most one row per shuffle partition in this window.
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        staged_df.groupBy(partition_keys)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *partition_keys,
            *[
                _sum_preceding(name, group_window.orderBy("_slice")).alias(
                    f"{name}_before"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_totals = {
        f"{name}_before": col(f"{name}_before")
        + _sum_preceding(measure, partition_window)
        for name, measure in measures.items()
    }
    return (
        staged_df.join(offsets_df, partition_keys)
        .withColumns(running_totals)
        .drop("_slice", "_all")
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    row_number_col: str,
) -> DataFrame:
    """Add a 1-based ``row_number_col`` within each group, and its row count as ``group_size``."""
    cumulative_df = with_running_totals(df, group_cols, order_by, {"_rows": lit(1)})
    numbered_df = cumulative_df.withColumn(row_number_col, col("_rows_before") + 1)
    return numbered_df.withColumnRenamed("_rows_total", "group_size").drop(
        "_rows_before"
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each row as 1 plus the number of rows in its group with a greater, non-null value.

    Distinct values are ranked once and joined back, so large ties don't overload a single task.
    """
    df = stage(df)
    value_counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("_tied"))
    cumulative_df = with_running_totals(
        value_counts_df, group_cols, [desc(value_col)], {"_rows": col("_tied")}
    )
    ranks_df = cumulative_df.select(
        *group_cols, value_col, (col("_rows_before") + 1).alias(rank_col)
    )
    return join_lookup(df, ranks_df, [*group_cols, value_col]).select(
        *df.columns, rank_col
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median`` of a non-null ``value_col`` and row count (``group_size``).

    Avoids the built-in median, which holds all of a group's values in a single task's memory.
    """
    value_counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("_count"))
    cumulative_df = with_running_totals(
        value_counts_df, group_cols, [value_col], {"_rows": col("_count")}
    )
    rows_before = col("_rows_before")
    group_size = col("_rows_total")
    spans_midpoint = (2 * rows_before <= group_size) & (
        2 * (rows_before + col("_count")) >= group_size
    )
    return (
        cumulative_df.filter(spans_midpoint)
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"), F.max(group_size).alias("group_size"))
    )
