"""Dense aggregations that cover every period of a group or every level of a hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from stallwise.functions.measures import or_zero
from stallwise.sources.scratch import stage


def fill_with_zeros(
    df: DataFrame, group_cols: Sequence[str], period_col: str, period_generator: Column
) -> DataFrame:
    """Return one row per group for every period produced by ``period_generator``.

    ``df`` must have at most one row per group and period, which bounds the collected list size.
    All other columns must be numeric; nulls and missing rows are filled with 0.
    """
    measure_cols = [
        name for name in df.columns if name not in (*group_cols, period_col)
    ]
    entries = collect_list(struct(period_col, struct(*measure_cols)))
    grouped_df = df.groupBy(*group_cols).agg(
        map_from_entries(entries).alias("_by_period")
    )
    period_sums = try_element_at("_by_period", col(period_col))
    return (
        grouped_df.withColumn(period_col, period_generator)
        .select(*group_cols, period_col, period_sums.alias("_sums"))
        .select(
            *group_cols,
            period_col,
            *[or_zero(col("_sums")[name]).alias(name) for name in measure_cols],
        )
    )


def group_by_levels(
    df: DataFrame, hierarchy_cols: Sequence[str], levels: Sequence[int], level_col: str
) -> GroupedData:
    """Group by the first N ``hierarchy_cols`` for each N in ``levels``; deeper columns are null.

    The level is stored in ``level_col``. Unlike a rollup, level 0 has a row even for empty input.
    This relies on a placeholder row of nulls, so aggregate columns instead of counting rows.
    """
    exploded_df = df.withColumn(level_col, explode(lit(list(levels))))
    if 0 in levels:
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias(level_col)
        )
        exploded_df = exploded_df.unionByName(placeholder_df, allowMissingColumns=True)
    group_keys = [
        when(col(level_col) >= depth, col(column)).alias(column)
        for depth, column in enumerate(hierarchy_cols, start=1)
    ]
    return exploded_df.groupBy(level_col, *group_keys)


def with_level_totals(df: DataFrame, level_col: str, *columns: str) -> DataFrame:
    """Add a ``level_total`` struct with each column's sum over all rows at the same level.

    A window would shuffle an entire level to one task. The totals have only one row per level of
    a fixed hierarchy, so they are broadcast instead.
    """
    df = stage(df)
    totals = struct(*[F.sum(column).alias(column) for column in columns])
    return df.join(
        broadcast(df.groupBy(level_col).agg(totals.alias("level_total"))), level_col
    )
