"""Greedy selection under two quotas, without row-by-row processing.

Each pass resolves the rows whose outcome is certain and carries the rest forward, along with the
remaining capacity of their two groups. The number of passes is the length of the longest
dependency chain between rows, which is short unless the ordering is adversarial.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from stallwise.functions.measures import or_zero
from stallwise.operators.dedupe import top_n_per_group
from stallwise.operators.joins import Lookup
from stallwise.session import run_concurrently
from stallwise.sources.scratch import stage, stage_result

_CAPACITY_COLUMNS = ("_first_room", "_second_room")


@dataclass(frozen=True)
class Quota:
    """A cap of ``limit`` selected rows per combination of non-null values in ``columns``."""

    columns: Sequence[str]
    limit: int

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError(f"a quota must allow at least one row, not {self.limit}")

    def leaders(self, df: DataFrame, capacity: Column) -> DataFrame:
        """Return the rows that this quota alone would select, with their rank in ``_place``."""
        ranked_df = top_n_per_group(
            df, self.columns, ["_priority"], self.limit, "_place"
        )
        return ranked_df.filter(col("_place") <= capacity)


def _compute_quota_usage(
    other_top_df: DataFrame, quota: Quota, capacity_col: str
) -> Lookup:
    """Compute each group's capacity ``_taken`` in this pass and the ``_cutoff`` at which it fills.

    A row selected by the other quota can only be rejected if its group under this quota is full.
    So after as many such rows as the remaining capacity, the group is full whatever their outcome.
    """
    cutoff = F.max(when(col("_place") == col(capacity_col), col("_priority"))).alias(
        "_cutoff"
    )
    grouped = quota.leaders(other_top_df, col(capacity_col)).groupBy(*quota.columns)
    return Lookup(
        grouped.agg(count_if("_accepted").alias("_taken"), cutoff), quota.columns
    )


def _run_selection_pass(
    pending_df: DataFrame, first_quota: Quota, second_quota: Quota
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows, which rank within both quotas, and the rows still pending."""
    flagged_dfs = [
        quota.leaders(pending_df, col(capacity_col)).withColumn(
            "_leads", lit(capacity_col)
        )
        for quota, capacity_col in zip((first_quota, second_quota), _CAPACITY_COLUMNS)
    ]
    top_df = stage(
        reduce(DataFrame.union, flagged_dfs)
        .groupBy(pending_df.columns)
        .agg(
            collect_list("_leads").alias("_leads"), (count("*") == 2).alias("_accepted")
        )
    )
    first_top_df, second_top_df = (
        top_df.filter(array_contains("_leads", capacity_col))
        for capacity_col in _CAPACITY_COLUMNS
    )
    usage_lookups = run_concurrently(
        pending_df.sparkSession,
        lambda: _compute_quota_usage(second_top_df, first_quota, _CAPACITY_COLUMNS[0]),
        lambda: _compute_quota_usage(first_top_df, second_quota, _CAPACITY_COLUMNS[1]),
    )

    accepted_df = top_df.filter("_accepted").select(pending_df.columns)
    remaining_df = pending_df
    for usage, capacity_col in zip(usage_lookups, _CAPACITY_COLUMNS):
        remaining_df = (
            usage.attach(remaining_df, "left")
            .filter(isnull("_cutoff") | (col("_priority") <= col("_cutoff")))
            .withColumn(capacity_col, col(capacity_col) - or_zero("_taken"))
            .select(pending_df.columns)
        )
    return accepted_df, stage(
        remaining_df.join(accepted_df, "_priority", "left_anti").select(
            pending_df.columns
        )
    )


def iter_selection_passes(
    df: DataFrame, priority: Column, first_quota: Quota, second_quota: Quota
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted rows and the still-pending rows for each pass."""
    combined_quota = Quota(
        [*first_quota.columns, *second_quota.columns],
        min(first_quota.limit, second_quota.limit),
    )
    capacities = {
        name: lit(quota.limit).cast("long")
        for name, quota in zip(_CAPACITY_COLUMNS, (first_quota, second_quota))
    }
    candidates_df = combined_quota.leaders(
        df.withColumn("_priority", priority), lit(combined_quota.limit)
    )
    pending_df = stage(candidates_df.drop("_place").withColumns(capacities))
    while True:
        accepted_df, pending_df = _run_selection_pass(
            pending_df, first_quota, second_quota
        )
        yield accepted_df.select(df.columns), pending_df.select(df.columns)
        if pending_df.isEmpty():
            return


def select_within_quotas(
    df: DataFrame, priority: Column, first_quota: Quota, second_quota: Quota
) -> DataFrame:
    """Select rows greedily, accepting each one if both of its quotas have capacity left.

    Rows are considered in ascending order of ``priority``, which must be unique.
    """
    passes = iter_selection_passes(df, priority, first_quota, second_quota)
    return stage_result(
        lambda: reduce(DataFrame.union, [accepted_df for accepted_df, _ in passes])
    )
