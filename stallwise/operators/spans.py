"""Gap-based sessionization of events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, pmod

from stallwise.functions.days import to_epoch_micros


def merge_spans(
    spans_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    count_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, summing ``count_col``.

    An event is a span with equal start and end timestamps, and the output can be merged again
    with later events. Spans that start in the same time bucket of length ``max_gap`` always merge
    and are pre-aggregated, so a key's window processes at most one row per bucket, regardless of
    how many events the key has.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(count_col).alias(count_col),
    ]
    start = to_epoch_micros(start_col)
    buckets_df = spans_df.groupBy(
        key, (start - pmod(start, gap_micros)).alias("_slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max(to_epoch_micros(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn("_follows_pause", start - prev_max_end > gap_micros)
        .withColumn("_run", count_if("_follows_pause").over(window))
        .groupBy(key, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
