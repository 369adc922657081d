"""Deduplication by key and top-N selection per group.

Spark applies the per-group limit on the map side before the shuffle, so each task shuffles only a
few rows even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, with all of its columns."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def deduplicate_lines(snapshot: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate the lines of a single snapshot, returning ``line_id`` and ``columns``.

    Snapshot rows with the same line_id are exact duplicates, so filters can be applied first.
    """
    lines = snapshot.select("line_id", *columns)
    # An aggregation that spills sorts by its first key. distinct() could put any column first.
    return lines.groupBy(lines.columns).count().select(lines.columns)


def deduplicate_lines_for_join(snapshot: DataFrame) -> DataFrame:
    """Deduplicate a snapshot's lines, partitioned so that a join on line_id needs no shuffle."""
    return first_row_per_key(snapshot, ["line_id"], ["line_id"])


def latest_lines(loads: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each line in the hourly feed.

    Any column can change between loads, so filters must be applied after deduplication.
    """
    return first_row_per_key(loads, ["line_id"], [desc("loaded_at")])


def filter_latest_lines(
    loads: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Return ``line_id`` and ``columns`` for lines whose latest version matches ``condition``.

    Candidates are found using predicate pushdown. A later, non-matching version can supersede a
    candidate, so they are checked against a second scan of only line_id and loaded_at. That scan
    is limited to loads after the earliest candidate and to the candidates' id range.
    """
    candidates = loads.filter(condition)
    min_loaded_at = F.min("loaded_at").cast("string")
    first_load, min_id, max_id = candidates.agg(
        min_loaded_at, F.min("line_id"), F.max("line_id")
    ).first()
    latest_loads = (
        loads.filter(col("loaded_at") > lit(first_load).cast("timestamp_ntz"))
        .filter(col("line_id").between(min_id, max_id))
        .groupBy("line_id")
        .agg(F.max("loaded_at").alias("last_load"))
    )
    return (
        latest_lines(
            candidates.select("line_id", "loaded_at", struct(*columns).alias("line"))
        )
        .join(latest_loads, "line_id", "left")
        .filter(isnull("last_load") | (col("last_load") == col("loaded_at")))
        .select("line_id", "line.*")
    )
