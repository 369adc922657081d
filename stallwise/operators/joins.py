"""Skew-aware joins that distribute hot keys across tasks by salting.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and only by their pre-join size. These joins count rows per key and salt hot keys instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stallwise.sources.literals import literal_table
from stallwise.sources.scratch import stage_and_measure

# Target rows per salt bucket. A key with more rows than this on either side is hot and is salted.
BLOCK_ROWS = 2_000

# Maximum number of hot keys to inline in the query plan. Larger sets are staged in a lookup table.
LISTED_HOT_KEYS = 5_000

# Bucket size multiplier for the join against the staged hot-key lookup table.
_COARSENING_FACTOR = 1_000

# Spark compares its broadcast threshold with compressed file sizes. Sizes measured here are
# uncompressed, so the threshold is scaled by this factor: 80 MB by default.
PLAIN_SIZE_FACTOR = 8

_SALT_COLUMNS = ["_left_block", "_right_block"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Parse the session's broadcast threshold, such as ``10MB`` or ``-1``, into bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _plan_salt_counts(
    left: DataFrame, right: DataFrame, keys: list[str], block_rows: int
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that adds each side's salt bucket count, or None if no key is hot."""
    max_buckets = lit(4 * get_shuffle_partitions(left.sparkSession))
    keys_df = left.select(*keys, lit(True).alias("_is_left")).unionByName(
        right.select(*keys, lit(False).alias("_is_left"))
    )
    key_counts_df = keys_df.groupBy(keys).agg(
        count_if("_is_left").alias("_left"), count_if(~col("_is_left")).alias("_right")
    )
    bucket_counts = [
        least(floor(col(side) / block_rows) + 1, max_buckets).alias(side)
        for side in ("_left", "_right")
    ]
    is_hot = greatest("_left", "_right") > block_rows
    hot_keys_df = key_counts_df.filter(is_hot).select(
        *keys, struct(*bucket_counts).alias("_blocks")
    )

    hot_keys = [
        row.asDict(recursive=True) for row in hot_keys_df.take(LISTED_HOT_KEYS + 1)
    ]
    if not hot_keys:
        return None
    if len(hot_keys) <= LISTED_HOT_KEYS:
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in hot_keys_df.dtypes
        )
        broadcast_df = broadcast(literal_table(left.sparkSession, hot_keys, schema))
        return lambda rows: rows.join(broadcast_df, keys, "left")
    lookup = Lookup(
        hot_keys_df.withColumnRenamed("_blocks", "_counts"),
        keys,
        block_rows * _COARSENING_FACTOR,
    )
    return lambda rows: lookup.attach(rows, "left").withColumnRenamed(
        "_counts", "_blocks"
    )


def _salt_and_replicate(
    df: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side."""
    columns = df.drop("_blocks").columns
    # Use a hash instead of a random number so that a retried task assigns the same salt. Including
    # the partition ID also spreads duplicate rows across buckets.
    row_hash = xxhash64(spark_partition_id(), *columns)
    bucket_count = col("_blocks")[side]
    other_bucket_count = col("_blocks")[other_side]
    salt = (
        when(reduce(or_, [col(key).isNull() for key in keys]), row_hash)
        .when(bucket_count > 1, pmod(row_hash, bucket_count))
        .otherwise(0)
    )
    other_salt = explode(sequence(lit(0), coalesce(other_bucket_count - 1, lit(0))))
    salt_cols = [salt.alias(f"{side}_block"), other_salt.alias(f"{other_side}_block")]
    return df.select(*columns, *salt_cols)


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], add_salt_counts: Callable | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides with their hot keys salted, along with the join keys to use."""
    if add_salt_counts is None:
        return left, right, keys
    left = _salt_and_replicate(add_salt_counts(left), keys, "_left", "_right")
    return (
        left,
        _salt_and_replicate(add_salt_counts(right), keys, "_right", "_left"),
        keys + _SALT_COLUMNS,
    )


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting keys that are skewed on either or both sides.

    Both sides are read twice, once to count their keys, so stage any input that is expensive.
    """
    keys = list(keys)
    left, right, keys = _salt_hot_keys(
        left, right, keys, _plan_salt_counts(left, right, keys, BLOCK_ROWS)
    )
    # Pin the partition count; otherwise AQE would coalesce buckets based on their pre-join size.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop(*_SALT_COLUMNS)


class Lookup:
    """A lookup table with few rows per key, for joining to fact data with skewed keys.

    The table is staged and its size measured. It is broadcast if
    ``spark.sql.autoBroadcastJoinThreshold`` allows; otherwise a shuffle join salts the hot keys.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], block_rows: int | None = None
    ) -> None:
        self.keys = list(keys)
        self.block_rows = block_rows or BLOCK_ROWS
        self.rows, size_bytes = stage_and_measure(rows)
        self.is_small = size_bytes <= PLAIN_SIZE_FACTOR * get_broadcast_threshold(
            rows.sparkSession
        )

    def attach(
        self,
        fact_df: DataFrame,
        how: str = "inner",
        names: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Rename the lookup's columns using the ``names`` mapping, then join it to ``fact_df``.

        ``how`` must be an inner, left, left semi or left anti join.
        """
        names = names or {}
        lookup_df = self.rows.toDF(
            *[names.get(name, name) for name in self.rows.columns]
        )
        keys = [names.get(key, key) for key in self.keys]
        if self.is_small:
            return fact_df.join(broadcast(lookup_df), keys, how)
        # Split only the fact side, so each fact row still finds all its matches in one bucket.
        add_salt_counts = _plan_salt_counts(
            fact_df, lookup_df.limit(0), keys, self.block_rows
        )
        fact_df, lookup_df, keys = _salt_hot_keys(
            fact_df, lookup_df, keys, add_salt_counts
        )
        return fact_df.join(lookup_df, keys, how).drop(*_SALT_COLUMNS)


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df`` to a single-use :class:`Lookup`."""
    return Lookup(lookup_df, keys).attach(fact_df, how)
