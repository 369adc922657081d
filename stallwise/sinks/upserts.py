"""Batch upserts into tables that remain readable by any Parquet reader.

A table stores only its current rows, partitioned by a numeric column. Each batch rewrites the
affected partitions and shuffles only the rows whose keys appear in the batch.

Overwriting multiple partitions isn't atomic, so a batch is first staged in ``<table>_pending``
and marked complete. It is then copied into the table, which is idempotent. If a run is
interrupted at any point, the next batch finishes any pending copy first.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stallwise.functions.days import to_date_key
from stallwise.functions.measures import total
from stallwise.sinks.tables import (
    empty_dataframe,
    read_table,
    overwrite_partitions,
    replace_table,
)
from stallwise.sources.files import Location
from stallwise.sources.scratch import stage

MergeFunction = Callable[[DataFrame], DataFrame]


class Partitioning(NamedTuple):
    """A partition column ``name`` and the ``number`` expression deriving it from a row's key."""

    name: str
    number: Column


def partition_by_day(column: str) -> Partitioning:
    """Partition a timestamp key by day, so a batch rewrites only the days it contains."""
    return Partitioning("day", to_date_key(column).try_cast("bigint"))


def partition_by_id_range(
    column: str, range_size: int, num_ranges: int = 1024
) -> Partitioning:
    """Range-partition increasing IDs. Partition numbers wrap around to cap the partition count."""
    return Partitioning(
        "id_range", pmod(expr(f"`{column}` div {range_size}"), lit(num_ranges))
    )


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition keys with no time ordering. Only small batches avoid rewriting all buckets."""
    return Partitioning("bucket", pmod(xxhash64(column), lit(num_buckets)))


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function that sums all non-key columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [total(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return merge


class UpsertTable:
    """A single-writer table that applies numbered batches of changes exactly once.

    ``merge`` reduces existing rows and changes with the same ``keys`` to the table's new rows, for
    example by keeping the latest or summing them. Keys must not be null, and the partitioning must
    not change over the table's lifetime.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        keys: Sequence[str],
        merge: MergeFunction,
        partitioning: Partitioning,
    ) -> None:
        self.folder = folder
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self.merge = merge
        self._part = partitioning.name
        self._number = coalesce(partitioning.number.cast("bigint"), lit(0))
        self._stored_schema = StructType(list(self.schema)).add(self._part, "long")
        self._pending = Location(folder.spark, f"{folder.path}_pending")

    def read(self) -> DataFrame:
        return read_table(self.folder, self._stored_schema).drop(self._part)

    def rows_for(self, changes: DataFrame) -> DataFrame:
        """Return existing rows matching the keys in ``changes``, reading only their partitions."""
        return self._split(changes, self._touched(changes))[0]

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply ``changes`` as batch ``batch_id``, which defaults to the next ID.

        Replaying the last applied batch, as after a stream restart, leaves the table unchanged.
        """
        last_applied = self.recover()
        batch_id = last_applied + 1 if batch_id is None else batch_id
        if batch_id < last_applied:
            raise ValueError(
                f"{self.folder.path} is at batch {last_applied} and can't take {batch_id}"
            )
        # Materialize replayed batches too: streaming state advances only when a batch is computed.
        changes = stage(self.merge(changes).to(self.schema))
        if batch_id > last_applied:
            self._prepare(changes, batch_id)
            self.recover()

    def recover(self) -> int:
        """Commit the pending batch unless already applied, and return the last applied batch ID."""
        applied_marker = self.folder / "_APPLIED"
        last_applied = int(applied_marker.read_note() or -1)
        batch_id, partitions = json.loads(
            (self._pending / "_COMPLETE").read_note() or "[-1, []]"
        )
        if batch_id <= last_applied:
            return last_applied
        partition_folders = {f"{self._part}={number}" for number in partitions}
        emptied_folders = partition_folders - set(self._pending.names())
        if emptied_folders != partition_folders:
            pending_df = read_table(self._pending, self._stored_schema)
            overwrite_partitions(pending_df, self.folder, self._part)
        for name in emptied_folders:
            replace_table(
                empty_dataframe(self.folder.spark, self.schema), self.folder / name
            )
        applied_marker.write_note(str(batch_id))
        return batch_id

    def _touched(self, changes: DataFrame) -> list[int]:
        """Collect the partition numbers affected by ``changes``, one per partition folder."""
        return [
            number for (number,) in changes.select(self._number).distinct().collect()
        ]

    def _split(self, changes: DataFrame, partitions: list[int]) -> list[DataFrame]:
        """Split the rows in ``partitions`` into those with a key in ``changes`` and the rest."""
        existing = read_table(self.folder, self._stored_schema)
        pruned = existing.filter(col(self._part).isin(partitions))
        keys_df = changes.select(self.keys).distinct()
        return [
            pruned.join(keys_df, self.keys, how).to(self.schema)
            for how in ("semi", "anti")
        ]

    def _prepare(self, changes: DataFrame, batch_id: int) -> None:
        partitions = self._touched(changes)
        matched, unmatched = self._split(changes, partitions)
        merged = self.merge(matched.union(changes)).to(self.schema)
        merged, unmatched = (
            df.withColumn(self._part, self._number) for df in (merged, unmatched)
        )
        pending_df = unmatched.union(merged.hint("rebalance", self._part))
        writer = pending_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "STATIC"
        )
        writer.partitionBy(self._part).parquet(self._pending.path)
        (self._pending / "_COMPLETE").write_note(json.dumps([batch_id, partitions]))
