"""Run streaming queries with ``foreachBatch`` writers and resume them from checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from stallwise.session import STATE_STORE_CONF
from stallwise.sources.files import Location
from stallwise.sources.scratch import short_lived_stages

BatchWriter = Callable[[DataFrame, int], None]

# Starting a stream temporarily changes the session config, so streams must not start concurrently.
_stream_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, it processes all available input and stops."""

    files_per_batch: int | None = None
    # If set, the stream keeps running and polls for new files at this interval.
    poll_seconds: int | None = None


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregate collapses
    them before the shuffle. Each micro-batch has a single timestamp that is stable across replays.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    distinct_df = timestamped_df.groupBy(stream.columns).agg(is_new.alias("_is_new"))
    return distinct_df.filter("_is_new").drop("_is_new")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a stream starts."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start(
    stream: DataFrame, store: BatchWriter, checkpoint: Location, pace: Pace
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages():
            store(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    if pace.poll_seconds:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _stream_start_lock, _use_state_store_defaults(stream.sparkSession):
        return writer.start(checkpointLocation=checkpoint.path)


def run_streams(
    folder: Location, pace: Pace, **streams: tuple[DataFrame, BatchWriter]
) -> None:
    """Run the named streams concurrently until all terminate or one fails.

    Each stream calls its writer with ``(batch_df, batch_id)`` for every micro-batch and checkpoints
    under ``folder``. An interrupted batch is replayed with the same rows and ID, so the writer
    must be idempotent and overwrite the output of the earlier attempt.
    """
    with ExitStack() as cleanup:
        active_queries = []
        for name, (stream, write_batch) in streams.items():
            active_queries.append(
                _start(stream, write_batch, folder / "progress" / name, pace)
            )
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
