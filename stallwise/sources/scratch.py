"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result that is read more than once, or that ends a step of a loop, is written there as Parquet.
That cuts its lineage, survives the loss of any executor, and tells the planner its true size.
Every table gets a new folder with a random name, and only such folders are ever removed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.files import Location

_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_staged_locations: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_folder(spark: SparkSession) -> Location:
    """Return the shared checkpoint directory. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stallwise-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir``, or if unset, a scratch directory deleted on application exit."""
    if output_dir:
        return Location(spark, output_dir)
    folder = get_scratch_folder(spark) / f"stallwise-output-{uuid.uuid4().hex}"
    file_system, path = folder.resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _write_staging_table(rows: DataFrame, **options: str) -> tuple[DataFrame, Location]:
    spark = rows.sparkSession
    folder = get_scratch_folder(spark) / f"stallwise-stage-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").options(**options).parquet(folder.path)
    scoped_locations = _staged_locations.get()
    if scoped_locations is None:
        file_system, path = folder.resolve()
        file_system.deleteOnExit(path)
    else:
        scoped_locations.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a new staging table, kept by default until the application exits."""
    return _write_staging_table(rows)[0]


def stage_and_measure(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` like :func:`stage`, and also return the table's size in bytes.

    Compression and dictionary encoding are disabled, as they can understate the size by 1000x.
    """
    staged_df, folder = _write_staging_table(rows, **_UNCOMPRESSED_WRITE_OPTIONS)
    return staged_df, folder.size()


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete tables staged in the block on exit, so long-running streams don't accumulate them."""
    folders: list[Location] = []
    token = _staged_locations.set(folders)
    try:
        yield
    finally:
        _staged_locations.reset(token)
        for folder in folders:
            file_system, path = folder.resolve()
            file_system.delete(path, True)


def stage_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then delete its intermediate staging tables."""
    outer_context = copy_context()
    with short_lived_stages():
        return outer_context.run(stage, compute())
