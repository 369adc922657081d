"""Reads and idempotent writes for plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stallwise.sources.files import Location


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(lit(False))


def read_table(folder: Location, schema: StructType) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it doesn't exist."""
    if not folder.exists():
        return empty_dataframe(folder.spark, schema)
    return folder.spark.read.schema(schema).parquet(folder.path).select(schema.names)


def replace_table(rows: DataFrame, folder: Location) -> DataFrame:
    """Overwrite the table at ``folder`` with ``rows`` and return it read back from storage."""
    rows.write.mode("overwrite").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def overwrite_partitions(
    rows: DataFrame, folder: Location, *partition_columns: str
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
    writer.partitionBy(*partition_columns).parquet(folder.path)
