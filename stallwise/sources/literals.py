"""Pass small tables, such as calendars or fitted coefficients, between Python and query plans."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_struct_array(rows: Iterable[Mapping], schema: str) -> Column:
    """Return ``rows`` as a literal array of structs."""
    rows_json = json.dumps(list(rows), default=str)
    return from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed ``rows`` in the plan as a literal; ``createDataFrame`` would start Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows from a manually maintained table, raising if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows
