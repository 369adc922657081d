"""Load raw CSV order export lines and quarantine the invalid ones.

Spark's CSV reader is permissive with malformed lines. This module instead splits each line with a
strict regex and validates field formats before casting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

from stallwise.sinks.tables import read_table
from stallwise.sources.schemas import SCHEMAS
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

# Export fields in file order. Each takes the type of the order line column with the same name.
EXPORT_FIELDS = (
    "order_id",
    "sku",
    "product_id",
    "product_name",
    "order_create_date",
    "unit_price",
    "paid_price",
    "voucher_code",
    "is_fulfilled",
)

_LINE_KEY = ["file_name", "line_no"]

# Matches a quoted or unquoted field and its comma, anchored to the end of the previous match.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'
_ORDER_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_PRICE_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_export_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed fields, or raw text and a ``reject_reason`` if invalid."""
    fields = regexp_extract_all(concat("raw_line", lit(",")), lit(_CSV_FIELD_PATTERN))
    is_full_match = array_join("fields", ",") == col("raw_line")
    split_lines = (
        raw_lines.filter(col("line_no") != 1)
        .withColumn("fields", fields)
        .select(
            *_LINE_KEY,
            "raw_line",
            ((size("fields") == len(EXPORT_FIELDS)) & is_full_match).alias("has_shape"),
            *[
                _unquote_field(get("fields", i)).alias(name)
                for i, name in enumerate(EXPORT_FIELDS)
            ],
        )
    )

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    typed_columns = {
        name: col(name).try_cast(SCHEMAS["trade_hourly"][name].dataType)
        for name in EXPORT_FIELDS
    }
    is_valid_timestamp = (
        col("order_create_date").rlike(_TIMESTAMP_PATTERN)
        & typed_columns["order_create_date"].isNotNull()
    )
    reject_reason = (
        when(is_false_or_null(col("has_shape")), "shape")
        .when(
            is_false_or_null(col("order_id").rlike(_ORDER_ID_PATTERN))
            | col("sku").isNull(),
            "key",
        )
        .when(is_false_or_null(is_valid_timestamp), "time")
        .when(
            ~col("unit_price").rlike(_PRICE_PATTERN)
            | ~col("paid_price").rlike(_PRICE_PATTERN),
            "amount",
        )
        .when(~col("is_fulfilled").isin("0", "1"), "flag")
    )
    is_valid = col("reject_reason").isNull()
    return split_lines.withColumn("reject_reason", reject_reason).select(
        *_LINE_KEY,
        *[when(is_valid, column).alias(name) for name, column in typed_columns.items()],
        "reject_reason",
        when(~is_valid, col("raw_line")).alias("raw_line"),
    )


def trade_export_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the order exports and return every line loaded or rejected so far.

    Valid rows go to ``order_exports/outcome=loaded``. Rejected lines go to
    ``order_exports/outcome=quarantine`` with their raw text and reject reason. A single write
    covers both partitions, so each line is parsed once. Lines that are already stored are
    skipped, so reloading a file is idempotent.
    """
    raw_lines = Warehouse(spark, data_dir).table("trade_export")
    folder = resolve_output_folder(spark, output_dir) / "order_exports"
    existing_keys = read_table(folder, raw_lines.select(_LINE_KEY).schema)
    parsed = parse_export_lines(raw_lines.join(existing_keys, _LINE_KEY, "left_anti"))
    outcome = when(col("reject_reason").isNull(), "loaded").otherwise("quarantine")
    parsed.withColumn("outcome", outcome).write.parquet(
        folder.path, "append", "outcome"
    )
    return read_table(folder, parsed.drop("raw_line").schema)
