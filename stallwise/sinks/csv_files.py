"""CSV exports that round-trip quotes, line breaks, empty strings and nulls losslessly.

Nulls are written as empty fields and empty strings as ``""``. Embedded quotes are doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stallwise.sources.files import Location
from stallwise.sources.scratch import resolve_output_folder

_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Multiline CSV files are not splittable on read, so cap the number of records per file.
CSV_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def write_csv(rows: DataFrame, folder: Location) -> None:
    """Write ``rows`` with a header, overwriting the previous export."""
    rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder.path)


def write_csv_file(rows: DataFrame, order: Sequence[str], file: Location) -> None:
    """Write a single sorted CSV file with a header, overwriting any existing file.

    The write runs in a single task, so use it only for bounded tables meant for a spreadsheet.
    """
    staging_folder = resolve_output_folder(rows.sparkSession, None) / "csv"
    writer = rows.repartition(1).sortWithinPartitions(*order).write
    writer.options(**CSV_WRITE_OPTIONS | {"maxRecordsPerFile": "0"}).csv(
        staging_folder.path
    )
    (part_file,) = [name for name in staging_folder.names() if name.endswith(".csv")]
    (staging_folder / part_file).copy_to(file)


def read_csv(folder: Location, schema: StructType | str) -> DataFrame:
    """Read an export with an explicit schema, failing on a header mismatch or malformed value."""
    # Spark reads any string equal to nullValue as null, even when quoted. Use a sentinel that
    # never occurs in the data so that only unquoted empty fields become null.
    reader = folder.spark.read.schema(schema).options(
        **_DIALECT, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder.path, multiLine=True, enforceSchema=False, mode="FAILFAST")
