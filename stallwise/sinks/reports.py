"""Reports partitioned by run date, each made of one or more sheets.

A sheet is a Parquet table at ``<output>/<report>/run_date=<yyyyMMdd>/sheet=<name>``. A status
file next to the sheets is set to "published" only after all of them are complete, so partial
output from an interrupted run is never mistaken for a finished report.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stallwise.functions.days import format_date_key
from stallwise.session import run_concurrently
from stallwise.sinks.csv_files import write_csv
from stallwise.sinks.tables import overwrite_partitions, replace_table
from stallwise.sources.files import Location

# The sheet name used by single-sheet reports.
MAIN_SHEET = "Output"

_STATUS_FILE = "_STATUS"
_STATUS_WRITING = "writing"
_STATUS_PUBLISHED = "published"


def is_published(folder: Location) -> bool:
    return (folder / _STATUS_FILE).read_note() == _STATUS_PUBLISHED


@contextmanager
def publishing(folders: Iterable[Location]) -> Iterator[None]:
    """Unpublish the folders while the block writes to them, and mark them published on success."""
    status_files = [folder / _STATUS_FILE for folder in folders]
    for status_file in status_files:
        if status_file.exists():
            status_file.write_note(_STATUS_WRITING)
    yield
    for status_file in status_files:
        status_file.write_note(_STATUS_PUBLISHED)


@contextmanager
def _clear_unwritten_sheets(
    sheets: Sequence[Location], rows: DataFrame
) -> Iterator[None]:
    """Write an empty table to each sheet that the block's partitioned write of ``rows`` skipped.

    Every write generates new file names, so an unchanged listing means a sheet wasn't written.
    """
    old_files = [set(sheet.names()) for sheet in sheets]
    yield
    unwritten = [
        sheet for sheet, names in zip(sheets, old_files) if set(sheet.names()) == names
    ]
    empty_df = rows.drop("run_date", "sheet").limit(0)
    run_concurrently(
        rows.sparkSession,
        *[partial(replace_table, empty_df, sheet) for sheet in unwritten],
    )


class ReportFolder:
    """Reads and writes one report's output across all run dates."""

    def __init__(self, output_folder: Location, report_name: str) -> None:
        self.folder = output_folder / report_name
        self.csv_folder = output_folder / f"{report_name}_csv"

    def day_folder(self, day: date) -> Location:
        return self.folder / f"run_date={format_date_key(day)}"

    def csv_day_folder(self, day: date) -> Location:
        return self.csv_folder / f"run_date={format_date_key(day)}"

    def sheet_folder(self, day: date, sheet: str) -> Location:
        return self.day_folder(day) / f"sheet={sheet}"

    def is_published(self, day: date) -> bool:
        return is_published(self.day_folder(day))

    def publishing(self, days: Iterable[date]) -> AbstractContextManager[None]:
        return publishing(map(self.day_folder, days))

    def write_sheet(self, day: date, sheet: str, rows: DataFrame) -> DataFrame:
        """Overwrite one sheet and return it read back from storage."""
        return replace_table(rows, self.sheet_folder(day, sheet))

    def write_sheets(self, day: date, sheets: Sequence[str], rows: DataFrame) -> None:
        """Overwrite several of a day's sheets in one write. ``rows`` needs a ``sheet`` column."""
        with _clear_unwritten_sheets(
            [self.sheet_folder(day, sheet) for sheet in sheets], rows
        ):
            overwrite_partitions(rows, self.day_folder(day), "sheet")

    def write_days(self, days: Sequence[date], sheet: str, rows: DataFrame) -> None:
        """Overwrite a sheet for several days in one write. ``rows`` needs a ``run_date`` column."""
        rows = rows.filter(col("run_date").isin([format_date_key(day) for day in days]))
        # Rebalance to keep the file count per day low while still splitting large days over tasks.
        rows = rows.hint("rebalance", "run_date").withColumn("sheet", lit(sheet))
        with _clear_unwritten_sheets(
            [self.sheet_folder(day, sheet) for day in days], rows
        ):
            overwrite_partitions(rows, self.folder, "run_date", "sheet")

    def write_csv_copy(self, day: date, rows: DataFrame) -> None:
        """Overwrite the day's CSV export for spreadsheet users."""
        write_csv(rows, self.csv_day_folder(day))

    def read(
        self, days: Iterable[date], sheets: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the columns in ``schema`` from the given sheets, plus ``run_date`` and ``sheet``."""
        read_schema = (
            StructType(list(schema)).add("run_date", "string").add("sheet", "string")
        )
        reader = self.folder.spark.read.schema(read_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *[self.sheet_folder(day, sheet).path for day in days for sheet in sheets]
        )
