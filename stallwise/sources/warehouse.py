"""Read the source tables with their declared schemas.

``data_dir`` is a directory containing each table as ``<name>.parquet``, either a single file or a
directory of files, optionally partitioned by ``ds``. It may also be ``catalog:<database>``, to
read tables of any format from the session catalog.

Reading with an explicit schema silently fills missing columns with nulls, so each table's columns
are validated when it is opened, before any job writes output.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallwise.clock import is_replay
from stallwise.functions.days import days_before, moment, format_date_key
from stallwise.sources.files import Location
from stallwise.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


class SourceError(ValueError):
    """Raised when a source table is missing or doesn't match its declared schema."""


@lru_cache(maxsize=256)
def _read_column_types(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> dict[str, str]:
    """Return column types, cached per file version. Untyped ``ds`` partition values are strings."""
    return ({"ds": "string"} if "/ds=" in path else {}) | dict(
        spark.read.parquet(path).dtypes
    )


def _validate_column_types(name: str, actual_types: dict[str, str]) -> None:
    errors = []
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{name} has no column {field.name}")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError("; ".join(errors))


class Warehouse:
    """Reader for the source tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self._is_catalog = self.data_dir.startswith(CATALOG_PREFIX)

    def table(self, name: str) -> DataFrame:
        """Read a full table. For a directory, validate only the first and last files by name."""
        self._require(name)
        if self._is_catalog:
            df = self.spark.table(self._identifier(name))
            _validate_column_types(name, dict(df.dtypes))
            return df.to(SCHEMAS[name])
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name).path)
        files = sorted(df.inputFiles())
        for path in map(unquote, {*files[:1], *files[-1:]}):
            _validate_column_types(
                name,
                _read_column_types(
                    self.spark, path, Location(self.spark, path).version()
                ),
            )
        return df

    def loads(self, as_of: date) -> DataFrame:
        """Read the hourly feed. In a replay, exclude rows loaded after the ``as_of`` date."""
        df = self.table("trade_hourly")
        cutoff = moment(as_of + timedelta(days=1))
        return df.filter(col("loaded_at") < cutoff) if is_replay(as_of) else df

    def traffic(self, as_of: date) -> DataFrame:
        """Read daily page views. In a replay, exclude dates after ``as_of``."""
        df = self.table("sku_traffic_daily")
        return (
            df.filter(col("ds") <= format_date_key(as_of)) if is_replay(as_of) else df
        )

    def snapshots(self, *days: date) -> DataFrame:
        """Read the end-of-day order line snapshots for ``days``. They may contain duplicates."""
        return self.table("trade_daily").filter(
            col("ds").isin([format_date_key(day) for day in days])
        )

    def latest_snapshot(self, as_of: date) -> DataFrame:
        """Read the latest snapshot available on ``as_of``, which is the previous day's."""
        return self.snapshots(days_before(as_of, 1))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up every new file."""
        self.check(name)
        # Loads can arrive arbitrarily late, so never skip a file because of its age.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._is_catalog:
            return reader.table(self._identifier(name)).to(SCHEMAS[name])
        # The file source requires a directory or a glob, so match a single file with a glob.
        location = self._location(
            f"{{{name}}}" if self._location(name).is_file() else name
        )
        return reader.schema(SCHEMAS[name]).parquet(location.path)

    def check(self, *names: str) -> None:
        """Raise :class:`SourceError` unless the tables have all declared columns and types."""
        self._require(*names)
        for name in names:
            self.table(name)

    def _identifier(self, name: str) -> str:
        return f"{self.data_dir.removeprefix(CATALOG_PREFIX)}.{name}"

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.data_dir) / f"{name}.parquet"

    def _exists(self, name: str) -> bool:
        if self._is_catalog:
            return self.spark.catalog.tableExists(self._identifier(name))
        return self._location(name).exists()

    def _require(self, *names: str) -> None:
        missing = [name for name in names if not self._exists(name)]
        if missing:
            raise SourceError(f"{self.data_dir} lacks {', '.join(missing)}")
