"""Target report: monthly sales per category, with one sheet for each of the three category levels.

A row's month columns hold its own sales. Its totals cover all rows in the sheet with the same leaf
category name, regardless of parent, and the category mixes divide by the sum of those repeated
totals. Planners expect this behavior; ``category_leaf_totals`` shows where it overstates a
category, and ``category_rollup`` counts every path once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from stallwise.clock import today
from stallwise.functions.days import month_name, to_month_name
from stallwise.functions.measures import safe_divide, total
from stallwise.functions.text import clean_name, format_percent, format_thousands
from stallwise.operators.grids import group_by_levels, with_level_totals
from stallwise.plans.targets.sales import (
    MEASURE_TYPES,
    CATEGORY_LEVELS,
    line_measure_exprs,
    target_sales,
    target_window,
)
from stallwise.session import run_concurrently
from stallwise.settings import TargetRule
from stallwise.sinks.csv_files import read_csv, write_csv, write_csv_file
from stallwise.sinks.reports import ReportFolder, publishing
from stallwise.sources.files import Location
from stallwise.sources.scratch import resolve_output_folder
from stallwise.sources.warehouse import Warehouse

REPORT_NAME = "targets"

# Each sheet is named after its deepest category column.
SHEETS = CATEGORY_LEVELS

_MEASURES = sorted(MEASURE_TYPES)
_PERCENTAGE_COLUMNS = ("gmv_catmix", "nmv_catmix", "g2n", "nis_catmix")
_UNFORMATTED_MEASURES = ("net_items", "orders")


def target_base(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Aggregate sales by category path and month as the input to the target report.

    Names are cleaned after grouping, so two spellings of a name remain separate rows. A sum is
    null if all its inputs are null.
    """
    as_of = as_of or today()
    month_no = F.month("fulfillment_create_date").alias("month_no")
    agg_exprs = [
        F.sum(expr).cast(MEASURE_TYPES[name]).alias(name)
        for name, expr in line_measure_exprs().items()
    ]
    return (
        target_sales(Warehouse(spark, data_dir), as_of, rule)
        .groupBy(*CATEGORY_LEVELS, month_no)
        .agg(*agg_exprs)
        .select(
            *[clean_name(name).alias(name) for name in CATEGORY_LEVELS],
            "month_no",
            to_month_name("month_no").alias("month_name"),
            *MEASURE_TYPES,
        )
    )


def _month_column_name(measure: str, month: str) -> str:
    return f"{measure}_{month.lower()}"


def _pivot_by_month(
    base: DataFrame, months: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Pivot to one row per category at each level, with measure-month columns like ``gmv_nov``."""
    renames = {
        f"{month}_{name}": _month_column_name(name, month)
        for name in _MEASURES
        for month in months
    }
    return (
        group_by_levels(base, CATEGORY_LEVELS, levels, "level")
        .pivot("month_name", months)
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
        .select(element_at(lit(list(SHEETS)), col("level")), *CATEGORY_LEVELS, *renames)
        .toDF("sheet", *CATEGORY_LEVELS, *renames.values())
        .fillna(0)
    )


def _leaf_name_window(level_column: str) -> WindowSpec:
    """Return a window partitioned by level and leaf category name."""
    return Window.partitionBy(level_column, coalesce(*reversed(CATEGORY_LEVELS)))


def build_category_sheets(
    base: DataFrame, months: Sequence[date], levels: Sequence[int]
) -> DataFrame:
    """Build the sheet rows for the given category levels from :func:`target_base` output."""
    month_names = sorted(map(month_name, months))
    leaf_window = _leaf_name_window("sheet")
    totals = {
        measure: F.sum(
            F.expr(
                " + ".join(_month_column_name(measure, name) for name in month_names)
            )
        ).over(leaf_window)
        for measure in _MEASURES
    }
    ratios = {
        "gmv_catmix": safe_divide("gmv", "level_total.gmv"),
        "nmv_catmix": safe_divide("nmv", "level_total.nmv"),
        "g2n": safe_divide("nmv", "gmv"),
        "nis_catmix": safe_divide("net_items", "level_total.net_items"),
        "aiv": safe_divide("nmv", "net_items"),
        "aov": safe_divide("nmv", "orders"),
    }
    sheets = _pivot_by_month(base, month_names, levels).withColumns(totals)
    sheets = with_level_totals(sheets, "sheet", "gmv", "nmv", "net_items")
    return sheets.withColumns(ratios).drop("level_total")


def format_sheets(sheets: DataFrame) -> DataFrame:
    """Format percentages and amounts as display strings."""
    passthrough_columns = ("sheet", *CATEGORY_LEVELS, *_UNFORMATTED_MEASURES)
    formatted_columns = {
        name: (
            format_percent(name)
            if name in _PERCENTAGE_COLUMNS
            else format_thousands(name)
        )
        for name in sheets.columns
        if name not in passthrough_columns
    }
    return sheets.withColumns(formatted_columns)


def _build_sheets(
    spark: SparkSession, data_dir: str, as_of: date, rule: TargetRule, *levels: int
) -> DataFrame:
    base = target_base(spark, data_dir, as_of=as_of, rule=rule)
    return build_category_sheets(base, target_window(as_of, rule).months(), levels)


def _build_level_sheet(
    spark: SparkSession, data_dir: str, as_of: date, rule: TargetRule, level: int
) -> DataFrame:
    sheet_df = _build_sheets(spark, data_dir, as_of, rule, level)
    return sheet_df.drop("sheet", *CATEGORY_LEVELS[level:]).orderBy(
        *CATEGORY_LEVELS[:level]
    )


def _export_sheets(
    formatted_sheets: DataFrame, folder: Location
) -> dict[str, list[str]]:
    """Write each sheet to ``<sheet>.csv`` without deeper levels and return its column names."""
    sheet_dfs = {
        sheet: formatted_sheets.filter(col("sheet") == sheet).drop(
            "sheet", *CATEGORY_LEVELS[level:]
        )
        for level, sheet in enumerate(SHEETS, start=1)
    }
    write_tasks = [
        partial(write_csv_file, df, CATEGORY_LEVELS[:level], folder / f"{sheet}.csv")
        for level, (sheet, df) in enumerate(sheet_dfs.items(), start=1)
    ]
    with publishing([folder]):
        run_concurrently(folder.spark, *write_tasks)
    return {sheet: df.columns for sheet, df in sheet_dfs.items()}


def _read_cells(folder: Location, sheet: str, header: Sequence[str]) -> DataFrame:
    sheet_df = read_csv(
        folder / f"{sheet}.csv", ", ".join(f"{name} string" for name in header)
    )
    # A multiline CSV file is read by a single task, so the IDs are consecutive and in file order.
    numbered = sheet_df.withColumn("row_no", monotonically_increasing_id() + 1)
    return numbered.select("row_no", posexplode(array(*header))).select(
        lit(sheet).alias("sheet"),
        "row_no",
        (col("pos") + 1).alias("column_no"),
        lit(list(header))[col("pos")].alias("column_name"),
        col("col").alias("cell_text"),
    )


def target_sheet_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Export the target report as one CSV file per sheet and read it back as one row per cell."""
    as_of = as_of or today()
    formatted_sheets = format_sheets(
        _build_sheets(spark, data_dir, as_of, rule, 1, 2, 3)
    )
    folder = ReportFolder(
        resolve_output_folder(spark, output_dir), REPORT_NAME
    ).csv_day_folder(as_of)
    headers = _export_sheets(formatted_sheets, folder)
    return reduce(
        DataFrame.union, [_read_cells(folder, *sheet) for sheet in headers.items()]
    )


def category_target_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
    csv_copy: bool = False,
) -> DataFrame:
    """Publish the target report: monthly sales, totals, mixes and ratios at three category levels.

    The published sheets are formatted and sorted by category, and ``csv_copy`` also writes each
    one as CSV. The returned DataFrame holds the unformatted numeric values.
    """
    as_of = as_of or today()
    sheets = _build_sheets(spark, data_dir, as_of, rule, 1, 2, 3)
    formatted_sheets = format_sheets(sheets.orderBy("sheet", *CATEGORY_LEVELS))
    report = ReportFolder(resolve_output_folder(spark, output_dir), REPORT_NAME)
    with report.publishing([as_of]):
        report.write_sheets(as_of, SHEETS, formatted_sheets)
        if csv_copy:
            _export_sheets(formatted_sheets, report.csv_day_folder(as_of))
    return sheets


def target_level1(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Return the unformatted sheet of top-level categories without publishing it."""
    as_of = as_of or today()
    return _build_level_sheet(spark, data_dir, as_of, rule, 1)


def target_level2(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Return the unformatted sheet of second-level categories without publishing it."""
    as_of = as_of or today()
    return _build_level_sheet(spark, data_dir, as_of, rule, 2)


def target_level3(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Return the unformatted sheet of full category paths without publishing it."""
    as_of = as_of or today()
    return _build_level_sheet(spark, data_dir, as_of, rule, 3)


def category_sheet_formatted(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Return the target report's totals, mixes and ratios as display strings."""
    as_of = as_of or today()
    sheets = _build_sheets(spark, data_dir, as_of, rule, 1, 2, 3)
    return format_sheets(
        sheets.select(
            "sheet", *CATEGORY_LEVELS, "gmv", "nmv", *_PERCENTAGE_COLUMNS, "aiv", "aov"
        )
    )


def category_month_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Export the target report's monthly aggregates as CSV and read them back."""
    as_of = as_of or today()
    base = target_base(spark, data_dir, as_of=as_of, rule=rule)
    folder = resolve_output_folder(spark, output_dir) / "category_months_csv"
    write_csv(base, folder)
    return read_csv(folder, base.schema)


def category_leaf_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    rule: TargetRule = TargetRule(),
) -> DataFrame:
    """Show where the target report overstates a category because others share its leaf name.

    ``own_gmv`` and ``own_share`` are the category's actual values. ``leaf_gmv`` and
    ``sheet_share`` are the reported values, which differ wherever ``path_count`` exceeds 1.
    """
    as_of = as_of or today()
    base = target_base(spark, data_dir, as_of=as_of, rule=rule)
    path_totals = group_by_levels(base, CATEGORY_LEVELS, [2, 3], "cat_level").agg(
        total("gmv").alias("own_gmv")
    )
    leaf_window = _leaf_name_window("cat_level")
    leaf_totals = path_totals.select(
        "cat_level",
        *CATEGORY_LEVELS,
        count("*").over(leaf_window).alias("path_count"),
        "own_gmv",
        F.sum("own_gmv").over(leaf_window).alias("leaf_gmv"),
    )
    return with_level_totals(leaf_totals, "cat_level", "own_gmv", "leaf_gmv").select(
        *leaf_totals.columns,
        safe_divide("own_gmv", "level_total.own_gmv").alias("own_share"),
        safe_divide("leaf_gmv", "level_total.leaf_gmv").alias("sheet_share"),
    )
