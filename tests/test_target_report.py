"""Tests for the target report and planning jobs against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from stallwise.plans.targets.planning import (
    category_target_allocation,
    target_balancing,
)
from stallwise.plans.targets.report import (
    SHEETS,
    category_target_report,
    target_base,
    target_level1,
    target_sheet_export,
)
from stallwise.plans.targets.trends import category_nmv_bridge
from tests.support import read_csv_rows, list_data_files, read_parquet_rows, values
from tests.tables import make_order_line


def sheet(output_dir: str, name: str, run_date: str = "20240315") -> Path:
    return Path(output_dir, "targets", f"run_date={run_date}", f"sheet={name}")


def target(name: str, amount: str | int, kind: str = "cat1") -> dict:
    month = "2024-04-01"
    return {
        "target_month": month,
        "target_kind": kind,
        "target_name": name,
        "gmv_target": amount,
    }


def test_target_base_includes_only_eligible_sales(spark, tables):
    lines = [
        make_order_line(
            cat1="too early", fulfillment_create_date="2023-11-15 23:59:59.999999"
        ),
        make_order_line(cat1="first day", fulfillment_create_date="2023-11-16 00:00"),
        make_order_line(
            cat1="last day", fulfillment_create_date="2024-03-14 23:59:59.999999"
        ),
        make_order_line(cat1="too late", fulfillment_create_date="2024-03-15 00:00"),
        make_order_line(cat1="older snapshot", ds="20240313"),
        make_order_line(cat1="unpaid", payment_method=None),
        make_order_line(cat1="open", is_fulfilled=0),
        make_order_line(cat1="business", b2b=1),
        make_order_line(cat1="A Test Shelf"),
        make_order_line(cat1="contest"),
        make_order_line(cat1=None),
    ]
    categories = values(target_base(spark, tables(trade_daily=lines)), "cat1")
    assert categories == ["business", "contest", "first day", "last day"]


def test_same_name_categories_show_combined_total(spark, tables, output_dir):
    lines = [
        make_order_line(cat1="B", cat2="z", gmv=4000),
        make_order_line(cat1="B", cat2="(x)", gmv=1500, exchange_rate=2),
        make_order_line(
            cat1="A", cat2="y", gmv=2000, fulfillment_create_date="2024-02-10"
        ),
        make_order_line(cat1="A", cat2="x", gmv=1000),
    ]
    category_target_report(spark, tables(trade_daily=lines), output_dir=output_dir)
    columns = ["cat1", "cat2", "gmv_feb", "gmv_mar", "gmv", "gmv_catmix", "orders"]
    assert [
        [row[name] for name in columns]
        for row in read_parquet_rows(sheet(output_dir, "cat2"))
    ] == [
        ["A", "x", "0.00", "1,000.00", "4,000.00", "28.57%", 2],
        ["A", "y", "2,000.00", "0.00", "2,000.00", "14.29%", 1],
        ["B", "x", "0.00", "3,000.00", "4,000.00", "28.57%", 2],
        ["B", "z", "0.00", "4,000.00", "4,000.00", "28.57%", 1],
    ]


@pytest.mark.parametrize(
    "open_files", ["0", "4"], ids=["sorting writer", "concurrent writer"]
)
def test_sheets_and_csv_copies_are_sorted(
    spark, messy_dir, output_dir, configure, open_files
):
    configure("spark.sql.maxConcurrentOutputFileWriters", open_files)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    category_target_report(spark, messy_dir, output_dir=output_dir, csv_copy=True)
    for level, name in enumerate(SHEETS, start=1):
        rows = read_parquet_rows(sheet(output_dir, name))
        category_paths = [[row[column] for column in SHEETS[:level]] for row in rows]
        assert len(category_paths) > 3 and category_paths == sorted(category_paths)
        csv_rows = read_csv_rows(
            Path(output_dir, "targets_csv", "run_date=20240315"), f"{name}.csv"
        )
        assert [row["gmv"] for row in csv_rows] == [row["gmv"] for row in rows]
        assert list(csv_rows[0])[: level + 1] == [*SHEETS[:level], "gmv_dec"]


def test_sheet_export_preserves_edge_case_names_and_overwrites(
    spark, tables, empty_dir, output_dir
):
    names = ["", '5" \n Lamps ', "商品"]
    data_dir = tables(
        trade_daily=[
            make_order_line(cat1=name, gmv=1234.5, net_item=0) for name in names
        ]
    )
    cells = target_sheet_export(spark, data_dir, output_dir=output_dir).filter(
        "sheet = 'cat1'"
    )
    assert values(cells.filter("column_no = 1"), "row_no", "cell_text") == [
        *enumerate(names, 1)
    ]
    first_row = dict(values(cells.filter("row_no = 1"), "column_name", "cell_text"))
    cell_texts = [
        first_row[name]
        for name in ("gmv_mar", "net_items", "orders", "gmv_catmix", "aiv")
    ]
    assert len(first_row) == 31 and cell_texts == [
        "1,234.50",
        "0.00",
        "1.0000",
        "33.33%",
        None,
    ]

    assert target_sheet_export(spark, empty_dir, output_dir=output_dir).isEmpty()
    files = sorted(Path(output_dir, "targets_csv", "run_date=20240315").glob("*.csv"))
    assert [(file.stem, file.read_text().count("\n")) for file in files] == [
        (s, 1) for s in SHEETS
    ]


def test_report_overwrites_only_its_run_date_partition(
    spark, messy_dir, empty_dir, output_dir
):
    category_target_report(
        spark, messy_dir, output_dir=output_dir, as_of=date(2024, 3, 14)
    )
    earlier_files = list_data_files(output_dir)
    category_target_report(spark, messy_dir, output_dir=output_dir)
    category_target_report(spark, empty_dir, output_dir=output_dir)
    assert [read_parquet_rows(sheet(output_dir, name)) for name in SHEETS] == [
        [],
        [],
        [],
    ]
    assert earlier_files < list_data_files(output_dir)


def test_month_columns_are_derived_from_as_of_date(spark, tables):
    sale = make_order_line(ds="20240430", fulfillment_create_date="2024-04-30")
    result = target_level1(spark, tables(trade_daily=[sale]), as_of=date(2024, 5, 1))
    assert result.columns[1:6] == [
        "gmv_apr",
        "gmv_feb",
        "gmv_jan",
        "gmv_mar",
        "net_items_apr",
    ]
    assert values(result, "gmv_apr", "gmv_jan") == [(10, 0)]


def test_allocates_leftover_cents_by_largest_remainder(spark, tables, output_dir):
    data_dir = tables(
        trade_daily=[
            make_order_line(cat3=name, gmv=gmv)
            for name, gmv in zip("abcd", [1, 1, 1, 0])
        ],
        gmv_targets=[target("Home", 60), target("Home", "40.01"), target("Toys", 5)],
    )
    allocated = category_target_allocation(spark, data_dir, output_dir=output_dir)
    assert values(allocated, "cat1", "cat3", "allocated_gmv") == [
        ("Home", "a", Decimal("33.34")),
        ("Home", "b", Decimal("33.34")),
        ("Home", "c", Decimal("33.33")),
        ("Toys", None, Decimal("5.00")),
    ]
    category_target_allocation(spark, data_dir, output_dir=output_dir)
    assert (
        len(
            read_parquet_rows(
                Path(output_dir, "allocated_targets", "target_month=2024-04-01")
            )
        )
        == 4
    )


def test_balancing_meets_consistent_category_and_business_type_targets(spark, tables):
    sales = {("A", "x"): 1, ("A", "y"): 2, ("B", "x"): 3, ("B", "y"): 6}
    data_dir = tables(
        trade_daily=[
            make_order_line(cat1=cat1, business_type=business_type, gmv=gmv)
            for (cat1, business_type), gmv in sales.items()
        ],
        gmv_targets=[target("A", 40), target("B", 60)]
        + [target("x", 75, "business_type"), target("y", 25, "business_type")],
    )
    cells = values(
        target_balancing(spark, data_dir), "cat1", "business_type", "balanced_gmv"
    )
    assert [gmv for _, _, gmv in cells] == pytest.approx([30, 10, 45, 15])


def test_volume_effect_rounds_half_cent_away_from_zero(spark, tables):
    lines = [
        make_order_line(cat3=name, nmv=nmv, net_item=items, fulfillment_create_date=day)
        for name, new_items in {"fell": 1, "rose": 3}.items()
        for day, nmv, items in [
            ("2024-01-31", "0.01", 2),
            ("2024-02-01", "1.01", new_items),
        ]
    ]
    bridge = category_nmv_bridge(spark, tables(trade_daily=lines))
    assert values(bridge, "cat3", "volume_effect", "value_effect") == [
        ("fell", Decimal("-0.01"), Decimal("1.01")),
        ("rose", Decimal("0.01"), Decimal("0.99")),
    ]
