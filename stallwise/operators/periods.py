"""Match timestamps to the periods that contain them, using an equi-join instead of a range join.

Joining on the key alone would compare every order line of a SKU with every one of its periods.
Instead, each period is split exactly into aligned time buckets (cells), using the widest that fit:
a week from midnight to midnight becomes one four-day cell and three one-day cells. A timestamp is
in a period if and only if it is in one of its cells, so either side can be pre-aggregated per cell
before the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    inline,
    pmod,
    sequence,
    struct,
    when,
)

from stallwise.functions.days import to_epoch_micros
from stallwise.operators.joins import Lookup
from stallwise.sources.literals import literal_struct_array

CELL_COLUMNS = ("cell_width", "cell_no")

_SECOND = 10**6
_MINUTE = 60 * _SECOND
_HOUR = 60 * _MINUTE
_DAY = 24 * _HOUR

# Cell widths in microseconds. Each is at most ten times the previous one, which limits a period to
# a few cells per width. The last is a sentinel that is longer than any period.
_CELL_WIDTHS = (
    *(10**power for power in range(6)),
    _SECOND,
    10 * _SECOND,
    _MINUTE,
    10 * _MINUTE,
    _HOUR,
    6 * _HOUR,
    *(_DAY * 4**power for power in range(4)),
    *(_DAY * 8**power for power in range(3, 9)),
)


def _cell_index(micros: Column, width: Column) -> Column:
    return call_function("div", micros - pmod(micros, width), width)


def _range_array(start: Column, stop: Column) -> Column:
    empty_array = array().cast("array<bigint>")
    return when(start < stop, sequence(start, stop - 1)).otherwise(empty_array)


def split_into_cells(periods_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each half-open period ``[start_col, end_col)`` into one row per cell.

    Periods that are empty or have a null bound produce no rows.
    """
    width_pairs = [
        {"cell_width": width, "_wider": parent_width}
        for width, parent_width in pairwise(_CELL_WIDTHS)
    ]
    valid_df = periods_df.filter(col(start_col) < col(end_col)).withColumns(
        {"_start": to_epoch_micros(start_col), "_end": to_epoch_micros(end_col)}
    )
    levels_df = valid_df.select(
        "*",
        inline(literal_struct_array(width_pairs, "cell_width bigint, _wider bigint")),
    )

    def get_contained_range(width: Column) -> tuple[Column, Column]:
        return _cell_index(col("_start") + width - 1, width), _cell_index(
            col("_end"), width
        )

    start, stop = get_contained_range(col("cell_width"))
    parent_start, parent_stop = get_contained_range(col("_wider"))
    width_ratio = _cell_index(col("_wider"), col("cell_width"))
    edge_cells = concat(
        _range_array(start, parent_start * width_ratio),
        _range_array(parent_stop * width_ratio, stop),
    )
    cells = when(parent_start < parent_stop, edge_cells).otherwise(
        _range_array(start, stop)
    )
    return levels_df.select(
        *periods_df.columns, "cell_width", explode(cells).alias("cell_no")
    )


class PeriodIndex:
    """An index over the output of :func:`split_into_cells`, or a per-cell aggregate of it.

    Events are joined to cells with the same value in the ``key`` column.
    """

    def __init__(self, cells_df: DataFrame, key: str) -> None:
        self.cell_keys = [key, *CELL_COLUMNS]
        self.cells = Lookup(cells_df, self.cell_keys)
        cell_ranges_df = self.cells.rows.groupBy(key, "cell_width").agg(
            F.min("cell_no").alias("_first_cell"), F.max("cell_no").alias("_last_cell")
        )
        # The list has at most one entry per width, regardless of the number of periods.
        widths = collect_list(struct("cell_width", "_first_cell", "_last_cell"))
        self._widths = Lookup(
            cell_ranges_df.groupBy(key).agg(widths.alias("_widths")), [key]
        )

    def locate(self, events_df: DataFrame, time_col: str) -> DataFrame:
        """Assign each event to its containing cell, once for every width that its key uses."""
        with_widths_df = self._widths.attach(events_df).withColumn(
            "_time", to_epoch_micros(time_col)
        )
        cell_no = _cell_index(col("_time"), col("cell_width"))
        return (
            with_widths_df.select("*", inline("_widths"))
            .filter(cell_no.between(col("_first_cell"), col("_last_cell")))
            .select(*events_df.columns, "cell_width", cell_no.alias("cell_no"))
        )

    def match(self, events_df: DataFrame, time_col: str) -> DataFrame:
        """Join each event to every index row whose cell contains it."""
        return self.cells.attach(self.locate(events_df, time_col)).drop(*CELL_COLUMNS)

    def totals(
        self,
        events_df: DataFrame,
        time_col: str,
        group_cols: Sequence[str],
        measures: Mapping[str, Column],
    ) -> DataFrame:
        """Sum the events' ``measures``, grouped by the index columns ``group_cols``.

        Events are pre-aggregated per cell to avoid duplicating them for every matching period.
        """
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        measure_cols = [measure.alias(name) for name, measure in measures.items()]
        event_cells_df = self.locate(
            events_df.select(self.cell_keys[0], time_col, *measure_cols), time_col
        )
        cell_totals = Lookup(
            event_cells_df.groupBy(self.cell_keys).agg(*sum_exprs), self.cell_keys
        )
        return cell_totals.attach(self.cells.rows).groupBy(*group_cols).agg(*sum_exprs)
