"""Helpers for applying Python functions to a DataFrame text column in size-bounded Arrow slices.

Before a function is called, null texts are replaced with empty strings and invalid UTF-8 with
U+FFFD. Texts are never split, so a long text can push its slice over the target size.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.sources.scratch import resolve_output_folder

SLICE_BYTES = 4 << 20

_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    file_system, path = (
        resolve_output_folder(spark, None) / f"stallwise-{uuid.uuid4().hex}.zip"
    ).resolve()
    with closing(file_system.create(path)) as stream:
        stream.write(archive.getvalue())
    sc.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_package.add(sc)


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def _sanitize_texts(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.string()), "")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in as_bytes(texts)], pa.string()
        )
    return texts


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text"
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (batch slice, sanitized texts) pairs with about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        texts = _sanitize_texts(batch.column(text))
        byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        slice_starts = np.unique(byte_offsets // SLICE_BYTES, return_index=True)[
            1
        ].tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch[start:end], texts[start:end]


def map_texts(
    rows: DataFrame,
    keep: Sequence[str],
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    text: str = "text",
) -> DataFrame:
    """Map each row to its ``keep`` columns followed by the columns declared in ``result_ddl``.

    ``func`` takes an array of texts and returns one sequence of values per result column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches):
        for batch, texts in iter_text_slices(batches, text):
            arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(func(texts), arrow_types)
            ]
            yield pa.record_batch(
                [*map(batch.column, keep), *arrays], [*keep, *result_schema.names]
            )

    schema = StructType([*rows.select(*keep).schema, *result_schema])
    return map_batches(
        rows.select(*dict.fromkeys([*keep, text])), process_batches, schema
    )


def rename_by_position(rows: DataFrame, keep_col: str) -> DataFrame:
    """Rename all columns except ``keep_col`` by position, as ``mapInArrow`` rejects dotted names."""
    keep_index = rows.columns.index(keep_col)
    return rows.toDF(
        *[keep_col if i == keep_index else f"c{i}" for i in range(len(rows.columns))]
    )


def filter_texts(
    rows: DataFrame, predicate: Callable[[pa.Array], Sequence[bool]]
) -> DataFrame:
    """Keep rows whose ``text`` satisfies ``predicate``. Preserves all columns and doesn't shuffle."""

    def filter_batches(batches):
        for batch, texts in iter_text_slices(batches):
            yield batch.filter(pa.array(predicate(texts), pa.bool_()))

    renamed_df = rename_by_position(rows, "text")
    return map_batches(renamed_df, filter_batches, renamed_df.schema).toDF(
        *rows.columns
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
