"""Work inside Python tasks: Arrow batches as flat NumPy arrays, in slices of a bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

SLICE_SIZE = 1 << 18

_ROW_OVERHEAD = 128
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_udf(
    function: Callable[..., pa.Array], returns: str, slice_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into one of columns.

    It is called on as many rows at a time as have about ``slice_size`` bytes, or list items, in
    the first column, which must not hold nulls.
    """

    def run(*columns: pa.Array) -> pa.Array:
        parts = iter_slices(
            np.diff(get_offsets(columns[0])) + _ROW_OVERHEAD, slice_size
        )
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    run.__name__ = getattr(function, "func", function).__name__.lstrip("_")
    _limit_batch_size(SparkSession.active())
    return F.arrow_udf(run, returns)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Replace each batch of rows by those that a function makes of it."""
    _limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (made for batch in batches for made in function(batch)), schema
    )


def broadcast(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Send a value to the executors once, together with the code of its class."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _limit_batch_size(spark: SparkSession) -> None:
    """Keep batches of long texts small, unless the session has a limit of its own."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 << 20))


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches that exceed ``limit`` by no more than their last item."""
    stretch = sizes_to_offsets(sizes)[:-1] // limit
    cuts = np.flatnonzero(np.diff(stretch)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where items of these sizes start when laid end to end, and where the last ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of texts or lists into the buffer that they share."""
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(values.buffers()[1], np.int64 if wide else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts, end to end and without a copy, and their offsets."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive offsets."""
    bounds = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Return one struct for each row of the fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_items_by_row(
    items: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.Array:
    """Return one list for each row, given the ascending row number of each item."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row in which each position lies."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the numbers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first item, and each that differs from the one before it in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts
