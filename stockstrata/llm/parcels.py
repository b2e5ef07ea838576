"""Shuffle many small records by packing them into one row of arrays per destination group.

Spark's overhead is mostly per row, which is wasteful for records of only a few numbers. A task
processes one group at a time, so its memory use depends on the group count, not session settings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockstrata.llm.batches import mark_run_starts
from stockstrata.llm.windows import mix_bits

# Equal-length columns of 64-bit integers.
Records = dict[str, np.ndarray]


def schema(*columns: str) -> str:
    """Return the DDL schema for packed records with the given columns."""
    return ", ".join(["group int", *(f"{name} array<long>" for name in columns)])


def taken(records: Records, indexer: np.ndarray) -> Records:
    """Select records by boolean mask or index array."""
    return {name: values[indexer] for name, values in records.items()}


def packed(records: Records, keys: np.ndarray, n_groups: int) -> pa.Table:
    """Hash-partition records by key and pack each group into one row of arrays."""
    group_ids = (mix_bits(keys.view(np.uint64)) >> np.uint64(32)) % np.uint64(n_groups)
    order = np.argsort(group_ids.astype(np.min_scalar_type(n_groups)), kind="stable")
    group_ids = group_ids[order].astype(np.int32)
    group_starts = np.flatnonzero(mark_run_starts(group_ids))
    offsets = pa.array(np.append(group_starts, len(group_ids)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in records.items()
    }
    return pa.table({"group": group_ids[group_starts]} | list_columns)


def map_groups(
    packed_df: DataFrame,
    n_groups: int,
    func: Callable[[Records], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Repartition by group and apply ``func`` to each group's unpacked records."""
    columns = packed_df.columns[1:]

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(
            {
                name: group[name].combine_chunks().flatten().to_numpy()
                for name in columns
            }
        )

    return (
        packed_df.repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(apply_to_group, output_schema)
    )
