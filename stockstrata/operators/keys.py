"""Surrogate keys that are unique, deterministic and assigned in parallel.

A member's natural key is hashed to one of 2**44 slots. The few members that share a slot are
numbered in natural-key order, so a hash collision can't produce duplicate keys. There is no
global sort or counter, a retried task assigns the same keys, and a rebuild changes a key only
if a new member hashes to the same slot. Keys stay below 2**53, so tools that store numbers as
doubles represent them exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockstrata.functions.measures import zero_if_null

KEY_BITS = 52
KEYS_PER_SLOT = 256
SLOTS = 2**KEY_BITS // KEYS_PER_SLOT


def with_surrogate_key(
    members_df: DataFrame,
    natural_key: Sequence[str],
    key_col: str,
    existing_df: DataFrame | None = None,
    slots: int = SLOTS,
) -> DataFrame:
    """Prepend a positive surrogate key column to members that are unique on their natural key.

    Args:
        members_df: The rows to assign keys to.
        natural_key: The columns that identify a member; null is treated as a regular value.
        key_col: The name of the new column.
        existing_df: Rows with previously assigned keys, which are never reused.
        slots: The number of hash slots.
    """
    hashed_df = members_df.withColumn(
        "slot", F.pmod(F.xxhash64(*natural_key), F.lit(slots))
    )
    slot_offset = F.row_number().over(Window.partitionBy("slot").orderBy(*natural_key))
    if existing_df is not None:
        max_offsets_df = (
            existing_df.where(F.col(key_col) > 0)
            .groupBy(F.floor(F.col(key_col) / KEYS_PER_SLOT).alias("slot"))
            .agg(F.max(F.col(key_col) % KEYS_PER_SLOT).alias("last_place"))
        )
        hashed_df = hashed_df.join(max_offsets_df, "slot", "left")
        slot_offset += zero_if_null("last_place")
    checked_offset = F.when(F.col("place") < KEYS_PER_SLOT, F.col("place")).otherwise(
        F.raise_error(f"too many members share a slot of {key_col}")
    )
    return hashed_df.withColumn("place", slot_offset).select(
        (F.col("slot") * KEYS_PER_SLOT + checked_offset).alias(key_col),
        *members_df.columns,
    )
