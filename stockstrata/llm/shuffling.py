"""Pseudorandom shuffling without a global sort, using only built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.operators.running import with_running_total

_SWAP_ROUNDS = 48
_BUCKETS_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_cols: Sequence[Column | str],
    size: Column | int = 1,
) -> DataFrame:
    """Add ``position``: the cumulative size of the preceding rows in each shuffled group.

    Rows are ordered by a hash of ``hash_cols``, so bucketing by hash range spreads a group of any
    size evenly across tasks. The result does not depend on the number of partitions.
    """
    n_buckets = get_shuffle_partitions(df) * _BUCKETS_PER_PARTITION
    row_hash = F.xxhash64(*hash_cols)
    totals_df = with_running_total(
        df,
        "position",
        group=group_cols,
        order=F.struct(row_hash, *hash_cols),
        value=F.lit(size),
        bucket=F.shiftright(row_hash, 64 - n_buckets.bit_length()),
    )
    return totals_df.withColumn("position", F.col("position") - size)


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``0 .. count - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up all
    indices and swaps about half of the pairs, so the mapping is a bijection for any range size.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), count) - current, count)
        should_swap = F.xxhash64(key, round_number, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )
