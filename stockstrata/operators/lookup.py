"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Enrich each row with the non-key columns of ``lookup_df``, which is unique on the join key.

    There is no broadcast hint, since dimensions grow with the business: Spark broadcasts a table
    below its size threshold and shuffles both sides otherwise. Adaptive query execution then
    splits a skewed key across tasks, but only if no other operator shares either of the join's
    shuffles, as an adjacent aggregation on the same key would. Adding a hash of the key to the
    join condition gives the join its own partitioning.

    Args:
        df: The many side.
        lookup_df: The one side.
        on: The join key columns, with the same names on both sides.
        how: ``left`` keeps unmatched rows, ``inner`` drops them, ``anti`` keeps only them.
            ``semi`` also drops them, and adds no columns.
        null_matches: Whether to use null-safe equality. By default a null key never matches.
    """
    key_aliases = {name: f"looked_up_{name}" for name in on}
    condition = F.xxhash64(*on) == F.xxhash64(*key_aliases.values())
    for name, alias in key_aliases.items():
        left_key = F.col(name)
        condition &= (
            left_key.eqNullSafe(F.col(alias))
            if null_matches
            else left_key == F.col(alias)
        )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
