"""Models for the two kinds of silver table: cleansed and reshaped."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstrata.operators.current import get_all_rows, get_current_rows
from stockstrata.sources.definitions import Source


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from cleaned source columns, or a simple rename if it has no formula."""

    inputs: tuple[str, ...]
    formula: Callable[..., Column] | None = None

    def value(self) -> Column:
        """Return the column expression, using source column names."""
        input_columns = [F.col(name) for name in self.inputs]
        return self.formula(*input_columns) if self.formula else input_columns[0]


@dataclass(frozen=True, eq=False)
class CleansedTable:
    """A table of typed source rows, deduplicated by default to the current row per grain key.

    Attributes:
        name: The table name.
        source: The raw source to read.
        columns: The output columns in order, both cleaned and derived.
        derived: Definitions of computed or renamed columns, keyed by output name.
        as_stored: Source columns that pass through uncleaned.
        keep_repeats: Whether to keep duplicate and superseded rows.
    """

    name: str
    source: Source
    columns: tuple[str, ...]
    derived: Mapping[str, DerivedColumn] = field(default_factory=dict)
    as_stored: tuple[str, ...] = ()
    keep_repeats: bool = False

    @property
    def grain(self) -> tuple[str, ...]:
        """The source's grain columns, mapped to their output names."""
        renames = {
            spec.inputs[0]: name
            for name, spec in self.derived.items()
            if not spec.formula
        }
        return tuple(renames.get(name, name) for name in self.source.grain)

    def build(
        self, raw_df: DataFrame, columns: Sequence[str] = (), *, in_place: bool = False
    ) -> DataFrame:
        """Build the table from raw rows. Selecting fewer columns reads and shuffles less data.

        ``in_place`` preserves existing partitioning on a subset of the cleaned grain columns.
        """
        outputs = {
            name: self.derived.get(name, DerivedColumn((name,)))
            for name in columns or self.columns
        }
        inputs = list(
            dict.fromkeys(name for spec in outputs.values() for name in spec.inputs)
        )
        if self.keep_repeats:
            df = get_all_rows(raw_df, self.source, inputs)
        else:
            df = get_current_rows(
                raw_df, self.source, inputs, self.as_stored, in_place=in_place
            )
        return df.select(*(spec.value().alias(name) for name, spec in outputs.items()))


@dataclass(frozen=True, eq=False)
class ReshapedTable:
    """A table built by transforming raw rows to a different grain.

    ``totals`` maps each non-key column to the aggregate that merges loads, if all have one.
    """

    name: str
    source: Source
    reshape: Callable[[DataFrame], DataFrame]
    grain: tuple[str, ...]
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def build(self, raw_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Build the table from raw rows, optionally selecting a subset of columns."""
        return self.reshape(raw_df).select(*columns or "*")


SilverTable = CleansedTable | ReshapedTable
