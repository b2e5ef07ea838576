"""Helpers for reading, keying and deduplicating document tables, and adding derived columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ("id", "digest")

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Return text that Python can decode: null becomes empty, and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(or_empty(text))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced in a loop."""
    return F.transform(F.array(value), func)[0]


def key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify and order the documents.

    Documents sort by ``doc_id``, nulls last. The digest distinguishes and orders different texts
    with the same id. Rows that match on both columns are duplicates.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(or_empty("text")).alias("digest"),
    ]


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, and add the document key."""
    return docs.select(F.struct("*").alias("row"), *key_columns())


def deduplicate_by_key(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Deterministically keep one row per document key and ``extra_keys``."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY, *extra_keys).orderBy(tiebreaker)
    )
    return rows.withColumn("place", row_number).where(F.col("place") == 1).drop("place")


def unpack_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, overwriting or appending those in ``new_columns``."""
    columns = {
        name.lower() if name.lower() in new_columns else name: F.col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(column.alias(name) for name, column in (columns | new_columns).items())
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    The struct passes through a generator so that downstream filters and projections can't
    re-evaluate it.
    """
    rows = docs.select(F.struct("*").alias("row"), F.inline(F.array(struct_col)))
    return unpack_rows(rows, **{name: F.col(name) for name in rows.columns[1:]})


def unpack_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Expand the ``row`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    field_names = rows.schema["row"].dataType.names
    length_update = (
        {"n_chars": F.length(text).cast("long")} if "n_chars" in field_names else {}
    )
    return unpack_rows(rows, text=text, **length_update)
