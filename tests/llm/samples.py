"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "id",
    "digest",
    "row",
    "bucket",
    "count",
    "first",
    "start",
    "offset",
    "a.b c",
)

_SYLLABLES = "ka lo mi ne su ta ri vo en ul é ñu bra ost".split()


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate synthetic text with twelve words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, blanks, a long text, ties and duplicates."""
    return [
        (1, generate_prose(1), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\r\n", "books"),
        (5, generate_prose(5, 60_000), "books"),
        (6, generate_prose(6), None),
        (6, generate_prose(6), None),
        (7, generate_prose(7), "web"),
        (7, generate_prose(8), "web"),
        (None, generate_prose(9), "web"),
        (None, None, None),
        (-8, "naïve 世界 😀\x00\xa0\u2028 end", "Zines"),
        (2**62, generate_prose(1), "web"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = spark.createDataFrame(
        rows_with_source, "doc_id long, text string, source string"
    ).coalesce(3)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", n_chars)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)
