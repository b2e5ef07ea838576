"""Corpus preprocessing pipeline: clean, deduplicate, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, including extra ones, and keep ``n_chars`` up to date.
See each stage's operator for how it handles null or empty text, null IDs, duplicate rows and empty
tables.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from stockstrata.llm import bpe, corpus, line_rules, mixing, repeats, simhash
from stockstrata.storage.staging import materialize, staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop short, repetitive or heavily filtered documents.

    Null and empty texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    return line_rules.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash within Hamming distance 2, keeping the lowest ID (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 100 bytes or more. Documents left empty are kept."""
    return repeats.remove_repeats(docs, min_bytes=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document appears at most twice, with the same ID.

    Documents spanning sampled and unsampled blocks are partially included. Documents with no words
    are dropped.
    """
    return mixing.plan_mix(docs, mixing.round_robin_weights()).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return bpe.encode_documents(docs).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    only reruns that executor's tasks. Intermediate outputs are deleted at the end.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = corpus.read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for stage in intermediate_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
