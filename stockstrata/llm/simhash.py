"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each LSH table buckets the distinct fingerprints by the bits selected by its mask. For any
``max_distance`` bit positions, at least one mask excludes them all. Two fingerprints within that
Hamming distance therefore share a bucket in some table, so there are no false negatives.

Oversized buckets are split with a second set of masks over their remaining bits. At distance 2 this
leaves twelve free bits, so no task compares more than 4,096 fingerprints, regardless of the number
of near duplicates. Each bucket emits only the edges needed to connect its members.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockstrata.llm import batches, corpus
from stockstrata.llm.components import connected_components
from stockstrata.llm.corpus import DOCUMENT_KEY
from stockstrata.operators.lookup import lookup
from stockstrata.storage.staging import materialize, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_SEED = 42
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % batches.SLICE_SIZE)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit SimHash: the bits set in over half the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with too few
    words is treated as one shingle. A null or blank text returns zero.
    """
    fingerprint_udf = batches.batch_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    return fingerprint_udf(corpus.or_empty(text).cast("binary"))


def build_covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Return masks such that any ``max_distance`` free bits are all excluded by at least one mask.

    Free bits (those outside ``fixed_mask``) are assigned non-zero GF(2) vectors round-robin. Each
    vector defines a mask of the fixed bits plus the bits whose vector is not orthogonal to it. The
    vectors have ``max_distance + 1`` dimensions, so one is orthogonal to those of all differing bits.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        fixed_mask
        | sum(
            ((bit_vector & vector).bit_count() % 2) << bit
            for bit, bit_vector in vector_by_bit.items()
        )
        for vector in vectors
    ]


def find_near_duplicate_links(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each component of distinct near-duplicate fingerprints.

    Buckets larger than ``max_bucket_size`` are split. This does not affect connectivity.
    """
    masks = build_covering_masks(max_distance)
    split_masks = F.array(
        *(
            _to_long_array_literal(build_covering_masks(max_distance, mask))
            for mask in masks
        )
    )
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    entries_df = fingerprints_df.select(
        "fingerprint",
        F.posexplode(_to_long_array_literal(masks)).alias("table", "mask"),
    ).withColumn("bits", masked_bits)
    bucket_sizes_df = (
        entries_df.groupBy("table", "bits").count().where(F.col("count") > 1)
    )
    bucket_masks = F.when(F.col("count") > max_bucket_size, split_masks[F.col("table")])
    buckets = (
        lookup(entries_df, bucket_sizes_df, ["table", "bits"], how="inner")
        .select(
            "fingerprint",
            F.explode(bucket_masks.otherwise(F.array("mask"))).alias("mask"),
        )
        .groupBy("mask", masked_bits)
        .agg(F.collect_set("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    # Sort the members so that a retried task emits the same edges.
    members_df = buckets.select(F.sort_array("members").alias("members"))
    link_members = partial(_link_bucket_members, max_distance=max_distance)
    return batches.map_batches(members_df, link_members, "a long, b long")


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    A group is a connected component of fingerprints within Hamming distance ``max_distance``. Blank
    texts have fingerprint zero and are linked like any other; long texts are not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    """
    fingerprints_df = materialize(_fingerprint_documents(docs_df, shingle_words))
    representatives_df = _find_group_representatives(fingerprints_df, max_distance)
    return lookup(fingerprints_df, representatives_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the lowest id, nulls last."""
    with staged(_fingerprint_documents(docs_df, shingle_words)) as fingerprints_df:
        representatives_df = _find_group_representatives(fingerprints_df, max_distance)
    keys_df = representatives_df.where(
        F.col("first.fingerprint") == F.col("fingerprint")
    ).select("first.*")
    retained_df = corpus.pack_with_key(docs_df).join(
        keys_df, [*DOCUMENT_KEY], "left_semi"
    )
    return corpus.unpack_rows(corpus.deduplicate_by_key(retained_df))


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        corpus.read_table(spark, corpus_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _fingerprint_documents(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return docs_df.select(*corpus.key_columns(), "doc_id", fingerprint)


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its group's representative row in ``first``."""
    first_rows_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(F.struct(*fingerprints_df.columns)).alias("first")
    )
    with staged(first_rows_df) as distinct_df:
        components_df = connected_components(
            find_near_duplicate_links(distinct_df, max_distance)
        )
        components_df = components_df.withColumnRenamed("node", "fingerprint")
        linked_df = distinct_df.join(components_df, "fingerprint")
        representatives_df = linked_df.groupBy("component").agg(
            F.min("first").alias("first")
        )
        assigned_df = lookup(components_df, representatives_df, ["component"]).drop(
            "component"
        )
        return materialize(
            distinct_df.join(components_df, "fingerprint", "left_anti").unionByName(
                assigned_df
            )
        )


def _to_long_array_literal(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.int32)
            )
            n_shingles += len(hashes)
        majority_bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _iter_shingles(text: bytes, n_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks to avoid splitting a long text all at once."""
    words, has_full_shingle = [], False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= n_words:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(n_words))))
            words, has_full_shingle = words[len(words) - n_words + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def _link_bucket_members(
    buckets: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each bucket member to the first member of its connected component in that bucket."""
    members = buckets["members"].flatten().to_numpy()
    sizes = np.diff(batches.get_offsets(buckets["members"]))
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(members))
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_ends[indices]]
        diff_bits = (members[indices] ^ members[indices + offset]).view(np.uint64)
        matches = indices[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_sets(roots, matches, matches + offset)
    is_child = roots != np.arange(len(members))
    yield pa.record_batch({"a": members[is_child], "b": members[roots[is_child]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each item's root (its set's lowest index)."""
    while (roots[left] != roots[right]).any():
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
