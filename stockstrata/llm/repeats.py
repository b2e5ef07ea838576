"""Exact substring deduplication across a corpus, using suffix arrays.

A window is a substring of ``min_bytes`` bytes within one text. It is first-seen (the ``fresh``
column) if no identical window starts earlier; all bytes of every other window are removed. The job
tracks first-seen windows because they survive the deduplication before each shuffle:

1. Split texts into pieces so that identical windows fall in pieces with the same anchor. A piece
   whose anchor occurs only once is entirely first-seen, so its text need not be shuffled.
2. Deduplicate the remaining pieces and partition them by anchor into fixed-size shards. Pieces with
   a skewed anchor, such as a line that appears in many contexts, are first split by longer anchors.
3. Build each shard's suffix array bucket by bucket within a task. Identical windows are adjacent
   in it, and the earliest is first-seen. A piece whose anchor is unique after deduplication needs
   no comparison and is excluded from the array.

Hashes only determine where a window is compared, so collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import batches, corpus, parcels
from stockstrata.llm.corpus import DOCUMENT_KEY
from stockstrata.llm.parcels import Records
from stockstrata.llm.pieces import (
    Pieces,
    split_into_pieces,
    complement_runs,
    pack_runs,
    unpack_runs,
)
from stockstrata.llm.shuffling import get_shuffle_partitions
from stockstrata.llm.suffix_array import SuffixSorter
from stockstrata.session import default_settings
from stockstrata.storage.staging import materialize, staged

MIN_BYTES = 100
SHARD_BYTES = 2 << 20
BUCKET_SUFFIXES = 1 << 15

_ANCHORS_PER_SHARD = 4
# Each task processes the anchors or runs for this many shards' worth of text.
_SHARDS_PER_GROUP = 8
# An empty run, used as a placeholder for pieces whose anchor occurs more than once.
_SHARED_ANCHOR_SENTINEL = 0
_KEY_SCHEMA = "id long, digest long"
_SETTINGS = {
    # Each step is materialized, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed`` (maximal byte spans that repeat earlier text) and ``kept`` (the remainder).

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with
    a smaller ``doc_id``, or earlier in the same document. Occurrences may overlap but never cross
    documents. Spans have a ``start`` and an exclusive ``end`` in the UTF-8 text; ``kept`` is binary
    because a span can split a multi-byte character.

    Every row is returned. Nothing is removed from null, empty or short texts, and long texts are
    not truncated. Null ids sort last, different texts with the same id are ordered
    deterministically, and duplicate rows of a document all get the result a single row would.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length of a repeat; must be at least 8.
        shard_bytes: Bytes of text a task sorts at a time. Does not affect the result.
    """
    rows = _with_repeat_spans(docs, min_bytes, shard_bytes, whole_characters=False)
    return corpus.unpack_rows(
        rows, removed=F.col("cuts.removed"), kept=F.col("cuts.kept")
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, expanded to character boundaries.

    Null and fully duplicated texts become empty strings. No rows are dropped.
    """
    rows = _with_repeat_spans(docs, min_bytes, shard_bytes, whole_characters=True)
    return corpus.unpack_with_text(rows, F.col("cuts.kept").cast("string"))


def repeat_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier text, with a hash of the remaining bytes."""
    docs = corpus.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(corpus.or_empty("text")).cast("long")
    return find_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _with_repeat_spans(
    docs: DataFrame, width: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    if width < 8:
        raise ValueError(f"min_bytes must be at least 8, not {width}")
    texts = docs.select(*corpus.key_columns(), corpus.or_empty("text").alias("text"))
    remove_spans_udf = batches.batch_udf(
        partial(_remove_repeated_spans, width=width, whole_characters=whole_characters),
        "removed array<struct<start: long, end: long>>, kept binary",
    )
    rows = _join_first_seen_runs(
        corpus.pack_with_key(docs), _find_first_seen_windows(texts, width, shard_bytes)
    )
    return rows.select(
        "row", remove_spans_udf(corpus.or_empty("row.text"), "fresh").alias("cuts")
    )


def _find_first_seen_windows(
    texts: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of first-seen windows per document, omitting documents with none."""
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = n_bytes // (shard_bytes * _SHARDS_PER_GROUP) + 1
    n_groups = max(n_groups, spark.sparkContext.defaultParallelism)
    n_tasks = max(n_groups, get_shuffle_partitions(texts))
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks)
    }
    with default_settings(spark, _SETTINGS | partition_settings), ExitStack() as stack:
        unique_runs = stack.enter_context(
            staged(_find_unique_anchor_runs(texts, width, n_groups))
        )
        pending_texts = _join_first_seen_runs(texts, unique_runs).withColumn(
            "start", F.lit(0).cast("long")
        )
        pieces = _split_skewed_pieces(
            pending_texts, width, shard_bytes // _ANCHORS_PER_SHARD, stack
        )
        n_shards = (pieces.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes + 1
        earliest_runs = (
            pieces.withColumn(
                "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).cast("int")
            )
            .drop("bytes")
            .repartitionById(min(n_shards, n_tasks), "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _pack_runs_by_document(
                    _find_first_seen_in_shard(shard, width), n_groups
                ),
                parcels.schema(*DOCUMENT_KEY, "run"),
            )
        )
        repack = partial(_repack_run_lists, n_groups=n_groups)
        packed_unique_runs = batches.map_batches(
            unique_runs, repack, parcels.schema(*DOCUMENT_KEY, "run")
        )
        return materialize(
            _group_runs_by_document(
                packed_unique_runs.unionByName(earliest_runs), n_groups
            )
        )


def _join_first_seen_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each document's ``fresh`` runs, using a shuffle hash join to avoid sorting the text."""
    joined = rows.join(runs.hint("shuffle_hash"), [*DOCUMENT_KEY], "left")
    return joined.withColumn(
        "fresh", F.coalesce("fresh", F.array().cast("array<long>"))
    )


def _find_unique_anchor_runs(texts: DataFrame, width: int, n_groups: int) -> DataFrame:
    """Return each document's runs for pieces whose anchor occurs only once in the corpus."""

    def filter_unique_anchors(pieces: Records) -> pa.Table:
        pieces = _deduplicate_by_anchor(pieces)
        return _pack_runs_by_document(
            parcels.taken(pieces, pieces["run"] != _SHARED_ANCHOR_SENTINEL), n_groups
        )

    anchors = batches.map_batches(
        texts,
        partial(_extract_anchors, width=width, n_groups=n_groups),
        parcels.schema(*DOCUMENT_KEY, "run", "anchor"),
    )
    unique_runs = parcels.map_groups(
        anchors, n_groups, filter_unique_anchors, parcels.schema(*DOCUMENT_KEY, "run")
    )
    return _group_runs_by_document(unique_runs, n_groups)


def _deduplicate_by_anchor(pieces: Records) -> Records:
    """Keep one piece per anchor, setting its run to ``_SHARED_ANCHOR_SENTINEL`` if duplicated."""
    order = np.argsort(pieces["anchor"])
    group_starts = np.flatnonzero(batches.mark_run_starts(pieces["anchor"][order]))
    counts = np.zeros(len(order), np.int64)
    counts[order[group_starts]] = np.diff(group_starts, append=len(order))
    return parcels.taken(
        pieces | {"run": np.where(counts > 1, _SHARED_ANCHOR_SENTINEL, pieces["run"])},
        counts > 0,
    )


def _pack_runs_by_document(runs: Records, n_groups: int) -> pa.Table:
    """Pack runs by document key for ``_group_runs_by_document``."""
    records = {name: runs[name] for name in (*DOCUMENT_KEY, "run")}
    return parcels.packed(records, runs["id"] ^ runs["digest"], n_groups)


def _repack_run_lists(lists: pa.RecordBatch, n_groups: int) -> list[pa.RecordBatch]:
    sizes = np.diff(batches.get_offsets(lists["fresh"]))
    keys = {name: np.repeat(lists[name].to_numpy(), sizes) for name in DOCUMENT_KEY}
    return _pack_runs_by_document(
        keys | {"run": lists["fresh"].flatten().to_numpy()}, n_groups
    ).to_batches()


def _group_runs_by_document(runs: DataFrame, n_groups: int) -> DataFrame:
    return parcels.map_groups(
        runs, n_groups, _merge_adjacent_runs, f"{_KEY_SCHEMA}, fresh array<long>"
    )


def _merge_adjacent_runs(runs: Records) -> pa.Table:
    """Collect each document's runs into a list, merging contiguous runs."""
    runs = parcels.taken(
        runs, np.lexsort([runs[name] for name in ("run", *DOCUMENT_KEY)])
    )
    starts, ends = unpack_runs(runs["run"])
    is_doc_start = batches.mark_run_starts(*(runs[name] for name in DOCUMENT_KEY))
    is_run_start = is_doc_start | (starts != np.roll(ends, 1))
    merged_runs = pack_runs(starts[is_run_start], ends[np.roll(is_run_start, -1)])
    run_lists = batches.group_items_by_row(
        merged_runs, np.cumsum(is_doc_start[is_run_start]) - 1, is_doc_start.sum()
    )
    return pa.table(
        {name: runs[name][is_doc_start] for name in DOCUMENT_KEY} | {"fresh": run_lists}
    )


def _split_skewed_pieces(
    texts: DataFrame, width: int, max_bytes: int, stack: ExitStack
) -> DataFrame:
    """Return each distinct piece's first occurrence, re-splitting anchors over ``max_bytes``.

    The final anchor spans the whole window, so pieces that share it can differ only in length.
    """
    unskewed_dfs = []
    for anchor_width in _get_anchor_widths(width):
        pieces = stack.enter_context(
            staged(_get_distinct_pieces(texts, width, anchor_width))
        )
        if anchor_width == width:
            break
        anchor_sizes = pieces.groupBy("anchor").agg(F.sum("bytes").alias("load"))
        skewed_anchors = stack.enter_context(
            staged(anchor_sizes.where(F.col("load") > max_bytes).select("anchor"))
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        texts = pieces.join(skewed_anchors, "anchor", "left_semi")
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces)


def _get_anchor_widths(width: int) -> tuple[int, int, int]:
    return width // 3, width * 4 // 5, width


def _get_distinct_pieces(texts: DataFrame, width: int, anchor_width: int) -> DataFrame:
    pieces = batches.map_batches(
        texts,
        partial(_extract_pieces, width=width, anchor_width=anchor_width),
        f"{_KEY_SCHEMA}, start long, anchor long, recurs boolean, text binary",
    )
    dedup_keys = "anchor", "text", "recurs"
    first_occurrences = pieces.groupBy(*dedup_keys).agg(
        F.min(F.struct(*DOCUMENT_KEY, "start")).alias("first")
    )
    return first_occurrences.select(
        *dedup_keys, "first.*", F.octet_length("text").alias("bytes")
    )


def _extract_anchors(
    batch: pa.RecordBatch, width: int, n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and pack a batch's anchors, so frequent anchors cannot skew their group."""
    data, offsets = batches.flat_bytes(batch["text"])
    piece_batches = list(
        split_into_pieces(
            data,
            *complement_runs(offsets, None, width),
            width,
            _get_anchor_widths(width)[0],
        )
    )
    if not piece_batches:
        return
    pieces = Pieces(*map(np.concatenate, zip(*piece_batches)))
    rows = batches.positions_to_rows(offsets, pieces.starts)
    runs = pack_runs(pieces.starts - offsets[rows], pieces.ends - offsets[rows])
    records = {
        "run": np.where(pieces.uses > 1, _SHARED_ANCHOR_SENTINEL, runs),
        "anchor": pieces.anchors,
    }
    records = _deduplicate_by_anchor(
        {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY} | records
    )
    yield from parcels.packed(records, records["anchor"], n_groups).to_batches()


def _extract_pieces(
    batch: pa.RecordBatch, width: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    """Extract pieces from texts at document offset ``start``, skipping known first-seen windows."""
    data, offsets = batches.flat_bytes(batch["text"])
    first_seen_runs = batch["fresh"] if "fresh" in batch.schema.names else None
    content = data.tobytes()
    shifts = batch["start"].to_numpy() - offsets[:-1]
    for pieces in split_into_pieces(
        data, *complement_runs(offsets, first_seen_runs, width), width, anchor_width
    ):
        rows = batches.positions_to_rows(offsets, pieces.starts)
        spans = zip(pieces.starts.tolist(), (pieces.ends + width - 1).tolist())
        texts = pa.array([content[start:end] for start, end in spans], pa.binary())
        columns = {
            "start": pieces.starts + shifts[rows],
            "anchor": pieces.anchors,
            "recurs": pieces.uses > 1,
            "text": texts,
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns
        )


def _find_first_seen_in_shard(shard: pa.Table, width: int) -> Records:
    """Return the runs of first-seen windows, comparing only pieces with a non-unique anchor."""
    _, inverse, counts = np.unique(
        shard["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    has_shared_anchor = (counts[inverse] > 1) | shard["recurs"].to_numpy()
    starts = shard["start"].to_numpy()
    ends = (
        starts
        + np.diff(batches.get_offsets(shard["text"].combine_chunks()))
        - width
        + 1
    )
    piece_runs = {name: shard[name].to_numpy() for name in DOCUMENT_KEY} | {
        "run": pack_runs(starts, ends)
    }
    first_seen_runs = [parcels.taken(piece_runs, ~has_shared_anchor)]
    if has_shared_anchor.any():
        first_seen_runs.append(
            _find_earliest_windows(shard.filter(has_shared_anchor), width)
        )
    return {
        name: np.concatenate([runs[name] for runs in first_seen_runs])
        for name in piece_runs
    }


def _find_earliest_windows(shard: pa.Table, width: int) -> Records:
    """Return runs covering the first occurrence of each distinct window in a shard of pieces."""
    shard = shard.sort_by([(name, "ascending") for name in (*DOCUMENT_KEY, "start")])
    text, offsets = batches.flat_bytes(shard["text"].combine_chunks())
    window_starts = batches.concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    sorter = SuffixSorter(text)
    is_earliest = np.zeros(len(text), bool)
    for suffixes in sorter.sorted_buckets(window_starts, BUCKET_SUFFIXES):
        group_starts = np.flatnonzero(~sorter.agree_with_previous(suffixes, width))
        is_earliest[np.minimum.reduceat(suffixes, group_starts)] = True
    starts, ends = np.flatnonzero(np.diff(is_earliest, prepend=False)).reshape(-1, 2).T
    rows = batches.positions_to_rows(offsets, starts)
    shifts = (shard["start"].to_numpy() - offsets[:-1])[rows]
    runs = pack_runs(starts + shifts, ends + shifts)
    return {name: shard[name].to_numpy()[rows] for name in DOCUMENT_KEY} | {"run": runs}


def _remove_repeated_spans(
    texts: pa.Array, fresh: pa.Array, width: int, whole_characters: bool
) -> pa.Array:
    """Return the byte spans covered by windows not in ``fresh``, and the remaining bytes."""
    data, offsets = batches.flat_bytes(texts)
    starts, ends = complement_runs(offsets, fresh, width)
    rows, ends = batches.positions_to_rows(offsets, starts), ends + width - 1
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts, ends = (
                starts - is_continuation[starts],
                ends + is_continuation[ends],
            )
    is_span_start = batches.mark_run_starts(rows) | (starts > np.roll(ends, 1))
    starts, ends, rows = (
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        rows[is_span_start],
    )

    retained_segments = [
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    ]
    cumulative_removed = batches.sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    spans = batches.struct_array(start=starts - offsets[rows], end=ends - offsets[rows])
    return batches.struct_array(
        removed=batches.group_items_by_row(spans, rows, len(texts)),
        kept=batches.binary_array(
            np.concatenate(retained_segments), offsets - cumulative_removed
        ),
    )
