"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing each section separately would count tokens that the model never sees, because BPE merges
cross section boundaries. Instead, each token's character span is joined to the sections it
overlaps, and a token that crosses a boundary is attributed to exactly one of them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import batches, corpus
from stockstrata.llm.bpe import SLICE_BYTES, Tokenizer, build_tokenizer

ATTRIBUTION_RULES = ("largest", "first", "last")
LINE_PATTERN = r"[^\n]+"
SENTENCE_PATTERN = r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+"

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long, section_tokens array<long>"
)


def count_section_tokens(
    docs_df: DataFrame, sections: Column, tokenizer: Tokenizer, rule: str = "largest"
) -> DataFrame:
    """Add total and per-section token counts for each row's ``text``.

    The new columns are ``n_tokens``; ``section_tokens``, the count for each section in input
    order; ``n_outside``, the remaining tokens that overlap no section; and
    ``n_crossing``, the tokens that cross a section boundary.

    Rows are processed independently, so duplicates get the same counts. A null text has no tokens,
    and a null array has no sections. A null, empty or out-of-range section has a count of 0.

    Args:
        docs_df: DataFrame with a ``text`` column.
        sections: Array of structs with ``start`` and exclusive ``end``, as 0-based code point offsets.
            Sections may be unsorted and have gaps. Each is truncated where the next one starts.
        tokenizer: The result of ``build_tokenizer``.
        rule: Which overlapping section a boundary-crossing token is attributed to: the ``first``,
            the ``last``, or the one with the ``largest`` character overlap (ties go to the first).
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule!r}"
        )
    count_udf = batches.batch_udf(
        partial(_count_batch_tokens, tokenizer=tokenizer, rule=rule),
        _COUNTS_SCHEMA,
        SLICE_BYTES,
    )
    bounds = (
        F.coalesce(sections[field], F.array()).cast("array<long>")
        for field in ("start", "end")
    )
    return corpus.with_struct_fields(
        docs_df, count_udf(corpus.sanitize_utf8("text"), *bounds)
    )


def find_section_spans(text: Column | str, pattern: str) -> Column:
    """Return the match spans of a regex such as ``LINE_PATTERN`` or ``SENTENCE_PATTERN``."""
    spans_udf = batches.batch_udf(
        partial(_find_spans, pattern=re.compile(pattern)), _SPANS_SCHEMA
    )
    return spans_udf(corpus.sanitize_utf8(text))


def concat_fields_with_spans(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns, treating nulls as empty, and return the text and each field's span."""
    spans, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(corpus.or_empty(field))
        spans.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return F.concat_ws(separator, *map(corpus.or_empty, fields)), F.array(*spans)


def sentence_token_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report total and per-sentence token counts for each document."""
    docs_df = corpus.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    sentences = find_section_spans("text", SENTENCE_PATTERN)
    return count_section_tokens(docs_df, sentences, build_tokenizer(docs_df)).drop(
        "text"
    )


def _find_spans(texts: pa.Array, pattern: re.Pattern) -> pa.Array:
    matches = (map(re.Match.span, pattern.finditer(text)) for text in texts.to_pylist())
    row_spans = [(row, *span) for row, spans in enumerate(matches) for span in spans]
    rows, starts, ends = np.array(row_spans, np.int64).reshape(-1, 3).T
    return batches.group_items_by_row(
        batches.struct_array(start=starts, end=ends), rows, len(texts)
    )


def _count_batch_tokens(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, tokenizer: Tokenizer, rule: str
) -> pa.Array:
    """Count tokens per section with an interval join over the batch's concatenated texts."""
    data, byte_offsets = batches.flat_bytes(texts)
    char_offsets = batches.sizes_to_offsets(data & 0xC0 != 0x80)
    ids, token_offsets = tokenizer.ids_of(texts)
    token_sizes = np.diff(batches.get_offsets(tokenizer.vocabulary.value.tokens))
    token_bounds = batches.sizes_to_offsets(token_sizes[ids])
    token_spans = (
        char_offsets[token_bounds[:-1] + 1] - 1,
        char_offsets[token_bounds[1:]],
    )

    rows = np.repeat(np.arange(len(texts)), np.diff(batches.get_offsets(starts)))
    section_idx, section_spans = _sort_non_empty_sections(
        starts.flatten(), ends.flatten(), rows, char_offsets[byte_offsets]
    )
    n_contained, assigned_sections = _assign_tokens_to_sections(
        *token_spans, *section_spans, rule
    )
    counts = np.bincount(section_idx[assigned_sections], minlength=len(rows))
    counts[section_idx] += n_contained

    n_tokens = np.diff(token_offsets)
    return batches.struct_array(
        n_tokens=n_tokens,
        n_crossing=np.bincount(
            rows[section_idx[assigned_sections]], minlength=len(texts)
        ),
        n_outside=n_tokens - np.bincount(rows, counts, len(texts)).astype(np.int64),
        section_tokens=batches.group_items_by_row(counts, rows, len(texts)),
    )


def _sort_non_empty_sections(
    starts: pa.Array, ends: pa.Array, rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the indices and spans of the non-empty sections, sorted by start offset."""
    text_starts = offsets[rows]
    lengths = np.diff(offsets)[rows]
    starts = text_starts + starts.fill_null(2**62).to_numpy().clip(0, lengths)
    ends = text_starts + ends.fill_null(0).to_numpy().clip(0, lengths)
    indices = np.argsort(starts, kind="stable")
    indices = indices[starts[indices] < ends[indices]]
    ends[indices[:-1]] = np.minimum(ends[indices[:-1]], starts[indices[1:]])
    indices = indices[starts[indices] < ends[indices]]
    return indices, (starts[indices], ends[indices])


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's count of fully contained tokens, and each crossing token's section."""
    first = np.searchsorted(token_ends, starts, "right")
    last = np.searchsorted(token_starts, ends) - 1
    crosses_start = token_starts[first] < starts
    crosses_end = (token_ends[last] > ends) & ~(crosses_start & (first == last))

    section_idx = np.concatenate(
        [np.flatnonzero(crosses_start), np.flatnonzero(crosses_end)]
    )
    token_idx = np.concatenate([first[crosses_start], last[crosses_end]])
    overlap_starts = np.maximum(token_starts[token_idx], starts[section_idx])
    overlaps = np.minimum(token_ends[token_idx], ends[section_idx]) - overlap_starts
    precedence = {"largest": -overlaps, "first": section_idx, "last": -section_idx}[
        rule
    ]
    order = np.lexsort((section_idx, precedence, token_idx))
    return (
        last + 1 - first - crosses_start - crosses_end,
        section_idx[order][batches.mark_run_starts(token_idx[order])],
    )
