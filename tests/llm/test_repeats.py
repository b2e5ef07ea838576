"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockstrata.llm import repeats
from stockstrata.llm.corpus import key_columns, read_table
from stockstrata.llm.repeats import find_repeats, remove_repeats, repeat_report
from stockstrata.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm import samples
from tests.llm.samples import documents, generate_prose


def reference_remove_repeats(
    rows: list[tuple], width: int = 100
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return results


def collect_repeat_results(docs, **options) -> dict[int, tuple[list, bytes]]:
    rows = find_repeats(docs, **options).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    }


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"\xff\0", b"abc" * 11]), st.integers(1, 70)
        ),
        max_size=8,
    ),
    st.sampled_from([4, 64, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(parts, bucket_size):
    text = b"".join(part * count for part, count in parts)
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = sorter.sorted_buckets(np.arange(len(text)), bucket_size)
    suffixes = [int(start) for bucket in buckets for start in bucket]
    assert suffixes == sorted(range(len(text)), key=lambda start: text[start:])


def test_buckets_stay_near_target_size():
    text = np.frombuffer(generate_prose(0, 5000).encode(), np.uint8)
    buckets = list(SuffixSorter(text).sorted_buckets(np.arange(len(text)), 1024))
    assert len(buckets) > 20 and max(map(len, buckets)) < 2048


def test_removes_only_later_occurrences_meeting_min_length(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:99]})"),
        (4, passage[:50]),
        (5, passage[50:]),
        (6, "z" * 101),
        (7, f"{passage}{passage}"),
    ]
    result = collect_repeat_results(documents(spark, rows))
    assert {doc_id: spans for doc_id, (spans, _) in result.items() if spans} == {
        2: [(1, 101)],
        6: [(1, 101)],
        7: [(0, 200)],
    }
    assert result == reference_remove_repeats(rows)


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(100, 8_000), (8, 2_000), (37, 1 << 20)]
)
def test_skewed_anchors_and_small_shards_match_brute_force(spark, width, shard_bytes):
    line = generate_prose(1, 12)
    passage = generate_prose(2, 60)
    rows = [
        (n, f"{generate_prose(n, 20)} {line} {generate_prose(-n - 500, 9)}")
        for n in range(10, 110)
    ]
    rows += [
        (n, f"{generate_prose(n, 5)}{passage[n % 7 :]}{generate_prose(n + 99, 5)}")
        for n in range(200, 260)
    ]
    rows += [(n, "la " * (n * 13 % 1500) + "é" * (n % 90)) for n in range(300, 320)]
    rows += [(n, passage) for n in range(400, 480)]
    result = collect_repeat_results(
        documents(spark, rows), min_bytes=width, shard_bytes=shard_bytes
    )
    assert result == reference_remove_repeats(rows, width)


def test_text_without_repeats_is_encoded_as_single_run(spark):
    rows = [(n, random.Random(n).randbytes(2500).hex()) for n in range(20)]
    texts = documents(spark, rows).select(*key_columns(), "text")
    first_seen = repeats._find_first_seen_windows(
        texts, 100, shard_bytes=1_000
    ).collect()
    assert {row.id: row.fresh for row in first_seen} == {
        n: [5000 - 99] for n in range(20)
    }


def test_anchors_are_deduplicated_into_one_row_per_group():
    texts = [random.Random(n % 2).randbytes(2500).hex() for n in range(50)]
    batch = pa.record_batch({"id": range(50), "digest": range(50), "text": texts})
    (anchor_batch,) = repeats._extract_anchors(batch, width=100, n_groups=4)
    anchors = anchor_batch["anchor"].flatten().to_pylist()
    assert len(anchor_batch) == 4 and len(anchors) == len(set(anchors)) > 200


def test_sorts_only_segments_with_candidate_duplicate_windows():
    shard = {
        "id": [1, 2, 3, 4],
        "digest": [0] * 4,
        "start": [0] * 4,
        "anchor": [7, 7, 8, 9],
        "recurs": [False, False, False, True],
        "text": [b"abcdefghi", b"abcdefghj", b"0123456789", b"z" * 12],
    }
    with patch.object(repeats, "SuffixSorter", wraps=SuffixSorter) as sorter:
        first_seen = repeats._find_first_seen_in_shard(pa.table(shard), width=8)
    assert sorter.call_args.args[0].tobytes() == b"abcdefghiabcdefghj" + b"z" * 12
    assert sorted(zip(first_seen["id"], first_seen["run"])) == [
        (1, 2),
        (2, 1 << 32 | 2),
        (3, 3),
        (4, 1),
    ]


def test_removal_respects_utf8_character_boundaries(spark):
    passage = generate_prose(3, 40)
    docs = documents(spark, [(1, f"é{passage}é"), (2, f"a©{passage}èb")])
    result = {
        row.doc_id: (row.text, row.n_chars) for row in remove_repeats(docs).collect()
    }
    assert result == {1: (f"é{passage}é", len(passage) + 2), 2: ("ab", 2)}


def test_preserves_all_edge_case_rows(spark):
    rows = [*samples.make_edge_case_rows(), (None, generate_prose(7), "web")]
    docs = samples.with_clashing_columns(documents(spark, rows))
    result = find_repeats(docs.withColumn("kept", docs.lang)).collect()
    samples.assert_clashing_columns_preserved(result)
    assert len(result) == len(rows)
    changed = [row for row in result if row.kept != (row.text or "").encode()]
    assert {(row.doc_id, row.text, bytes(row.kept)) for row in changed} == {
        (2**62, generate_prose(1), b""),
        (None, generate_prose(7), b""),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []


def test_rejects_min_bytes_below_eight(spark):
    with pytest.raises(ValueError, match="at least 8"):
        find_repeats(documents(spark, []), min_bytes=7)


def test_report_matches_brute_force(spark, small_landing):
    rows = (
        read_table(spark, small_landing, "documents").select("doc_id", "text").collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = {
        (
            n,
            sizes[n],
            sizes[n] - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for n, (spans, deduped) in reference_remove_repeats(rows).items()
    }
    assert set(map(tuple, repeat_report(spark, small_landing).collect())) == expected
