import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries, suffix_sorting
from holdfast.llm.anchors import split_into_fragments
from holdfast.llm.buffers import lengths_to_offsets
from holdfast.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from holdfast.llm.suffix_sorting import ScratchAllocator, sort_suffixes
from tests.llm.samples import (
    create_corpus_df,
    replace_words,
    make_edge_case_docs,
    get_physical_plan,
    generate_text,
    load_sample_docs,
)
from tests.support import data_dir

IN_MEMORY_SCRATCH = ScratchAllocator(None, 0)
SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"aaaa"]), max_size=60
).map(b"".join)


def assert_suffix_order_matches_reference(text, depth, scratch):
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text + bytes(depth), np.uint8), depth, scratch
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [text[start : start + depth] for start in expected]
    assert suffix_array.tolist() == expected
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


def reference_substring_dedup(docs, window_size):
    """Yield each document's ID, byte length, removed spans and retained bytes by indexing every window."""
    rows = [
        (doc_id, 2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_rank_by_window = {}
    for doc_id, rank, data in sorted(rows, key=lambda row: row[1]):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                first_rank_by_window.setdefault(data[start : start + window_size], rank)
                < rank
            ):
                removed_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", removed_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_dedup_matches_reference(spark, docs, window_size, sharding):
    rows = remove_duplicate_substrings(
        create_corpus_df(spark, docs), window_size, sharding
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )
    assert actual == Counter(reference_substring_dedup(docs, window_size))


@settings(deadline=None, max_examples=200)
@given(
    SMALL_ALPHABET_BYTES | st.binary(max_size=80),
    st.sampled_from([1, 3, 50]),
    st.sampled_from([2, 7, 2**16]),
)
def test_suffix_and_lcp_arrays_match_reference(text, depth, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sorting, "BATCH", batch_size)
        assert_suffix_order_matches_reference(text, depth, IN_MEMORY_SCRATCH)


def test_suffix_sort_handles_deep_recursion_with_disk_spill(tmp_path):
    prev_text, text = b"a", b"ab"
    while len(text) < 4000:
        prev_text, text = text, text + prev_text
    assert_suffix_order_matches_reference(
        text + generate_text(500, 1).encode() * 2,
        300,
        ScratchAllocator(str(tmp_path), 64),
    )
    assert not os.listdir(tmp_path)


def test_suffix_sort_peak_memory_is_below_input_size(tmp_path, monkeypatch):
    monkeypatch.setattr(suffix_sorting, "BATCH", 2**10)
    text = generate_text(70_000, 1).encode()
    padded = np.frombuffer(text + bytes(8), np.uint8)
    expected = sort_suffixes(padded, 8, IN_MEMORY_SCRATCH)
    tracemalloc.start()
    actual = sort_suffixes(padded, 8, ScratchAllocator(str(tmp_path), 2**10))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(text) / 2 and all(map(np.array_equal, actual, expected))


@pytest.mark.parametrize("window", [1, 7, 8, 9, 10, 25, 50])
def test_equal_windows_have_equal_anchors(window):
    rng = random.Random(window)
    chunks = [rng.randbytes(rng.randint(1, 90)) for _ in range(20)]
    documents = [
        b"".join(rng.choices(chunks, k=length)) for length in (0, 1, 900, 0, 3, 700)
    ]
    data = b"".join(documents)
    fragments = split_into_fragments(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(list(map(len, documents))),
        window,
    )
    anchor_by_window = {}
    for _, start, stop, anchor in zip(*fragments):
        assert all(
            anchor_by_window.setdefault(data[pos : pos + window], anchor) == anchor
            for pos in range(start, stop)
        )
    assert (fragments.stops - fragments.starts).sum() == sum(
        max(len(text) - window + 1, 0) for text in documents
    )


@pytest.mark.parametrize(
    "sharding",
    [
        ShardingConfig(),
        ShardingConfig(
            block_bytes=9000, common_docs=2, ubiquitous_docs=8, max_array_bytes=256
        ),
    ],
    ids=["default", "hot anchors, on disk"],
)
def test_dedup_matches_reference(spark, sharding):
    base_text = generate_text(200, 1)
    passage = generate_text(40, 2)
    texts = [
        base_text,
        base_text,
        passage[:49],
        passage[:50],
        "é" + passage[:49],
        "ü" + passage[:50] + "|",
        passage * 3,
    ]
    texts += [
        "x" * 30,
        "x" * 30,
        "x" * 60,
        "a" * 400,
        "ab" * 200,
        "b" + "ab" * 30,
        "é" * 40,
        "è" + "é" * 30 + "è",
    ]
    texts += [replace_words(base_text, [i * 7], f"v{i}-") for i in range(25)]
    texts += [
        f"{generate_text(9, i)} {passage} {generate_text(9, -i)} {passage}"
        for i in range(10, 15)
    ]
    assert_dedup_matches_reference(
        spark, make_edge_case_docs() + list(enumerate(texts)), 50, sharding
    )


def test_dedup_with_short_window_and_small_alphabet(spark):
    rng = random.Random(3)
    docs = [
        (rng.randint(0, 50), "".join(rng.choices("ab", k=rng.randint(0, 120))))
        for _ in range(80)
    ]
    assert_dedup_matches_reference(
        spark,
        docs,
        13,
        ShardingConfig(block_bytes=500, common_docs=2, ubiquitous_docs=3),
    )


@pytest.mark.parametrize("docs", [[], [(1, None)], [(1, "a" * 100)]])
def test_handles_input_without_cross_document_duplicates(spark, docs):
    assert_dedup_matches_reference(spark, docs, 50, ShardingConfig())


def test_report_matches_reference_on_sample_corpus_and_shuffles_texts_once(spark):
    report_df = queries.repeated_passages(spark, data_dir("sf0.01"))
    assert Counter(map(tuple, report_df.collect())) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in reference_substring_dedup(
            load_sample_docs(), 50
        )
    )
    assert get_physical_plan(report_df).count("ReusedExchange") == 2
