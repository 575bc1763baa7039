import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echoless.llm import queries, remove_repeats
from echoless.llm.bwt import ShardMerge, compute_bwt
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)

SHARDS = st.lists(st.text("ab", max_size=25), min_size=1, max_size=4)
PASSAGE = generate_text("passage", 70, "hard")
ROWS = with_edge_case_rows(
    [
        *(
            f"{generate_text(i, i)} {PASSAGE} {generate_text(-i, 40)}"
            for i in range(30)
        ),
        *(
            f"<{size}{generate_text(size, 99)[:size]}{size}>"[trim:-trim]
            for size in (199, 200, 201)
            for trim in (3, 4)
        ),
        f"{generate_text('twice', 60)} in between {generate_text('twice', 60)}",
        *(
            generate_text("halves", 99)[:150],
            generate_text("halves", 99)[150:300],
            generate_text("halves", 99)[:300],
        ),
        *(
            "a" * 200,
            "b" * 201,
            "cd" * 100 + "c",
            "ef" * 101,
            "short copy",
            "short copy",
        ),
    ]
)


def brute_force_remove_repeats(rows, window_size):
    """Yield (doc_id, length in bytes, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(text, keep_mask))


def assert_equals_brute_force(spark, rows, window_size, **options):
    actual = remove_repeats(
        create_documents_df(spark, rows), window_size, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    )
    assert actual == Counter(brute_force_remove_repeats(rows, window_size))


@settings(max_examples=150, deadline=None)
@given(st.lists(SHARDS, min_size=1, max_size=4), st.integers(1, 30))
def test_shard_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for shard in shards:
        text = "".join(f"{string}\0" for string in shard)
        last_column, suffix_array = compute_bwt(
            np.array(list(map(ord, text)), np.uint16)
        )
        assert last_column.tolist() == [
            ord(text[position - 1]) for position in suffix_array
        ]
        transforms.append(last_column)
        suffixes += [
            text[position:].partition("\0")[0][:depth] for position in suffix_array
        ]
    merge = ShardMerge.of(transforms, depth)
    merged_suffixes = [suffixes[row] for row in merge.rows]
    assert merged_suffixes == sorted(suffixes)
    assert merge.common.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(merged_suffixes)
    ]


def test_removed_spans_match_brute_force(spark):
    assert_equals_brute_force(spark, ROWS, 200)


def test_splitting_skewed_anchors_preserves_results(spark, tiny_groups):
    assert_equals_brute_force(
        spark, ROWS + [(1, PASSAGE)] * 30, 200, crowded_segments=8
    )


@pytest.mark.parametrize("size", [1, 13, 26])
def test_short_windows_over_small_alphabet_match_brute_force(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("a\0é", [12, 3, 1], k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert_equals_brute_force(spark, [*rows, (60, "z")], size)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_hashes_deduplicated_text(spark, tmp_path):
    create_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.repeated_passages(spark, tmp_path)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_remove_repeats(
            ROWS, 200
        )
    )
