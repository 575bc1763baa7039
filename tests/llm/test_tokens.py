"""Round-trip tests for tokenization, packing and token files, checked against the reference tokenizer's IDs."""

from collections import Counter
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from echoless.llm import (
    TokenFiles,
    assemble_sequences,
    pack_documents,
    queries,
    tokenization,
    write_token_files,
)
from echoless.llm.tokenization import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
ROWS = with_edge_case_rows([generate_text(i, 40 * i) for i in range(20)])
FRAGMENTS = [
    *"aZ9 \t\n\r.,!'$é́Σİ東🙂  \x1c\x85\x00",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(tokenizer_name):
    return Encoder(tokenizer(tokenizer_name), 7)


def encode_text(text, tokenizer_name, end_id):
    return [
        *tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(text, name, 7) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_PIECES", 30)
    for text in (generate_text(seed, 100) for seed in range(5)):
        assert encoder(BYTE_LEVEL).encode(pa.array([text]))[0].tolist() == encode_text(
            text, BYTE_LEVEL, 7
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = Encoder(prefix_space_tokenizer, 70_000).encode(
        pa.array(["One, two.\nThree"])
    )
    assert ids.tolist() == [
        *prefix_space_tokenizer.encode("One, two.\nThree").ids,
        70_000,
    ]


def test_packing_fills_sequences_and_round_trips_documents(spark):
    packed_df = pack_documents(
        create_documents_df(spark, ROWS),
        get_tokenizer_path(WORD_LEVEL),
        end_id=1,
        sequence_length=100,
    )
    pieces, token_stream, rebuilt_docs = (
        sorted(packed_df.collect(), key=lambda row: (row.sequence_id, row.offset)),
        [],
        [],
    )
    for piece in pieces:
        rebuilt_docs += (
            [(piece.doc_id, piece.doc_tokens, [])] if piece.start == 0 else []
        )
        assert (
            divmod(len(token_stream), 100) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 100
        )
        assert (piece.doc_id, piece.start, 4 * piece.length) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
            len(piece.ids),
        )
        token_stream += unpack_token_ids(piece.ids)
        rebuilt_docs[-1][2].extend(unpack_token_ids(piece.ids))
    expected = [(doc_id, encode_text(text, WORD_LEVEL, 1)) for doc_id, text in ROWS]
    assert Counter(
        (doc_id, n_tokens, *ids) for doc_id, n_tokens, ids in rebuilt_docs
    ) == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)

    sequences = (
        assemble_sequences(packed_df, pad_id=9, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        token for row in sequences for token in unpack_token_ids(row.ids)
    ] == token_stream + [9] * (-len(token_stream) % 100)
    assert [tuple(boundary) for row in sequences for boundary in row.boundaries] == [
        (piece.offset, piece.length, piece.doc_id, piece.start) for piece in pieces
    ]


def test_token_files_round_trip_documents_in_order(spark, tmp_path):
    rows = [*ROWS, (-(2**63), "least"), (2**63 - 1, "greatest")]
    write_token_files(
        create_documents_df(spark, rows),
        tmp_path / "a corpus",
        get_tokenizer_path(BYTE_LEVEL),
        2,
        tokens_per_file=500,
    )
    token_files = TokenFiles(spark, str(tmp_path / "a corpus"))
    actual = token_files.read().orderBy("start").collect()
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in actual
    ) == Counter((doc_id, *encode_text(text, BYTE_LEVEL, 2)) for doc_id, text in rows)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    entry = token_files.manifest().orderBy("n_documents").collect()[-1]
    token_file = token_files.open(entry.file)
    file_rows = [row for row in actual if row.start >= entry.start][: entry.n_documents]
    assert [ids.tolist() for ids in token_file] == [
        unpack_token_ids(row.ids) for row in file_rows
    ]
    assert np.bincount(token_file.documents_at(np.arange(entry.n_tokens))).tolist() == [
        row.n_tokens for row in file_rows
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, rows),
            token_files.path,
            get_tokenizer_path(BYTE_LEVEL),
            2,
        )


def test_read_ignores_partial_file_from_failed_task(spark, tmp_path):
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "unfinished.bin").write_bytes(b"TOKENS01")
    token_files = write_token_files(
        create_documents_df(spark, [(5, None)]),
        tmp_path,
        get_tokenizer_path(BYTE_LEVEL),
        2,
    )
    assert [
        (*row[:3], unpack_token_ids(row.ids)) for row in token_files.read().collect()
    ] == [(5, 0, 1, [2])]


def test_packing_and_token_files_handle_empty_input(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(WORD_LEVEL), 1
        ).collect()
        == []
    )
    assert (
        write_token_files(
            create_documents_df(spark, []), None, get_tokenizer_path(BYTE_LEVEL), 2
        )
        .read()
        .collect()
        == []
    )


def test_query_checksums_match_reference_token_ids(spark, tmp_path):
    texts = [None, generate_text(1, 3000), "", generate_text(2, 50)]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = queries.packed_pieces(spark, tmp_path).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(encode_text(text, WORD_LEVEL, 1)) for text in texts
    )
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            encode_text(texts[piece.doc_id], WORD_LEVEL, 1)[piece.start :][
                : piece.length
            ]
        )
    ids = [encode_text(text, BYTE_LEVEL, 2) for text in texts]
    expected = zip(
        range(4),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert to_multiset(queries.stored_tokens(spark, tmp_path)) == Counter(expected)
