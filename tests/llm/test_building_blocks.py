"""Test the array, text and file helpers against plain Python reference implementations."""

import bisect
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echoless.llm.arrays import decode_varints, lengths_to_offsets, encode_varints
from echoless.llm.elias_fano import EliasFano
from echoless.llm.files import mmap_sections, write_sections
from echoless.llm.tasks import map_slices
from echoless.llm.texts import TextBatch, shingles
from tests.llm.corpora import create_documents_df, word_ngrams, spaced_words

few_examples = settings(max_examples=60, deadline=None)
numbers = st.integers(0, 300) | st.integers(0, 2**62)
texts = st.lists(
    st.none() | st.text("ab\x00 \n.é東🙂1", max_size=40), min_size=1, max_size=5
)


def split(values, offsets):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@few_examples
@given(st.lists(st.lists(numbers)))
def test_varints_round_trip(rows):
    flat_values = np.array([value for row in rows for value in row], np.int64)
    assert (
        split(
            *decode_varints(
                encode_varints(flat_values, lengths_to_offsets(list(map(len, rows))))
            )
        )
        == rows
    )


@few_examples
@given(texts)
def test_tokenization_matches_regex(batch):
    text_batch = TextBatch.of(pa.array(["skipped", *batch], pa.string())[1:])
    for words, pattern in (
        (text_batch.spaced_words(), r"[^ \n]+"),
        (text_batch.plain_words(), r"\w+"),
    ):
        expected = [re.findall(pattern, text or "") for text in batch]
        flat_words = [word for text in expected for word in text]
        assert (
            split(
                [word.decode() for word in words.spellings().to_pylist()], words.offsets
            )
            == expected
        )
        assert [
            prefix.decode() for prefix in words.prefixes(2).spellings().to_pylist()
        ] == [word[:2] for word in flat_words]
        assert (
            len(set(flat_words))
            == len(set(words.hashes()))
            == len(set(zip(flat_words, words.hashes())))
        )


@few_examples
@given(texts)
def test_shingle_hashes_map_one_to_one_to_ngrams(batch):
    hashes, offsets = shingles(
        TextBatch.of(pa.array(batch * 2, pa.string())).spaced_words(), 3
    )
    ngrams_per_text = [
        word_ngrams(words, 3) or [tuple(words)] * bool(words)
        for words in map(spaced_words, batch * 2)
    ]
    flat_ngrams = [ngram for ngrams in ngrams_per_text for ngram in ngrams]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_per_text))
    assert (
        len(set(flat_ngrams)) == len(set(hashes)) == len(set(zip(flat_ngrams, hashes)))
    )


def assert_selects_and_searches(values, targets):
    sequence = EliasFano(
        EliasFano.encode(np.array(values, np.int64)).words.view(np.uint8)
    )
    assert sequence[np.arange(len(sequence))].tolist() == values
    indices, is_match = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect.bisect_left(values, value) for value in targets]
    assert is_match.tolist() == np.isin(targets, values).tolist()


@few_examples
@given(st.lists(numbers), st.lists(numbers))
def test_elias_fano_selects_and_finds_successors(values, extra_targets):
    assert_selects_and_searches(sorted(values), values + extra_targets)


def test_elias_fano_handles_long_clustered_sequences():
    values = np.cumsum(np.random.default_rng(0).zipf(1.6, 20_000) - 1).tolist()
    assert_selects_and_searches(
        values, [value + step for value in values for step in (0, 1)]
    )


def test_elias_fano_bits_per_value_is_near_lower_bound():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    min_bits_per_value = np.log2(np.e * values[-1] / len(values))
    assert (
        8 * EliasFano.encode(values).words.nbytes / len(values)
        < min_bits_per_value + 1.5
    )


def test_elias_fano_rejects_decreasing_values():
    with pytest.raises(ValueError, match="never decrease"):
        EliasFano.encode(np.array([2, 1]))


def test_mmap_sections_rejects_wrong_magic_or_truncated_file(tmp_path):
    path = tmp_path / write_sections(
        tmp_path.as_uri(), b"SAMPLE01", [np.arange(3, dtype=np.uint8), np.arange(2)]
    )
    assert [len(section) for section in mmap_sections(path.as_uri(), b"SAMPLE01")] == [
        3,
        16,
    ]
    with pytest.raises(ValueError, match="is not a"):
        mmap_sections(path.as_uri(), b"ANOTHER1")
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="bytes instead of"):
        mmap_sections(path.as_uri(), b"SAMPLE01")


def test_map_slices_limits_slice_size(spark):
    df = create_documents_df(
        spark, [(doc_id, "x" * 1000) for doc_id in range(100)], partitions=1
    ).select("text")
    sizes = [
        row.size
        for row in map_slices(
            df, lambda batch: [[len(batch)]], "size int", 10_000
        ).collect()
    ]
    assert sum(sizes) == 100 and max(sizes) <= 10
