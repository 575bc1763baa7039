import math
import random
import string
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from echoless.llm import NgramModel, encode_corpus, queries
from echoless.llm.ngram_trie import PROBABILITIES, quantise, sort_ngrams
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    word_ngrams,
    spaced_words,
    with_edge_case_rows,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
START, END = 0, 1
RNG = random.Random(0)
# One word makes up more than a third of these texts, so its contexts are split across range partitions.
SKEWED_TEXTS = [
    " ".join(RNG.choices(["The", "of", "É", "é", *"abcdefgh"], [9, *[1] * 11], k=size))
    for size in range(90)
]
ROWS = with_edge_case_rows(
    SKEWED_TEXTS + [generate_text(seed, 60) for seed in range(20)]
)


def brute_force_scores(rows, is_training_doc, order):
    """Score rows with a dictionary-based reference implementation of interpolated absolute discounting.

    Yield (doc_id, token count, in-vocabulary token count, unigram score, n-gram score) for each row.
    """
    tokenized_docs = [
        [START, *spaced_words((text or "").translate(ASCII_LOWERCASE_TABLE)), END]
        for _, text in rows
    ]
    training_docs = [
        tokens
        for tokens, (doc_id, _) in zip(tokenized_docs, rows)
        if is_training_doc(doc_id)
    ]
    word_counts = Counter(word for tokens in training_docs for word in tokens[1:])
    successors = defaultdict(Counter)
    discounts = {}
    for n in range(2, order + 1):
        ngram_counts = Counter(
            ngram for tokens in training_docs for ngram in word_ngrams(tokens, n)
        )
        count_of_counts = Counter(ngram_counts.values())
        discounts[n] = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        for ngram, count in ngram_counts.items():
            successors[ngram[:-1]][ngram[-1]] = count
    smoothed_total = word_counts.total() + 0.1 * (len(word_counts) + 1)
    context_totals = {key: counts.total() for key, counts in successors.items()}

    def quantise_probability(p):
        return (
            10 ** -((round(64 * math.sqrt(-math.log10(p))) / 64) ** 2) if p > 0 else 0
        )

    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        unigram_score = ngram_score = 0
        for position, word in enumerate(tokens[1:], 1):
            probability = (word_counts[word] + 0.1) / smoothed_total
            unigram_score += math.log10(probability)
            for n in range(2, min(order, position + 1) + 1):
                if successor_counts := successors.get(
                    context := tuple(tokens[position - n + 1 : position])
                ):
                    backoff_weight = quantise_probability(
                        discounts[n] * len(successor_counts) / context_totals[context]
                    )
                    probability = (
                        quantise_probability(
                            (successor_counts[word] - discounts[n])
                            / context_totals[context]
                        )
                        + backoff_weight * probability
                    )
            ngram_score += math.log10(probability)
        yield doc_id, len(tokens) - 1, sum(
            word in word_counts for word in tokens[1:]
        ), unigram_score, ngram_score


def assert_scores(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1:]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9, atol=1e-9
    )


@pytest.mark.parametrize(
    "order, tokens_per_range, block_bytes",
    [(2, 10**6, 10**6), (3, 150, 9000), (4, 400, 9000)],
)
def test_scores_match_brute_force_regardless_of_trie_partitioning(
    spark, order, tokens_per_range, block_bytes
):
    corpus = encode_corpus(
        create_documents_df(spark, ROWS),
        learn=F.col("doc_id") % 7 != 3,
        block_bytes=block_bytes,
    )
    scores_df = (
        NgramModel.fit(corpus, order=order, tokens_per_range=tokens_per_range)
        .score(corpus)
        .drop("learnt")
    )
    assert_scores(
        scores_df.collect(),
        brute_force_scores(
            ROWS, lambda doc_id: doc_id is not None and doc_id % 7 != 3, order
        ),
    )


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    training_rows = list(enumerate(SKEWED_TEXTS))
    unseen_rows = [(-1, "the OF a"), (-2, "never seen before"), (-3, None)]
    corpus = encode_corpus(create_documents_df(spark, training_rows))
    NgramModel.fit(corpus, tmp_path / "model")
    model = NgramModel(spark, str(tmp_path / "model"))
    scores_df = model.score(
        encode_corpus(
            create_documents_df(spark, unseen_rows), vocabulary=model.vocabulary()
        )
    ).drop("learnt")
    assert_scores(
        scores_df.collect(),
        list(
            brute_force_scores(
                unseen_rows + training_rows, lambda doc_id: doc_id >= 0, 3
            )
        )[:3],
    )
    with pytest.raises(FileExistsError):
        NgramModel.fit(corpus, tmp_path / "model")


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    empty_corpus = encode_corpus(create_documents_df(spark, []))
    model = NgramModel.fit(empty_corpus)
    assert model.score(empty_corpus).collect() == []
    unseen_corpus = encode_corpus(
        create_documents_df(spark, [(1, "two words")]), vocabulary=model.vocabulary()
    )
    assert model.score(unseen_corpus).drop("learnt").collect() == [(1, 3, 0, 0, 0)]


def test_quantisation_error_is_bounded():
    probabilities = np.geomspace(1e-15, 1, 5000)
    relative_errors = np.abs(PROBABILITIES[quantise(probabilities)] / probabilities - 1)
    assert (
        relative_errors.max() < 0.16
        and relative_errors[probabilities > 0.02].max() < 0.05
    )


def test_sort_ngrams_handles_sort_key_overflow():
    ngrams = np.random.default_rng(0).choice([0, 1, 2**35, 2**40], (4, 500))
    unique_ngrams, inverse_indices = sort_ngrams(ngrams)
    assert (
        list(zip(*unique_ngrams)) == sorted(set(zip(*ngrams)))
        and (unique_ngrams[:, inverse_indices] == ngrams).all()
    )


def test_language_model_scores_query_matches_brute_force(spark, sample_folder):
    def is_training_doc(doc_id):
        return crc32(str(doc_id).encode()) % 10 != 0

    actual = queries.language_model_scores(spark, sample_folder).collect()
    rows = queries.read_table(spark, sample_folder).select("doc_id", "text").collect()
    expected = list(brute_force_scores(rows, is_training_doc, 3))
    assert_scores(
        [
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in actual
        ],
        expected,
    )
    assert all(row.held_out != is_training_doc(row.doc_id) for row in actual)
    assert {row.train_tokens for row in actual} == {
        sum(row[1] for row in expected if is_training_doc(row[0]))
    }
