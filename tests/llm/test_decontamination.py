import math
from collections import Counter

import numpy as np
import pytest

from echoless.llm import drop_contaminated, queries, questions_and_answers, with_leaks
from echoless.llm.bm25 import FULL_SCORE, BlockMaxIndex, compute_term_weights
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
ITEMS = [
    (0, generate_text("q0", 30), generate_text("a0", 20)),
    (1, generate_text("q1", 25), "la"),
    (2, generate_text("q2", 400), generate_text("a2", 3)),
    (3, generate_text("q3", 6, "hard"), None),
    (4, None, None),
    (5, "", "?!"),
    (None, generate_text("q3", 6, "hard"), ""),
]


def embed_in_text(passage, words_before=90):
    return f"{generate_text(passage, words_before)} {passage} {generate_text(words_before, 150)}"


@pytest.mark.parametrize("min_score", [0.05, 0.3, 0.6, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(min_score):
    rng = np.random.default_rng(1)
    term_probs = 0.7 / np.arange(1, 301) ** 0.6
    weights = (
        (rng.random((200, 300)) < term_probs) * rng.random((200, 300)) / term_probs
    )
    weights = np.ceil(FULL_SCORE * weights / weights.sum(axis=1, keepdims=True)).astype(
        np.int64
    )
    query_matrix = np.vstack(
        [
            rng.random((150, 300)) < 3 * term_probs,
            weights[::7] > 0,
            np.zeros((1, 300), bool),
        ]
    )
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex.build(terms, entries, weights[entries, terms])

    query_ids, query_terms = np.nonzero(query_matrix & weights.any(axis=0))
    actual = sorted(
        zip(*index.search(query_ids, index.term_numbers(query_terms), min_score))
    )
    scores = query_matrix @ weights.T
    expected = zip(*np.nonzero(scores >= round(min_score * FULL_SCORE)))
    assert actual and actual == [
        (query, entry, scores[query, entry] / FULL_SCORE) for query, entry in expected
    ]


def test_term_weights_are_normalized_by_bm25_self_score(spark):
    entries_df = spark.createDataFrame(
        [(0, [1, 1, 2]), (1, [2])], "entry long, terms array<long>"
    )
    repeated_score = math.log(2) * 2 * 2.2 / (2 + 1.65)
    common_score = math.log(1.2) * 2.2 / (1 + 1.65)
    weights = {
        (row.entry, row.term): row.weight / FULL_SCORE
        for row in compute_term_weights(entries_df).collect()
    }
    assert weights == pytest.approx(
        {
            (0, 1): repeated_score / (repeated_score + common_score),
            (0, 2): common_score / (repeated_score + common_score),
            (1, 2): 1,
        }
    )


def test_detects_leaks_regardless_of_position_formatting_and_index_size(spark):
    (
        (_, question, answer),
        (_, other_question, _),
        (_, long_question, _),
        (_, short_question, _),
    ) = ITEMS[:4]
    reworded = " ".join(
        "changed" if i % 10 == 9 else word
        for i, word in enumerate(other_question.split())
    )
    cases = [
        *(
            (embed_in_text(f"{question} {answer}", words_before), [(0, 1, 1)])
            for words_before in range(0, 170, 7)
        ),
        (
            embed_in_text(
                f"Q: “{question.upper().replace(' ', ' — ')}”\n\nThe answer is: {answer}"
            ),
            [(0, 1, 1)],
        ),
        (embed_in_text(question), [(0, 1, 0)]),
        (embed_in_text(answer), [(0, 0, 1)]),
        (f"{generate_text('far', 20_000)} {other_question} la", [(1, 1, 1)]),
        (f"{reworded} la", [(1, 23 / 25, 1)]),
        (embed_in_text(long_question), [(2, 1, 0)]),
        (short_question, [(3, 1, None), (None, 1, None)]),
        (embed_in_text(" ".join(sorted(f"{question} {answer}".split()))), []),
        (embed_in_text(" ".join(question.split()[:8])), []),
    ]
    rows = with_edge_case_rows([text for text, _ in cases])
    docs_df = create_documents_df(spark, rows)
    items_df = spark.createDataFrame(ITEMS + ITEMS[:2], ITEM_SCHEMA)
    results = with_leaks(docs_df, items_df), with_leaks(
        docs_df, items_df, words_per_index=300
    )
    unsharded_df, sharded_df = (df.select("row.doc_id", "leaks") for df in results)
    actual = Counter((doc_id, *leaks) for doc_id, leaks in unsharded_df.collect())
    assert actual == Counter(
        (doc_id, *leaks) for doc_id, leaks in sharded_df.collect()
    ) and actual.total() == len(rows)
    for doc_id, *leaks in actual:
        expected = cases[doc_id][1] if doc_id in range(len(cases)) else []
        assert [
            (leak.item_id, leak.question_overlap, leak.answer_overlap) for leak in leaks
        ] == expected
    assert to_multiset(drop_contaminated(docs_df, items_df)) == to_multiset(
        docs_df.filter(f"doc_id IS NULL OR doc_id >= {len(cases) - 2}")
    )


def test_detects_entry_length_verbatim_excerpt_at_any_offset_of_long_item(spark):
    # The middle of the answer has too few distinct words to retrieve either of the answer's two index entries.
    question = generate_text("long question", 400, "hard")
    answer = " ".join(f"w{i % 5 if 24 <= i < 72 else 100 + i}" for i in range(96))
    words = f"{question} {answer}".split()
    excerpts = [
        words[100:250],
        *(words[start : start + 48] for start in range(len(words) - 47)),
    ]
    contaminated = [
        embed_in_text(" ".join(excerpt), i % 170) for i, excerpt in enumerate(excerpts)
    ]
    contaminated += [
        f"{generate_text('before', words_before)} {' '.join(words[20:68])}"
        for words_before in (0, 80)
    ]
    clean = [
        " ".join(part)
        for part in (
            words[20:67],
            words[67:114],
            [*words[20:60], "changed", *words[61:100]],
        )
    ]
    items_df = spark.createDataFrame(
        [(7, question, answer), (8, question, answer), *ITEMS], ITEM_SCHEMA
    )
    result_df = with_leaks(
        create_documents_df(spark, list(enumerate(contaminated + clean)), partitions=1),
        items_df,
    )
    actual = [
        leaks for _, leaks in sorted(result_df.select("row.doc_id", "leaks").collect())
    ]
    assert [[leak.item_id for leak in leaks] for leaks in actual] == [[8, 7]] * len(
        contaminated
    ) + [[]] * len(clean)
    assert actual[0][0].question_overlap == 150 / 400
    assert 0 < min(leak.score for leaks in actual for leak in leaks) < 0.5


def test_drop_contaminated_handles_empty_inputs(spark):
    docs_df = create_documents_df(spark, [(1, "text"), (2, None)])
    assert to_multiset(
        drop_contaminated(docs_df, spark.createDataFrame([], ITEM_SCHEMA))
    ) == to_multiset(docs_df)
    assert (
        drop_contaminated(
            create_documents_df(spark, []), spark.createDataFrame(ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_extracts_last_sentence_or_line_as_answer(spark):
    items_df = spark.createDataFrame(
        enumerate(["One. Why? So. ", "A\nB", "Whole.", None]),
        "item_id long, text string",
    )
    expected = [
        (0, "One. Why? ", "So. "),
        (1, "A\n", "B"),
        (2, "", "Whole."),
        (3, "", ""),
    ]
    assert to_multiset(questions_and_answers(items_df)) == Counter(expected)


def test_benchmark_leaks_query_flags_contaminated_documents(spark, sample_folder):
    items = [
        row.text
        for row in queries.read_table(spark, sample_folder, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_folder).select("doc_id", "text").collect()
    expected = {doc_id: sum(item in text for item in items) for doc_id, text in docs}
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_folder)
            .select("doc_id", "n_items")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
