import random
from collections import Counter
from itertools import combinations

import pytest

from echoless.llm import (
    Similarity,
    drop_near_duplicates,
    queries,
    similar_pairs,
    similarity_classes,
)
from echoless.llm.jaccard_join import _JaccardSelfJoin
from echoless.llm.prefix_filter import MAX_RARE_DOC_FREQUENCY, regroup_by_rare_ngrams
from echoless.llm.scratch import ScratchSpace
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    run_sql,
    word_ngrams,
    spaced_words,
    to_multiset,
    with_edge_case_rows,
)


def mutate_text(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


NUMBERED_WORDS = [f"w{i}" for i in range(400)]
ROWS = with_edge_case_rows(
    [
        *(
            mutate_text(generate_text("crowd", 150), seed, seed % 4)
            for seed in range(40)
        ),
        *(" ".join(NUMBERED_WORDS[start : start + 100]) for start in range(0, 80, 8)),
        *(" ".join(NUMBERED_WORDS[300 : 300 + size]) for size in (54, 44, 43)),
        *(
            f"{generate_text('shared passage', 100)} {generate_text(seed, 25)}"
            for seed in range(10)
        ),
        *("Two words", "two\nWORDS", "two words more"),
    ]
)


def brute_force_similar_pairs(texts):
    ngram_sets = {
        text: set(word_ngrams(words, 5) or [tuple(words)])
        for text in texts
        if (words := spaced_words(text.lower()))
    }
    pairs = {
        (a, b): len(ngram_sets[a] & ngram_sets[b]) / len(ngram_sets[a] | ngram_sets[b])
        for a, b in combinations(ngram_sets, 2)
    }
    return {pair: jaccard for pair, jaccard in pairs.items() if jaccard >= 0.8}


def min_doc_id(texts):
    return min(
        (
            doc_id
            for doc_id, text in ROWS
            if (text or "") in texts and doc_id is not None
        ),
        default=None,
    )


@pytest.fixture(scope="module")
def truth():
    text_counts = Counter(text or "" for _, text in ROWS)
    links = brute_force_similar_pairs(text_counts)
    classes = {text: {text} for text in text_counts}
    n_links = text_counts.copy()
    for a, b in links:
        classes.update(dict.fromkeys(merged := classes[a] | classes[b], merged))
        n_links.update({a: text_counts[b], b: text_counts[a]})
    rows = [(doc_id, text or "") for doc_id, text in ROWS]
    return links, [
        (doc_id, min_doc_id(classes[text]), n_links[text] - 1, min_doc_id({text}))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("block_weight", [250_000, 3_000])
def test_classes_and_link_counts_match_brute_force(spark, truth, block_weight):
    assert to_multiset(
        similarity_classes(
            create_documents_df(spark, ROWS), Similarity(block_weight=block_weight)
        )
    ) == Counter(truth[1])


def test_similar_pairs_are_unique_and_threshold_is_inclusive(spark, truth):
    expected = Counter(
        (*sorted([min_doc_id({a}), min_doc_id({b})]), jaccard)
        for (a, b), jaccard in truth[0].items()
    )
    assert 0.8 in truth[0].values()
    assert (
        to_multiset(
            similar_pairs(
                create_documents_df(spark, ROWS), Similarity(block_weight=3_000)
            )
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_class(spark, truth):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df, Similarity(block_weight=3_000))
    expected = {
        row for row, (doc_id, class_id, *_) in zip(ROWS, truth[1]) if doc_id == class_id
    }
    assert deduplicated_df.columns == docs_df.columns and to_multiset(
        deduplicated_df.select("doc_id", "text")
    ) == Counter(expected)


def test_skewed_bucket_is_tiled_and_comparisons_within_core_are_skipped(spark):
    texts = [
        mutate_text(generate_text("crowd", 300), seed, 1) for seed in range(200)
    ] + [generate_text("copied", 200)] * 200
    similarity = Similarity(block_weight=14_000)
    with ScratchSpace() as scratch:
        join = _JaccardSelfJoin(
            create_documents_df(spark, list(enumerate(texts))), similarity, scratch
        )
        tiles_df = join.compare(
            join.meetings(), similarity, lambda tile, *_: [[len(tile)]], "size int"
        )
        assert 20 < max(row.size for row in tiles_df.collect()) < 70
        cores_df = join._cores(0.9)
        assert cores_df.count() == 200 and join.meetings(cores_df).isEmpty()


def test_prunes_template_only_candidates_without_losing_links(spark):
    def make_page(name, n_words):
        return " ".join(
            [*NUMBERED_WORDS[:104], *(f"{name}-{i}" for i in range(n_words))]
        )

    unrelated = [make_page(i, 35) for i in range(400)]
    near_duplicates = [make_page(i, 33) for i in range(10)]
    # With 25 extra words a page matches the bare template exactly at the threshold; with 26 it can be regrouped by rare n-grams.
    borderline = [
        make_page("edge", 0),
        make_page("edge", 25),
        make_page("edge", 26),
        make_page("other", 25),
        make_page("another", 26),
    ]
    texts = [*unrelated, *near_duplicates, *borderline]
    similarity = Similarity(block_weight=3_000)
    n_links = Counter(
        text for pair in brute_force_similar_pairs(texts) for text in pair
    )
    with ScratchSpace() as scratch:
        join = _JaccardSelfJoin(
            create_documents_df(spark, list(enumerate(texts))), similarity, scratch
        )
        assert sum(len(row.partners) for row in join.meetings().collect()) < 40
        actual_df = join.classes(core_similarity=0.9).select(
            "representative", "n_links"
        )
        assert to_multiset(actual_df) == Counter(
            (doc_id, n_links[text]) for doc_id, text in enumerate(texts)
        )


def test_regrouped_document_shares_a_bucket_with_every_match(spark):
    rng = random.Random(0)
    ngram_pools = [range(start, start + 12) for start in range(100, 400, 10)]
    ngram_sets = [
        {*range(20), *rng.sample(rng.choice(ngram_pools), rng.randrange(12))}
        for _ in range(3 * MAX_RARE_DOC_FREQUENCY)
    ]
    rows = [
        (node, len(ngrams), ngram)
        for node, ngrams in enumerate(ngram_sets)
        for ngram in ngrams
    ]
    with ScratchSpace() as scratch:
        results = regroup_by_rare_ngrams(
            spark.createDataFrame(rows, "node long, size int, ngram long"), 0.8, scratch
        )
        regrouped_nodes, postings = (df.collect() for df in results)
    buckets = [
        {bucket for posting_node, bucket in postings if posting_node == node}
        for node in range(len(ngram_sets))
    ]
    assert {node for (node,) in regrouped_nodes} == {
        node for node, ngrams in enumerate(ngram_sets) if len(ngrams) > 25
    }
    links = [
        (a, b)
        for (a,) in regrouped_nodes
        for b, other in enumerate(ngram_sets)
        if len(ngram_sets[a] & other) / len(ngram_sets[a]) >= 0.8
    ]
    assert len(links) > 2 * len(regrouped_nodes) and all(
        buckets[a] & buckets[b] for a, b in links
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1, 0.9)]
)
def test_banding_maximizes_rows_per_band_at_target_recall(threshold, recall):
    bands, rows = Similarity(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 128 and 1 - (1 - threshold**rows) ** bands >= recall
    assert 1 - (1 - threshold ** (rows + 1)) ** (128 // (rows + 1)) < recall


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Similarity(threshold=0.01).banding()


def test_similarity_classes_handles_empty_input(spark):
    assert similarity_classes(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_classes_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(queries.SIMILARITY_CLASSES_SQL, sample_folder)
    assert to_multiset(queries.near_duplicate_classes(spark, sample_folder)) == expected
