"""Test the rule ledger against brute-force and SQL references, and the quality classifier on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from echoless.llm import (
    QualityClassifier,
    ablate_rules,
    apply_policy,
    compare_policies,
    queries,
    read_ledger,
    rule_ledger,
    write_ledger,
)
from echoless.llm.network import MLPClassifier
from echoless.llm.quality_classifier import WordVectors
from echoless.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    Rule,
    mask_of,
)
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    run_sql,
    word_ngrams,
    spaced_words,
    to_multiset,
    with_edge_case_rows,
)

GOOD_TEXT = generate_text("good", 120, "hard")
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49, "hard"),
    "repeated_phrases": " ".join(GOOD_TEXT.split() * 2),
    "too_many_symbols": GOOD_TEXT.replace(" ", " #", 20),
    "repeated_lines": GOOD_TEXT
    + "".join(f"\nmenu\n{word}" for word in generate_text(2, 30, "hard").split()),
    "mostly_capitals": GOOD_TEXT.upper(),
    "too_few_letters": " ".join(map(str, range(1000, 1100))),
    "odd_word_length": " ".join(word * 3 for word in GOOD_TEXT.split()),
    "mostly_bullets": "• " + GOOD_TEXT.replace("\n", "\n - "),
    "trailing_ellipses": GOOD_TEXT.replace("\n", ".. \n"),
}
ROWS = with_edge_case_rows(
    [
        GOOD_TEXT,
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "a b c x a b c\n\n \n \nx\nx\r\nx",
        "ab c d a bc d",
    ]
)


def compute_quality_metrics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigram_counts = Counter(trigrams := word_ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(
        rule_ledger(create_documents_df(spark, ROWS)).toArrow()
    )


def test_quality_metrics_match_brute_force(ledger):
    metrics_df = ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_multiset(metrics_df) == Counter(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in ROWS
    )


def test_each_failed_rule_sets_its_bit_and_one_advisory_failure_is_tolerated(ledger):
    verdicts = {
        row.doc_id: (row.failures, row.kept) for row in apply_policy(ledger).collect()
    }
    assert verdicts[0] == (0, True)
    assert all(
        verdicts[doc_id] == (mask_of("too_few_words"), False)
        for doc_id, text in ROWS
        if not text
    )
    for doc_id, rule_name in enumerate(LOW_QUALITY_TEXTS, 1):
        assert verdicts[doc_id] == (
            mask_of(rule_name),
            bool(mask_of(rule_name) & CURRENT_POLICY.advisory),
        )


def test_rule_ablation_and_policy_comparison_match_brute_force(ledger):
    ledger_rows = ledger.collect()

    def passes_policy(failure_mask, policy=CURRENT_POLICY):
        return (
            not failure_mask & policy.required
            and (failure_mask & policy.advisory).bit_count() <= policy.tolerated
        )

    expected = Counter()
    for rule in RULES:
        ablated_rows = [
            (row.failures ^ 1 << rule.bit, row)
            for row in ledger_rows
            if row.failures >> rule.bit & 1
        ]
        recovered_word_counts = [
            row.n_words
            for mask, row in ablated_rows
            if passes_policy(mask) and not passes_policy(row.failures)
        ]
        remaining_masks = [mask for mask, _ in ablated_rows] or [0]
        cooccurrence_masks = np.bitwise_and.reduce(
            remaining_masks
        ), np.bitwise_or.reduce(remaining_masks)
        expected[
            rule.name,
            len(ablated_rows),
            len(recovered_word_counts),
            sum(recovered_word_counts),
            *cooccurrence_masks,
        ] += 1
    assert to_multiset(ablate_rules(ledger)) == expected
    changes = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).collect()
    assert {row[:2]: row.n_documents for row in changes} == Counter(
        (passes_policy(row.failures, BASE_POLICY), passes_policy(row.failures))
        for row in ledger_rows
    )


def test_custom_rules_run_without_python_udfs_or_shuffle(spark, sample_folder):
    verdicts_df = apply_policy(
        rule_ledger(
            queries.read_table(spark, sample_folder),
            [Rule(62, "short", "n_words < 500")],
        ),
        Policy(3, 1 << 62),
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "Exchange"))
    assert verdicts_df.where("kept").selectExpr("min(n_words) >= 500").first()[0]


def test_filtering_by_verdict_does_not_recompute_metrics(spark, sample_folder):
    verdicts_df = apply_policy(rule_ledger(queries.read_table(spark, sample_folder)))
    unfiltered_plan, filtered_plan = (
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (verdicts_df, verdicts_df.where("kept"))
    )
    assert (
        unfiltered_plan.count("regexp_extract_all")
        == filtered_plan.count("regexp_extract_all")
        > 0
    )


def test_saved_ledger_requires_matching_rule_definitions(spark, tmp_path):
    df = create_documents_df(spark, [(1, GOOD_TEXT), (2, None)])
    write_ledger(df, tmp_path)
    assert to_multiset(read_ledger(spark, tmp_path, RULES[:2])) == to_multiset(
        rule_ledger(df)
    )
    with pytest.raises(ValueError, match="too_few_words"):
        read_ledger(spark, tmp_path, [Rule(0, "too_few_words", "n_words < 20")])
    with pytest.raises(FileExistsError):
        write_ledger(df, tmp_path)


def test_empty_input_produces_empty_ledger(spark):
    assert ablate_rules(rule_ledger(create_documents_df(spark, []))).collect() == []
    assert apply_policy(write_ledger(create_documents_df(spark, []))).collect() == []


def test_rule_verdicts_query_matches_reference_sql(spark, sample_folder, tmp_path):
    create_documents_df(spark, ROWS).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (sample_folder, tmp_path):
        assert to_multiset(queries.rule_verdicts(spark, data_dir)) == run_sql(
            queries.RULE_VERDICTS_SQL, data_dir
        )


def test_words_with_same_context_have_same_vector(spark):
    texts = [
        "the old cat sat down",
        "the old dog sat down",
        "some other words stand here",
        "alone",
        None,
    ]
    vectors = WordVectors.fit(create_documents_df(spark, list(enumerate(texts))))
    cat_vector, dog_vector, unrelated_vector, no_context_vector = vectors.pool(
        pa.array(["cat", "dog", "words", "alone"])
    )[:, :64]
    assert (
        cat_vector @ dog_vector == pytest.approx(1)
        and abs(cat_vector @ unrelated_vector) < 0.6
        and not no_context_vector.any()
    )
    assert (
        WordVectors.fit(
            create_documents_df(spark, list(enumerate(texts)), partitions=1)
        ).table
        == vectors.table
    ).all()


def test_calibration_improves_brier_score_of_overfitted_model():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4100, 10))
    targets = (rng.random(4100) < np.where(features[:, 0] > 0, 0.8, 0.2)).astype(float)
    uncalibrated = MLPClassifier.fit(features[:100], targets[:100])
    calibrated = uncalibrated.calibrated(features[100:2100], targets[100:2100])
    brier_scores = [
        np.mean((model.probabilities(features[2100:]) - targets[2100:]) ** 2)
        for model in (calibrated, uncalibrated)
    ]
    assert calibrated.temperature > 1 and brier_scores[0] < min(brier_scores[1], 0.25)


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = with_edge_case_rows(
        [generate_text(i, 80).replace(" ", " " if i % 2 else " | ") for i in range(120)]
    )
    edge_case_labels = [
        (None, 1),
        (3, None),
        (5, 7),
        (7, 1),
        (9000, 0),
        (9000, 1),
        (123456, 1),
    ]
    labels_df = spark.createDataFrame(
        [(i, i % 2) for i in range(80)] + edge_case_labels, "doc_id int, quality int"
    )
    df = create_documents_df(spark, rows)
    scores = df.select(
        "doc_id", "text", QualityClassifier.fit(df, labels_df, max_examples=70).score()
    ).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, _, score in scores)
    assert all(
        (score >= 0.5) == doc_id % 2
        for doc_id, _, score in scores
        if doc_id in range(80, 120)
    )
    assert np.ptp([score for _, text, score in scores if not text]) < 1e-9


def test_classifier_save_and_load_preserves_scores(spark, tmp_path):
    df = create_documents_df(
        spark,
        [(i, generate_text(i, 30, "hard" if i % 2 else "soft")) for i in range(40)],
    )
    classifier = QualityClassifier.fit(
        df, df.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    classifier.save(spark, tmp_path)
    scores = np.array(
        df.select(
            classifier.score(), QualityClassifier.load(spark, tmp_path).score()
        ).collect()
    )
    assert (
        classifier.network.temperature != 1
        and np.ptp(scores) > 0.5
        and (scores[:, 0] == scores[:, 1]).all()
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    classifier = QualityClassifier.fit(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert to_multiset(
        create_documents_df(spark, [(1, "text"), (2, None)]).select(classifier.score())
    ) == {(0.5,): 2}
    assert create_documents_df(spark, []).select(classifier.score()).collect() == []


def test_accuracy_on_held_out_labels(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    predictions_df = (
        queries.quality_scores(spark, sample_folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.15 and positive_rate_by_label[1] > 0.95
