"""Tests for PII sanitization. All addresses, numbers and names are synthetic test data."""

import math
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echoless.llm import PrivacyPolicy, queries, sanitize, with_sanitized
from echoless.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- (é🙂01\n",
    "@b.c",
    "255.",
    "256.",
    "0001.",
    "1.2.",
    "4111 1111 1111 1111",
    "+1 555",
    "0100 99",
]
TRICKY_TEXTS = [
    "🙂 é a@example.com_b@example.org @example.net@example.com x@y",
    "192.0.2.1.7 256.0.2.1 192.0.2.0001 1.1.1.1",
    "4111-1111-1111-1111, 4111 1111 1111 1112, 4111 1111 1111 1111 2030",
    "+1 (202) 555-0100. +1 555 0100, +378282246310005 and +1((((((202)))))) 555-0100",
    "192.0.2.1@example.com",
]


def brute_force_identifiers(text):
    def is_valid(kind, candidate):
        digits = list(map(int, re.findall("[0-9]", candidate)))[::-1]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + position % 2))))
            for position, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def brute_force_spans(texts):
    """Yield the spans to redact in each text under the default policy."""
    words_by_doc = [
        [(match[0].lower(), *match.span()) for match in re.finditer(r"[^\W_]+", text)]
        for text in texts
    ]
    term_doc_freq = Counter(
        term
        for words in words_by_doc
        for term in {term for word, _, _ in words for term in (word, word[:3])}
    )
    spans_by_doc = list(map(brute_force_identifiers, texts))
    non_entity_words_by_doc = []
    pairs_by_doc = []
    entity_doc_freq = Counter()
    for text, words, spans in zip(texts, words_by_doc, spans_by_doc):
        non_entity_words = [
            word
            for word in words
            if all(word[2] <= start or end <= word[1] for _, start, end in spans)
        ]
        identifiers = ((kind, text[start:end].lower()) for kind, start, end in spans)
        entities = {
            re.sub(r"\D", "", value) if kind in ("card", "phone") else value
            for kind, value in identifiers
        }
        entity_doc_freq.update(entities)
        non_entity_words_by_doc.append(non_entity_words)
        pairs_by_doc.append(
            {
                (entity, term)
                for entity in entities
                for word, _, _ in words
                for term in (word, word[:3])
            }
        )
    cooccurrence_counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    support = Counter(
        pair for pairs in dict(zip(texts, pairs_by_doc)).values() for pair in pairs
    )

    def is_quasi_identifier(entity, term):
        pmi = math.log(
            cooccurrence_counts[entity, term]
            * len(texts)
            / (entity_doc_freq[entity] * term_doc_freq[term])
        )
        return support[entity, term] >= 2 and pmi > 0.8 * math.log(
            len(texts) / entity_doc_freq[entity]
        )

    for spans, non_entity_words, pairs in zip(
        spans_by_doc, non_entity_words_by_doc, pairs_by_doc
    ):
        quasi_identifiers = {
            term for entity, term in pairs if is_quasi_identifier(entity, term)
        }
        term_spans = [
            ("removed" if word[:3] in quasi_identifiers else "generalised", *span)
            for word, *span in non_entity_words
            if word in quasi_identifiers
        ]
        yield sorted(spans + term_spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_find_identifiers_matches_brute_force(text):
    assert sorted(find_identifiers(text)) == sorted(brute_force_identifiers(text))


def test_long_runs_of_letters_or_digits_take_linear_time():
    text = (
        "a" * 500_000
        + " "
        + "0" * 500_000
        + "1.2.3.4 "
        + "9" * 500_000
        + " @a.b" * 50_000
    )
    assert find_identifiers(text) == [("ip", 500_001, 1_000_008)]


def test_quasi_identifiers_are_generalised_or_removed(spark):
    raw_template = (
        "Our {} Harbourmaster at Zyx is jo@example.com, so ask the harbourmaster."
    )
    redacted_template = "Our {} Har* at  is [EMAIL], so ask the har*."
    background_texts = [
        f"Our old harp is at home, so ask the {generate_text(seed, 20)}"
        for seed in range(200)
    ]
    cases = [
        *(
            (raw_template.format(word), redacted_template.format(word))
            for word in ("old", "new", "own", "dear")
        ),
        ("A harbourmaster of 1990-2000 in Zyx.", None),
        ("Quux once called +1 (202) 555-0100.", "Quux once called [PHONE]."),
        ("Both: +378282246310005!", "Both: [PHONE]!"),
    ]
    rows = with_edge_case_rows([text for text, _ in cases] + background_texts)
    df = create_documents_df(spark, rows)
    sanitized_df = sanitize(df)
    assert sanitized_df.columns == df.columns
    expected = Counter((doc_id, dict(cases).get(text) or text) for doc_id, text in rows)
    assert to_multiset(sanitized_df.select("doc_id", "text")) == expected


def sanitize_in_batch(spark, texts):
    background_texts = [generate_text(f"other {i}", 200) for i in range(200)]
    sanitized_df = sanitize(
        create_documents_df(spark, list(enumerate(texts + background_texts)))
    ).filter(f"doc_id < {len(texts)}")
    return [text for _, text in sorted(sanitized_df.select("doc_id", "text").collect())]


@pytest.mark.parametrize("n_close", [0, 2, 18])
def test_name_is_redacted_regardless_of_distance_from_email(spark, n_close):
    texts = [
        f"Quillfeather {generate_text(i, 3 if i < n_close else 300)} jo@example.com"
        for i in range(20)
    ]
    for text in sanitize_in_batch(spark, texts):
        assert "Qui" not in text and text.endswith("[EMAIL]")


def test_name_inside_email_counts_as_cooccurrence(spark):
    texts = [f"{generate_text(seed, 5)} quillfeather@example.com" for seed in range(20)]
    assert (
        sanitize_in_batch(spark, ["Quillfeather: quillfeather@example.com", *texts])[0]
        == ": [EMAIL]"
    )


def test_redacts_all_names_in_long_recurring_email_list(spark):
    names, emails = (
        " ".join(map(template.format, range(5000)))
        for template in ("Quill{}", "box{}@example.com")
    )
    texts = [f"{version} {names} {emails}" for version in ("old", "new")]
    actual = [text.split() for text in sanitize_in_batch(spark, texts)]
    assert actual == [[version, *["[EMAIL]"] * 5000] for version in ("old", "new")]


def test_redacts_names_listed_in_policy(spark):
    df = create_documents_df(
        spark, [(1, "JO MARSH met Jo Marshall."), (2, None), (3, "")]
    )
    actual = (
        with_sanitized(df, PrivacyPolicy(names=("Jo Marsh",)))
        .select("row.doc_id", "text", "spans")
        .collect()
    )
    assert sorted(actual) == [
        (1, "[NAME] met Jo Marshall.", [("name", 0, 8)]),
        (2, None, []),
        (3, "", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitize(create_documents_df(spark, [])).collect() == []


def test_personal_data_query_matches_brute_force(
    spark, sample_folder, tmp_path, tiny_groups
):
    texts = (
        [row.text for row in queries.read_table(spark, sample_folder).collect()]
        + TRICKY_TEXTS
        + TRICKY_TEXTS[:1] * 40
    )
    texts += [
        f"{generate_text(seed, 30)} Theodora of Zyx, +1 202 555 0100"
        for seed in range(12)
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = Counter()
    for doc_id, spans in enumerate(brute_force_spans(texts)):
        identifier_spans = [span for span in spans if span[0] in IDENTIFIER_KINDS]
        counts = (
            sum(span[0] == kind for span in identifier_spans)
            for kind in IDENTIFIER_KINDS
        )
        expected[
            doc_id,
            *counts,
            sha256(format_spans(identifier_spans).encode()).hexdigest(),
            format_spans(spans),
        ] += 1
    assert to_multiset(queries.personal_data(spark, tmp_path)) == expected
    assert any("generalised" in row[-1] for row in expected)
