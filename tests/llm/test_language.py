import re

import numpy as np
import pyarrow as pa
import pytest

from echoless.llm import LanguageProfiles, ProfileSpace, keep_languages, queries
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)

LANG_FIELDS = [("lang", pa.string())]
LABELLED_ROWS = [
    (None, generate_text(seed, 200, language), language)
    for seed in range(5)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (1, None, "empty"),
        (2, "123", "digits"),
        (3, generate_text("unlabelled", 50), None),
    ]
    return LanguageProfiles.fit(
        create_documents_df(spark, LABELLED_ROWS + invalid_rows, LANG_FIELDS)
    )


def test_profile_equals_sum_of_ngram_vectors():
    space = ProfileSpace(dimensions=128)
    texts = ["Ab, cd!", "", None, "42", " Straße 東京 ", generate_text(1, 900), "x"]
    for text, profile in zip(
        texts, space.bundle(pa.array(texts), np.arange(len(texts)))
    ):
        normalized_text = "  " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", (text or "").lower())
        )
        vectors = space.letter_vectors(np.array(list(map(ord, normalized_text))))
        ngram_vectors = (
            vectors[:-2]
            * np.roll(vectors[1:-1], 1, axis=1)
            * np.roll(vectors[2:], 2, axis=1)
        )
        assert profile.tolist() == ngram_vectors.sum(axis=0).tolist()


def test_identify_handles_edge_case_rows(spark, profiles):
    rows = with_edge_case_rows(
        [generate_text("mixed", 300) + " " + generate_text("mixed", 3000, "hard")]
    )
    predictions = (
        create_documents_df(spark, rows)
        .select("doc_id", "text", profiles.identify().alias("found"))
        .collect()
    )
    assert profiles.languages == ("hard", "soft") and len(predictions) == len(rows)
    for doc_id, text, (language, score) in predictions:
        if not any(map(str.isalpha, text or "")):
            assert (language, score) == ("und", 0)
        elif doc_id in (0, 9000, None):
            assert language == ("hard" if doc_id == 0 else "soft") and 0.5 < score <= 1
        else:
            assert language in SYLLABLES and 0 <= score <= 1


def test_keep_languages_filters_by_language_and_similarity(spark, profiles):
    df = create_documents_df(
        spark,
        list(
            enumerate(
                [
                    generate_text(7, 5),
                    generate_text(7, 30, "hard"),
                    None,
                    "東京 と 大阪 の 間",
                    "1 2 3",
                ]
            )
        ),
    )
    assert to_multiset(keep_languages(df, profiles)) == to_multiset(
        df.filter("doc_id < 2")
    )
    assert to_multiset(keep_languages(df, profiles, wanted=["hard"])) == to_multiset(
        df.filter("doc_id = 1")
    )


def test_saved_profiles_round_trip_and_reject_overwrite(spark, profiles, tmp_path):
    profiles.save(spark, tmp_path)
    loaded = LanguageProfiles.load(spark, tmp_path)
    df = create_documents_df(spark, with_edge_case_rows([]))
    assert loaded.space == profiles.space
    assert to_multiset(df.select(loaded.identify())) == to_multiset(
        df.select(profiles.identify())
    )
    with pytest.raises(FileExistsError):
        profiles.save(spark, tmp_path)


def test_identify_breaks_ties_alphabetically(spark):
    identical_profiles = LanguageProfiles.fit(
        create_documents_df(
            spark, [(1, "same text", "b"), (2, "same text", "a")], LANG_FIELDS
        )
    )
    assert create_documents_df(spark, [(1, "Same text")]).select(
        identical_profiles.identify()
    ).first()[0] == ("a", 1)


def test_fit_and_keep_languages_handle_empty_input(spark, profiles):
    empty_profiles = LanguageProfiles.fit(create_documents_df(spark, [], LANG_FIELDS))
    assert create_documents_df(spark, [(1, "words")]).select(
        empty_profiles.identify()
    ).first()[0] == ("und", 0)
    assert keep_languages(create_documents_df(spark, []), profiles).collect() == []


def test_accuracy_on_held_out_documents(spark, sample_folder):
    predictions_df = queries.document_languages(spark, sample_folder).join(
        queries.read_table(spark, sample_folder), "doc_id"
    )
    held_out_fraction, accuracy = predictions_df.selectExpr(
        "avg(int(held_out))", "avg(IF(held_out, int(lang = lang_pred), NULL))"
    ).first()
    assert 0.2 < held_out_fraction < 0.3 and accuracy > 0.97
