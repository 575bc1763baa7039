"""Predefined queries. Each applies one operator to the whole ``documents`` table in a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm.decontamination import questions_and_answers, with_leaks
from echoless.llm.identifiers import IDENTIFIER_KINDS
from echoless.llm.jaccard_join import similarity_classes
from echoless.llm.language import LanguageProfiles
from echoless.llm.ngram_model import NgramModel
from echoless.llm.packing import pack_documents
from echoless.llm.quality_classifier import QualityClassifier
from echoless.llm.quality_rules import BASE_POLICY, apply_policy, write_ledger
from echoless.llm.repeats import remove_repeats
from echoless.llm.sanitization import with_sanitized
from echoless.llm.token_files import write_token_files
from echoless.llm.tokenization import get_tokenizer_path
from echoless.llm.vocabulary import encode_corpus


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table ``name.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack 2,048-token sequences with the word-level tokenizer; return each piece with ``ids`` and their checksum."""
    pieces = pack_documents(
        documents, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def load_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``benchmark`` table, using the last sentence of each item as its answer."""
    return questions_and_answers(read_table(spark, folder, "benchmark"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, and the top match's score and overlaps."""
    leaks_df = with_leaks(
        read_table(spark, folder).select("doc_id", "text"),
        load_benchmark_items(spark, folder),
    )
    count = F.size("leaks").cast("long")
    top_match = F.get("leaks", 0)
    details = (
        top_match[name].alias(name)
        for name in ("item_id", "score", "question_overlap", "answer_overlap")
    )
    return leaks_df.select(
        "row.doc_id",
        (count > 0).alias("contaminated"),
        count.alias("n_items"),
        *details,
    )


SIMILARITY_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT coalesce(text, '') AS text, min(doc_id) AS id, count(*) AS copies FROM documents GROUP BY 1
), ngrams AS (
    SELECT DISTINCT id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS ngram
    FROM (SELECT id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS w FROM texts) WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ngrams
), links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b ON a.ngram = b.ngram AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach(id, other) AS (
    SELECT id, id FROM texts UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.id
)
SELECT doc_id, (SELECT min(other) FROM reach r WHERE r.id = t.id) AS class_id,
    (copies - 1 + (SELECT coalesce(sum(o.copies), 0) FROM links l JOIN texts o ON l.other = o.id WHERE l.id = t.id))
        ::BIGINT AS n_links
FROM documents d JOIN texts t ON coalesce(d.text, '') = t.text
"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count. Links need word 5-gram Jaccard similarity >= 0.8."""
    return similarity_classes(read_table(spark, folder)).select(
        "doc_id", "class_id", "n_links"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, folder)).select(
        *(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return build_training_pieces(read_table(spark, folder)).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and cosine similarity, using profiles fitted on 75% of the corpus."""
    documents = read_table(spark, folder)
    held_out = in_fold(2, of=4)
    profiles = LanguageProfiles.fit(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), profiles.identify().alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a digest of their spans, and all sanitized spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return with_sanitized(read_table(spark, folder).select("doc_id", "text")).select(
        "row.doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


RULE_VERDICTS_SQL = r"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT number, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts)
    WINDOW text AS (PARTITION BY number ORDER BY place)
), repeats AS (
    SELECT number, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1),
        range(3) steps(step)
    GROUP BY number
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        (n_words < 50)::BIGINT + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * n_words)::INT
        + 8 * (n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * len(lines))::INT
        + 16 * (100 * len(regexp_extract_all(body, '\p{Lu}')) > 50 * word_chars)::INT
        + 32 * (100 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) > 40 * word_chars)::INT
        + 64 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
        + 128 * (100 * len([1 FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) > 90 * len(lines))::INT
        + 256 * (100 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) > 30 * len(lines))::INT
        + 512 * (n_words > 100000)::INT AS failures
    FROM parts LEFT JOIN repeats USING (number)
)
SELECT * EXCLUDE (failures), failures & 3 <> 0 AS base_failed, failures & 63 = 0 AND bit_count(failures) <= 1 AS kept,
    failures, 2 AS policy_version
FROM measured
"""


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and current policies."""
    return apply_policy(write_ledger(read_table(spark, folder))).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the corpus through token files; return each document's offset, token count and token id checksum."""
    files = write_token_files(
        read_table(spark, folder),
        None,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return files.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, using a classifier trained on a two-thirds split."""
    documents = read_table(spark, folder)
    held_out = in_fold(1, of=3)
    classifier = QualityClassifier.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 90% of the corpus."""
    corpus = encode_corpus(read_table(spark, folder), learn=~in_fold(0, of=10))
    model = NgramModel.fit(corpus)
    return model.score(corpus).select(
        *("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.facts()["n_tokens"]).cast("long").alias("train_tokens"),
        *(F.col("unigram_score").alias("base_score"), "score"),
    )
