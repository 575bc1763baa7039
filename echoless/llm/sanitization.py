"""Redaction of PII and the terms that could disclose it (Sánchez and Batet, "C-sanitized", 2016).

Protected entities are the direct identifiers in the texts and any names supplied by the caller. Of N documents,
let n(c) contain entity c, n(t) contain term t, and n(c, t) contain both. The entity's information content (IC) is
log(N / n(c)), and its pointwise mutual information (PMI) with the term is log(n(c, t) N / (n(c) n(t))). The disclosure
risk, PMI / IC, is 1 if the term always implies the entity and at most 0 if it is uninformative.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    distinct,
    factorize,
    find_sorted_indices,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from echoless.llm.columns import to_valid_text
from echoless.llm.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    find_identifiers,
    may_contain_identifier,
)
from echoless.llm.scratch import ScratchSpace, store
from echoless.llm.tasks import Columns, column_function, map_partitions, map_slices
from echoless.llm.texts import TextBatch
from echoless.operators.skew import salted_lookup_join

SPAN_KINDS = (*IDENTIFIER_KINDS, "name", "generalised", "removed")
SANITIZED_SCHEMA = (
    "struct<text:string,spans:array<struct<kind:string,start:long,end:long>>>"
)
MAX_BUFFERED_TERMS = 1 << 18


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration of the protected entities and the maximum disclosure risk per term.

    A term is a lowercased word or its stem, the first ``stem_letters`` letters. It co-occurs with an entity in every
    text that contains both, at any distance. It is disclosive if its disclosure risk exceeds ``max_disclosure`` and
    they co-occur in at least ``min_support`` distinct texts: one co-occurrence is not evidence, even if duplicated.
    ``names`` are matched as whole words, case-insensitively.
    """

    max_disclosure: float = 0.8
    min_support: int = 2
    stem_letters: int = 3
    names: tuple[str, ...] = ()

    def may_apply(self, text: Column) -> Column:
        """Return a prefilter predicate that is false only for texts without a protected entity."""
        return F.lit(True) if self.names else may_contain_identifier(text)

    def entities(self, text: str) -> list[Span]:
        """Return the spans of the protected entities in ``text``."""
        names_pattern = "|".join(
            map(re.escape, sorted(filter(None, self.names), key=len, reverse=True))
        )
        matches = (
            re.finditer(rf"(?<!\w)(?:{names_pattern})(?!\w)", text, re.IGNORECASE)
            if names_pattern
            else ()
        )
        return find_identifiers(text) + [
            Span("name", *match.span()) for match in matches
        ]


def with_sanitized(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return each row of ``documents`` as the struct ``row``, with its sanitized ``text`` and the changed ``spans``.

    Entities are replaced with tags such as ``[EMAIL]``. In every document containing an entity, words that disclose it
    are generalized to their stem plus an asterisk, or removed if the stem is also disclosive. Documents without an
    entity are unchanged and not shuffled. Spans are code point offsets into the original, sorted by start, then kind.

    Null and empty texts are preserved and have no spans. Long texts are not truncated. Every row counts as a document,
    including duplicates and rows with a null ``doc_id``. Other columns may have any name, and empty input returns
    no rows.
    """
    # Including doc_id in the join key spreads duplicate texts across tasks in the join below.
    rows = documents.select(
        F.xxhash64("doc_id", "text").alias("document"), F.struct("*").alias("row")
    )
    text = to_valid_text("row.text").alias("text")
    candidates = rows.filter(policy.may_apply(text))
    passthrough = rows.filter(~policy.may_apply(text))

    with ScratchSpace() as scratch:
        candidate_texts = candidates.select(
            "document", F.xxhash64("row.text").alias("content"), text
        )
        schema = (
            "document long, content long, entities array<string>, terms array<long>"
        )
        contexts = map_slices(
            candidate_texts, partial(_extract_entity_contexts, policy), schema
        )
        contexts = scratch.store(
            contexts.withColumn(
                "entities", F.transform("entities", lambda e: F.xxhash64(e))
            )
        )
        cooccurrences = _sightings(contexts, policy, scratch)
        disclosive_terms = _find_disclosive_terms(
            rows.select(text), cooccurrences, policy, scratch
        )
        matches = salted_lookup_join(
            cooccurrences,
            disclosive_terms,
            ["entity", "term"],
            ["content"],
            "left_semi",
        )
        terms_by_content = matches.groupBy("content").agg(
            F.sort_array(F.collect_set("term")).alias("revealing")
        )
        document_keys = contexts.select("document", "content").distinct()
        terms_by_document = store(
            salted_lookup_join(
                document_keys, terms_by_content, ["content"], ["document"]
            ).drop("content")
        )

    sanitized = column_function(
        partial(_sanitize, policy), SANITIZED_SCHEMA, text, F.col("revealing")
    ).alias("sanitized")
    processed = candidates.join(terms_by_document, "document", "left").select(
        "row", sanitized
    )
    unchanged = passthrough.select(
        "row", F.struct(F.lit(None), F.array()).cast(SANITIZED_SCHEMA)
    )
    output_text = F.when(
        F.size("sanitized.spans") > 0, F.col("sanitized.text")
    ).otherwise(F.col("row.text"))
    return processed.union(unchanged).select(
        "row", output_text.alias("text"), "sanitized.spans"
    )


def sanitize(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Replace ``text`` with the sanitized text from ``with_sanitized``, preserving all rows and columns."""
    sanitized_df = with_sanitized(documents, policy)
    return sanitized_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _sightings(
    contexts: DataFrame, policy: PrivacyPolicy, scratch: ScratchSpace
) -> DataFrame:
    """Return ``entity``/``term`` co-occurrences per distinct text, with its ``copies`` and n(c) as ``with_entity``.

    Entities below the minimum support have no disclosive terms and are dropped. Entities that occur in exactly the same
    texts have equal counts and are merged, which avoids cross joining a recurring address list with its words.
    """
    mentions = (
        contexts.select("content", F.explode("entities").alias("entity"))
        .groupBy("content", "entity")
        .count()
    )
    entity_group = F.struct(
        F.bit_xor("content").alias("entity"), F.sum("count").alias("with_entity")
    )
    entities = mentions.groupBy("entity").agg(
        entity_group.alias("alike"), F.count("*").alias("support")
    )
    supported_mentions = salted_lookup_join(
        mentions,
        entities.filter(F.col("support") >= policy.min_support),
        ["entity"],
        ["content"],
    )
    entities_by_content = supported_mentions.groupBy("content").agg(
        F.collect_set("alike").alias("entities")
    )
    distinct_texts = contexts.groupBy("content", "terms").agg(
        F.count("*").alias("copies")
    )
    texts = scratch.store(distinct_texts.join(entities_by_content, "content")).select(
        "content", "copies", "terms", F.inline("entities")
    )
    return texts.withColumn("term", F.explode("terms")).drop("terms")


def _find_disclosive_terms(
    texts: DataFrame,
    cooccurrences: DataFrame,
    policy: PrivacyPolicy,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the ``entity``/``term`` pairs whose corpus-wide disclosure risk exceeds the policy threshold."""
    grouped = cooccurrences.groupBy("entity", "with_entity", "term")
    pairs = grouped.agg(F.sum("copies").alias("count"), F.count("*").alias("support"))
    pairs = scratch.store(pairs.filter(F.col("support") >= policy.min_support))
    count_terms = partial(_count_terms, policy)
    term_counts = (
        map_partitions(texts, count_terms, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    pairs = salted_lookup_join(
        pairs, term_counts.toDF("term", "with_term"), ["term"], ["entity"]
    )

    information_content = F.log(texts.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("count") / F.col("with_term"))
    return pairs.filter(pmi > policy.max_disclosure * information_content).select(
        "entity", "term"
    )


class _Terms:
    """The tokenized words of a slice of texts. ``hashes`` has one row of word hashes and one of stem hashes."""

    def __init__(self, column: pa.Array, policy: PrivacyPolicy) -> None:
        self.words = TextBatch.lowered(column).plain_words()
        self.hashes = np.stack(
            [self.words.hashes(), self.words.prefixes(policy.stem_letters).hashes()]
        ).view(np.int64)

    def by_text(self) -> Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return each text's word start and end offsets, in code points, and term hashes."""
        texts = self.words.texts
        offsets = self.words.offsets
        text_starts = np.repeat(
            texts.character_positions(texts.offsets[:-1]), np.diff(offsets)
        )
        starts, ends = (
            texts.character_positions(bounds) - text_starts
            for bounds in (self.words.starts, self.words.ends)
        )
        return zip(
            *(
                np.split(values, offsets[1:-1], axis=-1)
                for values in (starts, ends, self.hashes)
            )
        )


def _extract_entity_contexts(policy: PrivacyPolicy, rows: pa.RecordBatch) -> Columns:
    """Return the distinct entities and terms of each text with an entity. Uses all words, like ``_count_terms``."""
    entities = [
        sorted({_normalize_entity(span, text) for span in policy.entities(text)})
        for text in rows["text"].to_pylist()
    ]
    tokenized = _Terms(rows["text"], policy)
    matched_idx = np.flatnonzero(list(map(len, entities)))
    offsets = tokenized.words.offsets
    terms = [
        distinct(tokenized.hashes[:, offsets[i] : offsets[i + 1]].ravel())
        for i in matched_idx
    ]
    term_lists = list_array(
        lengths_to_offsets(list(map(len, terms))),
        np.concatenate([np.zeros(0, np.int64), *terms]),
    )
    return (
        *rows.select(["document", "content"]).take(matched_idx).columns,
        list(filter(None, entities)),
        term_lists,
    )


def _normalize_entity(entity: Span, text: str) -> str:
    value = text[entity.start : entity.end].lower()
    return (
        "".join(filter(str.isdigit, value))
        if entity.kind in ("card", "phone")
        else value
    )


def _outside_entities_mask(
    entities: list[Span], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    is_outside = np.ones(len(starts), bool)
    for entity in entities:
        is_outside[
            np.searchsorted(ends, entity.start, "right") : np.searchsorted(
                starts, entity.end
            )
        ] = False
    return is_outside


def _count_terms(
    policy: PrivacyPolicy, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield partial document frequencies for each term (word or stem), flushing the task's buffer when it is full."""
    vocabulary = counts = empty = np.zeros(0, np.int64)
    for rows in slices:
        terms = _Terms(rows["text"], policy)
        hashes = terms.hashes.ravel()
        text_idx = np.tile(offsets_to_row_indices(terms.words.offsets), 2)
        vocabulary, term_ids = factorize(np.concatenate([vocabulary, hashes]))
        doc_term_ids = distinct(term_ids[len(counts) :] * len(rows) + text_idx) // len(
            rows
        )
        counts = np.pad(counts, (0, len(vocabulary) - len(counts))) + np.bincount(
            doc_term_ids, minlength=len(vocabulary)
        )
        if len(vocabulary) >= MAX_BUFFERED_TERMS:
            yield vocabulary, counts
            vocabulary = counts = empty
    yield vocabulary, counts


def _sanitize(policy: PrivacyPolicy, column: pa.Array, revealing: pa.Array) -> Columns:
    texts, all_spans = column.to_pylist(), []
    for text, terms, (starts, ends, hashes) in zip(
        texts, revealing.to_pylist(), _Terms(column, policy).by_text()
    ):
        spans = policy.entities(text)
        if terms:
            is_disclosive_word, is_disclosive_stem = (
                find_sorted_indices(np.array(terms), row) >= 0 for row in hashes
            )
            for i in np.flatnonzero(
                is_disclosive_word & _outside_entities_mask(spans, starts, ends)
            ):
                spans.append(
                    Span(
                        "removed" if is_disclosive_stem[i] else "generalised",
                        starts[i],
                        ends[i],
                    )
                )
        all_spans.append(
            sorted(spans, key=lambda span: (span.start, SPAN_KINDS.index(span.kind)))
        )
    return [
        _replace_spans(text, spans, policy) for text, spans in zip(texts, all_spans)
    ], all_spans


def _replace_spans(text: str, spans: list[Span], policy: PrivacyPolicy) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            replacements = {
                "generalised": text[start : start + policy.stem_letters] + "*",
                "removed": "",
            }
            parts += text[cursor:start], replacements.get(kind, f"[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
