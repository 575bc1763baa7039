"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every document passage is run as a query. Each candidate item is verified
by measuring the overlap of its question and answer with the text around the passage. Long n-grams are also looked up
by hash, since an exact match that spans two index entries may retrieve neither. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    changes,
    distinct,
    find_sorted_indices,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from echoless.llm.bm25 import BlockMaxIndex, compute_term_weights
from echoless.llm.columns import to_valid_text
from echoless.llm.scratch import ScratchSpace, store
from echoless.llm.tasks import Columns, column_function, map_slices
from echoless.llm.texts import TextBatch, window_hashes

LEAKS_SCHEMA = "array<struct<overlap:double,item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
# Maximum number of item words per index (about 100 MB). Larger benchmarks need additional passes over the corpus.
WORDS_PER_INDEX = 1_000_000


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds. Words are alphanumeric sequences; case and punctuation are ignored.

    Items are split into index entries of at most ``entry_words`` words. Passages are ``passage_words`` long and
    overlap by ``entry_words``, so a copied entry always fits within one passage. A passage retrieves every entry for
    which it scores at least ``min_score``, as a fraction of the entry's BM25 score against itself.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length ``run_words`` found
    in or around those passages; a shorter part must match in full. An item has leaked if its overall overlap reaches
    ``min_overlap``, or if one part's overlap does and covers at least ``telling_words`` words, so a common short
    answer alone is not flagged. An exact match of ``entry_words`` consecutive words is also a leak, regardless of
    overlap and score.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    telling_words: int = 13
    entry_words: int = 48
    passage_words: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.entry_words < self.passage_words or self.run_words < 1:
            raise ValueError(
                "passage_words must exceed entry_words, and both that and run_words must be positive"
            )


def with_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    words_per_index: int = WORDS_PER_INDEX,
) -> DataFrame:
    """Return each document as a ``row`` struct with the ``leaks`` in its full ``text``, highest overlap first.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. Each leak contains the ``item_id``, the best
    passage ``score``, the overall ``overlap``, and ``question_overlap`` and ``answer_overlap`` (null for an empty part).

    Null text is treated as empty. Empty documents and empty items never match. Items with the same text are all
    reported, but identical item rows are deduplicated. Document rows are evaluated independently, regardless of the
    names or values of their other columns. Either DataFrame may be empty.
    """
    df = documents.select(
        F.struct("*").alias("row"), F.array().cast(LEAKS_SCHEMA).alias("leaks")
    )
    for pass_number, index in enumerate(_build_indexes(items, rule, words_per_index)):
        # Materialise between passes so that a task never holds two indexes at once.
        df = (store(df) if pass_number else df).withColumn(
            "leaks", F.concat("leaks", index.leaks_in("row.text"))
        )
    return df.withColumn("leaks", F.sort_array("leaks", asc=False))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents in which ``with_leaks`` finds a leak, leaving the other rows unchanged."""
    return (
        with_leaks(documents, items, rule).filter(F.size("leaks") == 0).select("row.*")
    )


def questions_and_answers(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an answer (the last sentence or line) and a question (the rest)."""
    question = F.regexp_extract(to_valid_text(), r"(?s)\A.*(?:[.?!]\s|\n)(?=\S)", 0)
    answer = F.substr(to_valid_text(), F.length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


@dataclass(frozen=True)
class _ItemIndex:
    rule: LeakRule
    postings: BlockMaxIndex
    item_of_entry: np.ndarray
    items: pa.Table
    runs: np.ndarray
    item_of_run: np.ndarray

    def leaks_in(self, text_col: str) -> Column:
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return column_function(
            lambda texts: [broadcast.value._search(texts)],
            f"leaks {LEAKS_SCHEMA}",
            to_valid_text(text_col),
        )["leaks"]

    def _search(self, texts: pa.Array) -> list[list[tuple]]:
        words = TextBatch.lowered(texts).plain_words()
        hashes = words.hashes()
        lengths = np.diff(words.offsets)
        size = self.rule.passage_words
        stride = self.rule.passage_words - self.rule.entry_words
        n_passages = 1 + np.maximum(0, -((size - lengths) // stride))
        docs = offsets_to_row_indices(lengths_to_offsets(n_passages))
        starts = stride * concat_ranges(0, n_passages)

        terms = self.postings.term_numbers(hashes.view(np.int64))
        in_vocab = np.flatnonzero(terms >= 0)
        bounds = starts, np.minimum(starts + size, lengths[docs])
        first, end = (
            np.searchsorted(in_vocab, words.offsets[docs] + bound) for bound in bounds
        )
        queries = offsets_to_row_indices(lengths_to_offsets(end - first))
        terms = terms[in_vocab[concat_ranges(first, end - first)]]

        candidates = defaultdict(list)
        for passage, entry, score in zip(
            *self.postings.search(queries, terms, self.rule.min_score)
        ):
            candidates[docs[passage], self.item_of_entry[entry]].append(
                (starts[passage], score)
            )

        match_docs, positions, match_items = self._copied_runs(hashes, words.offsets)
        passages = lengths_to_offsets(n_passages)[match_docs] + np.minimum(
            positions // stride, n_passages[match_docs] - 1
        )
        exact_matches = set(zip(passages, match_items))
        if missed := {
            (passage, item)
            for passage, item in exact_matches
            if (docs[passage], item) not in candidates
        }:
            needs_rescore = np.isin(queries, [passage for passage, _ in missed])
            for passage, entry, score in zip(
                *self.postings.search(queries[needs_rescore], terms[needs_rescore], 0)
            ):
                if (passage, self.item_of_entry[entry]) in missed:
                    candidates[docs[passage], self.item_of_entry[entry]].append(
                        (starts[passage], score)
                    )

        leaks = [[] for _ in range(len(texts))]
        exact_pairs = {(docs[passage], item) for passage, item in exact_matches}
        for (doc, item), hits in candidates.items():
            doc_hashes = hashes[words.offsets[doc] : words.offsets[doc + 1]]
            leaks[doc] += self._verify(
                item, doc_hashes, (doc, item) in exact_pairs, *zip(*hits)
            )
        return leaks

    def _copied_runs(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, word position and item index of each exact match of ``entry_words`` words."""
        ngrams, offsets = _runs(hashes, offsets, self.rule.entry_words)
        matches = np.flatnonzero(find_sorted_indices(self.runs, ngrams) >= 0)
        first, end = (
            np.searchsorted(self.runs, ngrams[matches], side)
            for side in ("left", "right")
        )
        matches = np.repeat(matches, end - first)
        docs = np.searchsorted(offsets, matches, "right") - 1
        return (
            docs,
            matches - offsets[docs],
            self.item_of_run[concat_ranges(first, end - first)],
        )

    def _verify(
        self,
        item: int,
        words: np.ndarray,
        has_exact_match: bool,
        starts: tuple[int],
        scores: tuple[float],
    ) -> list[tuple]:
        rule = self.rule
        parts = [
            self.items[name][item].values.to_numpy().view(np.uint64)
            for name in ("question", "answer")
        ]
        item_length = sum(map(len, parts))
        in_context = np.zeros(len(words), bool)
        for start in starts:
            in_context[
                max(0, start - item_length) : start + rule.passage_words + item_length
            ] = True
        covered = [
            _count_covered_words(part, words[in_context], rule.run_words)
            for part in parts
        ]
        overlaps = [
            count / len(part) if len(part) else None
            for count, part in zip(covered, parts)
        ]
        part_leaked = any(
            n >= max(rule.telling_words, rule.min_overlap * len(part))
            for n, part in zip(covered, parts)
        )
        if (
            not has_exact_match
            and not part_leaked
            and sum(covered) < rule.min_overlap * item_length
        ):
            return []
        return [
            (
                sum(covered) / item_length,
                self.items["item_id"][item].as_py(),
                min(1.0, max(scores)),
                *overlaps,
            )
        ]


def _count_covered_words(part: np.ndarray, words: np.ndarray, ngram_size: int) -> int:
    size = max(1, min(ngram_size, len(part)))
    matches = np.flatnonzero(
        find_sorted_indices(
            np.sort(window_hashes(words, size)), window_hashes(part, size)
        )
        >= 0
    )
    return len(distinct((matches[:, None] + np.arange(size)).ravel()))


def _runs(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each row and their offsets. Rows shorter than ``ngram_size`` have no n-grams."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    return window_hashes(hashes, ngram_size)[
        concat_ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def _hash_item_ngrams(
    words: pa.ChunkedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram hashes, deduplicated per item, and the item index of each."""
    hashes = pc.list_flatten(words).to_numpy().view(np.uint64)
    lengths = pc.list_value_length(words).to_numpy()
    ngrams, offsets = _runs(hashes, lengths_to_offsets(lengths), ngram_size)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    item_indices = offsets_to_row_indices(offsets)[order]
    is_first = changes(ngrams) | changes(item_indices)
    return ngrams[is_first], item_indices[is_first]


def _build_indexes(
    items: DataFrame, rule: LeakRule, words_per_index: int
) -> Iterator[_ItemIndex]:
    """Shard the items into indexes of bounded size. Term weights are global, so sharding does not affect scores."""
    texts = items.select(
        F.col("item_id").cast("long"),
        *(to_valid_text(name).alias(name) for name in ("question", "answer")),
    )
    with ScratchSpace() as scratch:
        hashed = map_slices(
            texts.distinct(),
            _hash_items,
            "item_id long, question array<long>, answer array<long>",
        )
        item_key = F.xxhash64("item_id", F.size("question"), "question", "answer")
        hashed = scratch.store(hashed.withColumn("item", item_key))
        n_words = (
            hashed.agg(F.sum(F.size("question") + F.size("answer"))).first()[0] or 0
        )
        n_indexes = -(-n_words // words_per_index)
        postings = compute_term_weights(_build_index_entries(hashed, rule))
        for shard_id in range(n_indexes):
            in_shard = F.pmod("item", F.lit(n_indexes)) == shard_id
            shard_items = (
                hashed.filter(in_shard)
                .withColumn("words", F.concat("question", "answer"))
                .toArrow()
                .sort_by("item")
            )
            shard_postings, ngrams = postings.filter(
                in_shard
            ).toArrow(), _hash_item_ngrams(shard_items["words"], rule.entry_words)
            _, first_rows, entry_ids = np.unique(
                shard_postings["entry"].to_numpy(),
                return_index=True,
                return_inverse=True,
            )
            index = BlockMaxIndex.build(
                shard_postings["term"].to_numpy(),
                entry_ids,
                shard_postings["weight"].to_numpy(),
            )
            item_of_entry = find_sorted_indices(
                shard_items["item"].to_numpy(),
                shard_postings["item"].to_numpy()[first_rows],
            )
            yield _ItemIndex(
                rule, index, item_of_entry, shard_items.drop_columns("words"), *ngrams
            )


def _hash_items(items: pa.RecordBatch) -> Columns:
    parts = (
        TextBatch.lowered(items[name]).plain_words() for name in ("question", "answer")
    )
    return items["item_id"], *(
        list_array(words.offsets, words.hashes().view(np.int64)) for words in parts
    )


def _build_index_entries(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Split items into evenly sized chunks of at most ``entry_words`` words.

    The question and answer are chunked separately if both have at least ``telling_words`` words, and are
    concatenated otherwise.
    """
    index_separately = (
        F.least(F.size("question"), F.size("answer")) >= rule.telling_words
    )
    parts = F.when(index_separately, F.array("question", "answer")).otherwise(
        F.array(F.concat("question", "answer"))
    )
    parts = items.select("item", F.posexplode(parts).alias("part", "words")).filter(
        F.size("words") > 0
    )
    n_chunks = F.ceil(F.size("words") / rule.entry_words)
    chunks = parts.withColumn("piece", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    start, end = (
        ((F.col("piece") + offset) * F.size("words") / n_chunks).cast("int")
        for offset in (0, 1)
    )
    terms = F.slice("words", start + 1, end - start)
    return chunks.select(
        "item", F.xxhash64("item", "part", "piece").alias("entry"), terms.alias("terms")
    )
