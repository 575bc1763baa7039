"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

Exact duplicates are collapsed first. Texts whose signatures match in a band share a bucket. To avoid enumerating
every pair in a bucket, each text is assigned to a bounded-size block based on its largest bucket, and two blocks
that share any bucket form a tile. A task compares the full n-gram sets of a tile's texts with one matrix
multiplication. Each candidate pair belongs to exactly one tile, regardless of how many bands match.

A small cluster of near-duplicates fits in a single tile. Texts in an oversized bucket are first compared with a
pivot, the most central text. Those close enough to the pivot form a core. By the triangle inequality, every pair in
a core is similar, so tiles within a core are skipped. If much of an oversized bucket is outside any core (e.g. pages
that only share a template), prefix filtering moves texts with enough rare n-grams out of the bucket and pairs them
only with texts that share those n-grams. The rest is split into tiles, each emitting at most one row per text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    changes,
    distinct,
    factorize,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from echoless.llm.columns import (
    text_digest,
    top_n_per_key,
    select_document_columns,
    to_valid_text,
)
from echoless.llm.prefix_filter import regroup_by_rare_ngrams
from echoless.llm.scratch import ScratchSpace, store
from echoless.llm.tasks import Columns, map_groups, map_slices
from echoless.llm.texts import TextBatch, shingles
from echoless.operators.graph import connected_components
from echoless.operators.skew import find_hot_keys, salted_lookup_join

# Fixed weight added to each text's n-gram count, which bounds the number of texts per block.
TEXT_WEIGHT = 400
CELLS_PER_PRODUCT = 1 << 22
NO_CORE = -1
# Up to this many blocks per bucket, comparing tiles is cheaper than exploding n-grams for prefix filtering.
CHEAP_BLOCKS = 8


@dataclass(frozen=True)
class Similarity:
    """Similarity settings. Two texts are linked if their n-gram sets have a Jaccard similarity >= ``threshold``.

    Each n-gram has ``ngram_words`` words, split on whitespace and lowercased. A pair at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. ``block_weight`` only affects how the work
    is partitioned.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    block_weight: int = 250_000

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows) that meet the target recall with the most rows, minimising false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall between 0 and 1"
            )
        for rows in range(self.max_hashes, 0, -1):
            p_match = self.threshold**rows
            bands = (
                1
                if p_match == 1
                else (
                    math.log1p(-self.recall) / math.log1p(-p_match)
                    if p_match
                    else math.inf
                )
            )
            if bands <= self.max_hashes // rows:
                return math.ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all n-grams and the per-text offsets into them."""
        return shingles(TextBatch.lowered(texts).spaced_words(), self.ngram_words)


def similarity_classes(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``representative`` for each row.

    ``n_links`` counts the other rows linked to the row, including exact duplicates. A class is a connected component
    of the similarity graph, identified by its minimum ``doc_id``. The representative is the minimum ``doc_id`` among
    rows with identical text.

    Null text is treated as empty. A text shorter than one n-gram counts as a single n-gram, and a text with no words
    is linked only to its exact duplicates. Repeated rows count as ordinary duplicates. Null IDs sort last. Long texts
    are not truncated, extra columns are ignored, and empty input produces no rows.
    """
    with ScratchSpace() as scratch:
        self_join = _JaccardSelfJoin(documents, similarity, scratch)
        # Jaccard distance is a metric, so any two texts within half the maximum distance of a pivot are linked.
        classes = self_join.classes(core_similarity=(1 + similarity.threshold) / 2)
        rows = salted_lookup_join(
            self_join.rows.select("doc_id", "digest"), classes, ["digest"], ["doc_id"]
        )
        return store(
            rows.selectExpr(
                "doc_id",
                "leader.representative AS class_id",
                "n_links",
                "representative",
            )
        )


def similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each similar pair of distinct texts once: representatives ``left_id`` and ``right_id``, and ``jaccard``."""
    with ScratchSpace() as scratch:
        self_join = _JaccardSelfJoin(documents, similarity, scratch)
        pairs = self_join.compare(
            self_join.meetings(),
            similarity,
            _emit_pairs,
            "a long, b long, jaccard double",
        )
        left, right = (F.sort_array(F.array("a", "b"))[i] for i in range(2))
        return store(
            pairs.select(left.alias("left_id"), right.alias("right_id"), "jaccard")
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each similarity class, unchanged. Ties are broken by row content."""
    with ScratchSpace() as scratch:
        # Link counts are not needed here, so a single link to the pivot is enough for core membership.
        classes = _JaccardSelfJoin(documents, similarity, scratch).classes(
            core_similarity=similarity.threshold
        )
        leader_keys = store(
            classes.filter("digest = leader.digest").select(
                _row_key("digest", "representative")
            )
        )
    rows = documents.select(
        _row_key(text_digest(to_valid_text()), "doc_id"), F.struct("*").alias("row")
    )
    tiebreaker = F.col("row").withField("text", F.isnull("row.text")).cast("string")
    return (
        top_n_per_key(rows, "key", tiebreaker)
        .join(leader_keys, "key", "left_semi")
        .select("row.*")
    )


class _JaccardSelfJoin:
    """Stages of the similarity self-join.

    ``rows`` holds each document's digest, and ``texts`` assigns a ``node`` ID to each distinct text. Candidates
    (texts that share a bucket) are materialised with their text, so the corpus is shuffled only once.
    """

    def __init__(
        self, documents: DataFrame, similarity: Similarity, scratch: ScratchSpace
    ) -> None:
        self._similarity = similarity
        self._scratch = scratch
        documents = select_document_columns(documents).withColumn(
            "digest", text_digest("text")
        )
        compute_buckets = partial(
            _compute_lsh_buckets, similarity, *similarity.banding()
        )
        self.rows = scratch.store(
            map_slices(
                documents,
                compute_buckets,
                "doc_id long, digest binary, weight long, buckets array<long>",
            )
        )
        texts = self.rows.groupBy("digest", "weight", "buckets").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        )
        self.texts = scratch.store(
            texts.withColumn("node", F.monotonically_increasing_id())
        )

        postings = self.texts.select(
            "node", "weight", F.explode("buckets").alias("bucket")
        )
        self._crowds = find_hot_keys(postings, ["bucket"])
        metadata = self.texts.select(
            "node",
            "weight",
            "representative",
            "copies",
            _row_key("digest", "representative"),
        )
        contents = top_n_per_key(
            documents.select(_row_key("digest", "doc_id"), "text"), "key"
        )
        nodes = self._in_blocks(postings).join(metadata, "node")
        self._candidates = scratch.store(nodes.join(contents, "key").drop("key"))

    def classes(self, core_similarity: float) -> DataFrame:
        """Return the ``digest``, ``representative``, class ``leader`` and ``n_links`` of each distinct text."""
        cores = self._cores(core_similarity)
        partial_links = self.compare(
            self.meetings(cores),
            self._similarity,
            _aggregate_links,
            "node long, links long, hub long",
        )
        if cores is not None:
            core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("total"))
            core_members = salted_lookup_join(cores, core_sizes, ["core"], ["node"])
            partial_links = partial_links.union(
                core_members.selectExpr("node", "total - copies", "core")
            )
        partial_links = self._scratch.store(partial_links)
        edges = partial_links.select(
            F.col("node").cast("string").alias("a"),
            F.col("hub").cast("string").alias("b"),
        )
        components = connected_components(edges.distinct()).withColumn(
            "node", F.col("node").cast("long")
        )
        link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))

        sort_key = F.struct(
            F.isnull("representative").alias("unnamed"), "representative", "digest"
        )
        texts = self.texts.select(
            "node", "digest", "representative", "copies", sort_key.alias("itself")
        )
        linked = self._scratch.store(
            texts.select("node", "itself")
            .join(components, "node")
            .join(link_counts, "node")
        )
        leaders = linked.groupBy("component").agg(F.min("itself").alias("leader"))
        linked = salted_lookup_join(linked, leaders, ["component"], ["node"]).select(
            "node", "links", "leader"
        )
        return texts.join(linked, "node", "left").select(
            *(
                "digest",
                "representative",
                F.coalesce("leader", "itself").alias("leader"),
            ),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )

    def meetings(self, cores: DataFrame | None = None) -> DataFrame:
        """Return each ``node`` with its ``block`` and ``partners``: the blocks in its buckets but outside its core."""
        nodes = _with_core(
            self._thinned(cores) if self._has_crowds else self._candidates, cores
        )
        block = F.xxhash64("block", "core").alias("block")
        members = nodes.select(
            "node", F.explode("shared.bucket").alias("bucket"), "core", block
        )
        bucket_blocks = (
            members.drop("node").distinct().toDF("bucket", "other_core", "other_block")
        )
        pairs = (
            members.select("bucket", "core").distinct().join(bucket_blocks, "bucket")
        )
        pairs = pairs.filter(
            (F.col("core") != F.col("other_core")) | (F.col("core") == NO_CORE)
        )
        partner_blocks = pairs.groupBy("bucket", "core").agg(
            F.collect_list("other_block").alias("blocks")
        )
        partners = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias(
            "partners"
        )
        return (
            self._by_bucket(members, partner_blocks, "core")
            .groupBy("node", "block")
            .agg(partners)
        )

    def compare(
        self,
        assignments: DataFrame,
        similarity: Similarity,
        emit: Callable,
        schema: str,
    ) -> DataFrame:
        """Find the similar pairs in each tile and return the output of ``emit(tile, left, right, jaccard)``."""
        contents = self._candidates.select("node", "representative", "copies", "text")
        replicated = contents.join(assignments, "node").withColumn(
            "partner", F.explode("partners")
        )
        tiles = replicated.select(
            F.xxhash64(
                F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
            *("block", "node", "representative", "copies", "text"),
        )
        return map_groups(
            tiles,
            "tile",
            lambda tile: emit(tile, *_find_similar_pairs(similarity, tile)),
            schema,
        )

    def _in_blocks(self, postings: DataFrame) -> DataFrame:
        """Return each candidate ``node`` with its ``shared`` buckets and their loads, ``centrality`` and ``block``."""
        bucket_stats = postings.groupBy("bucket").agg(
            F.count("*").alias("size"), F.sum("weight").alias("load")
        )
        shared_postings = self._by_bucket(
            postings.drop("weight"), bucket_stats.filter("size > 1")
        )
        nodes = shared_postings.groupBy("node").agg(
            F.collect_list(F.struct("load", "bucket")).alias("shared"),
            F.sum("load").alias("centrality"),
        )
        largest_bucket = F.array_max("shared")
        salt = F.pmod(
            F.xxhash64("node"),
            F.ceil(largest_bucket["load"] / self._similarity.block_weight),
        )
        return nodes.withColumn("block", F.xxhash64(largest_bucket["bucket"], salt))

    def _in_crowds(self) -> DataFrame:
        """Return the candidates in oversized buckets (larger than one block), listing those buckets in ``overfull``."""
        oversized = F.filter(
            "shared", lambda bucket: bucket["load"] > self._similarity.block_weight
        )
        return self._candidates.withColumn("overfull", oversized).filter(
            F.size("overfull") > 0
        )

    @cached_property
    def _has_crowds(self) -> bool:
        return not self._in_crowds().isEmpty()

    def _thinned(self, cores: DataFrame | None) -> DataFrame:
        """Apply prefix filtering: move candidates with enough rare n-grams out of loose buckets and reassign blocks.

        A bucket is loose if it is still oversized after excluding core members.
        """
        skewed_nodes = self._in_crowds()
        materialize = self._scratch.store
        non_core = (
            _with_core(skewed_nodes, cores)
            .filter(F.col("core") == NO_CORE)
            .select("weight", F.inline("overfull"))
        )
        sizes = materialize(
            non_core.groupBy("bucket").agg(
                (F.sum("weight") / self._similarity.block_weight).alias("blocks")
            )
        )
        if sizes.filter(F.col("blocks") > CHEAP_BLOCKS).isEmpty():
            return self._candidates
        loose_buckets = sizes.filter("blocks > 1").select(
            "bucket", F.lit(True).alias("is_loose")
        )
        postings = self._candidates.select(
            "node", F.explode("shared.bucket").alias("bucket")
        )
        postings = materialize(self._by_bucket(postings, loose_buckets, how="left"))
        texts = skewed_nodes.select("node", "text").join(
            postings.filter("is_loose"), "node", "left_semi"
        )
        ngrams = map_slices(
            texts,
            partial(_explode_ngrams, self._similarity),
            "node long, size int, ngram long",
        )
        moved_nodes, new_postings = regroup_by_rare_ngrams(
            ngrams, self._similarity.threshold, self._scratch
        )
        retained = postings.join(
            moved_nodes.withColumn("is_loose", F.lit(True)),
            ["node", "is_loose"],
            "left_anti",
        )
        postings = (
            retained.drop("is_loose")
            .unionByName(new_postings)
            .join(self._candidates.select("node", "weight"), "node")
        )
        return materialize(self._in_blocks(materialize(postings)))

    def _cores(self, threshold: float) -> DataFrame | None:
        """Return each ``node`` in an oversized bucket whose similarity to its pivot (``core``) meets ``threshold``.

        Return None if no bucket is oversized.
        """
        if not self._has_crowds:
            return None
        postings = self._in_crowds().select(
            "node", "block", "centrality", F.inline("overfull")
        )
        pivots = postings.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("centre")
        )
        node_pivots = (
            self._by_bucket(postings, pivots)
            .groupBy("node", "block")
            .agg(F.max("centre")["node"].alias("core"))
        )
        # Each pivot is its own block, keyed by node ID. Other block IDs are negative, so they are the left of each pair.
        node_pivots = self._scratch.store(
            node_pivots.withColumn(
                "block", F.xxhash64("block", "core").bitwiseOR(-(1 << 63))
            )
        )
        assignments = node_pivots.select(
            "node", "block", F.array("core").alias("partners")
        )
        assignments = assignments.union(
            node_pivots.select("core", "block")
            .distinct()
            .select("core", "core", F.array("block"))
        )
        similarity = replace(self._similarity, threshold=threshold)
        return self._scratch.store(
            self.compare(
                assignments,
                similarity,
                _emit_core_links,
                "node long, copies long, core long",
            )
        )

    def _by_bucket(
        self, members: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        return salted_lookup_join(
            members, lookup, ["bucket", *keys], ["node"], how, crowds=self._crowds
        )


def _with_core(nodes: DataFrame, cores: DataFrame | None) -> DataFrame:
    if cores is None:
        return nodes.withColumn("core", F.lit(NO_CORE))
    return nodes.join(cores.select("node", "core"), "node", "left").fillna(
        {"core": NO_CORE}
    )


def _row_key(digest: str | Column, doc_id: str) -> Column:
    """Build a join key from the digest and ID. Including the ID avoids skew by spreading duplicates across tasks."""
    return F.concat(
        digest,
        F.concat_ws("", F.col(doc_id).cast("long").cast("string")).cast("binary"),
    ).alias("key")


def _compute_lsh_buckets(
    similarity: Similarity, bands: int, rows: int, documents: pa.RecordBatch
) -> Columns:
    hashes, offsets = similarity.ngrams(documents["text"])
    has_words = np.diff(offsets) > 0
    values = mix64(hashes).astype(np.uint32)
    starts = offsets[:-1][has_words]
    multipliers, increments = (
        mix64(np.arange(2 * bands * rows, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(2, bands, rows)
    )
    buckets = np.tile(mix64(np.arange(bands, dtype=np.uint64))[:, None], len(starts))
    permuted = np.empty_like(values)
    minhashes = np.empty(buckets.shape, np.uint32)
    for row in range(rows):
        for band in range(bands):
            np.multiply(values, multipliers[band, row] | 1, out=permuted)
            permuted += increments[band, row]
            minhashes[band] = np.minimum.reduceat(permuted, starts)
        buckets = mix64(buckets + minhashes)
    buckets = list_array(
        lengths_to_offsets(bands * has_words), buckets.T.ravel().view(np.int64)
    )
    return (
        documents["doc_id"],
        documents["digest"],
        np.diff(offsets) + TEXT_WEIGHT,
        buckets,
    )


def _build_ngram_sets(
    similarity: Similarity, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique n-gram hashes and the distinct (n-gram ID, text index) pairs, sorted by n-gram ID."""
    hashes, offsets = similarity.ngrams(texts)
    unique_hashes, ngram_ids = factorize(hashes)
    return unique_hashes, *np.divmod(
        distinct(ngram_ids * len(texts) + offsets_to_row_indices(offsets)), len(texts)
    )


def _explode_ngrams(similarity: Similarity, batch: pa.RecordBatch) -> Columns:
    hashes, ngram_ids, text_idx = _build_ngram_sets(similarity, batch["text"])
    return (
        batch["node"].take(text_idx),
        np.bincount(text_idx)[text_idx],
        hashes[ngram_ids].view(np.int64),
    )


def _find_similar_pairs(
    similarity: Similarity, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and Jaccard scores of similar pairs across a tile's two blocks, or within its only block."""
    num_texts = len(tile)
    _, ngram_ids, text_idx = _build_ngram_sets(
        similarity, tile["text"].combine_chunks()
    )
    set_sizes = np.bincount(text_idx, minlength=num_texts)
    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    col_idx = np.cumsum(changes(ngram_ids[is_shared])) - 1
    text_idx = text_idx[is_shared]

    intersections = np.zeros((num_texts, num_texts))
    chunk_width = max(1, CELLS_PER_PRODUCT // num_texts)
    for first_col in range(0, col_idx.max(initial=-1) + 1, chunk_width):
        start, end = np.searchsorted(col_idx, [first_col, first_col + chunk_width])
        incidence = np.zeros((num_texts, col_idx[end - 1] - first_col + 1), np.float32)
        incidence[text_idx[start:end], col_idx[start:end] - first_col] = 1
        intersections += incidence @ incidence.T

    blocks = tile["block"].to_numpy()
    jaccard = intersections / (set_sizes[:, None] + set_sizes - intersections)
    order_key = blocks if blocks.min() < blocks.max() else np.arange(num_texts)
    left, right = np.nonzero(
        (order_key[:, None] < order_key) & (jaccard >= similarity.threshold)
    )
    return left, right, jaccard[left, right]


def _emit_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> Columns:
    return (
        tile["representative"].take(left),
        tile["representative"].take(right),
        jaccard,
    )


def _emit_core_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> Columns:
    return tile["node"].take(left), tile["copies"].take(left), tile["node"].take(right)


def _aggregate_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> Columns:
    """Return each linked node, its linked document count, and the root of its connected component within the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    source = np.concatenate([left, right])
    target = np.concatenate([right, left])
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(link_counts, source, copies[target])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, source, roots[target])
        roots = roots[roots]
    linked_idx = np.flatnonzero(link_counts)
    return nodes[linked_idx], link_counts[linked_idx], nodes[roots[linked_idx]]
