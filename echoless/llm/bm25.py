"""BM25 inverted index with exact threshold search using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    changes,
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Each entry's weights are integers that sum to roughly this value, so bounds and scores have no rounding error.
FULL_SCORE = 1 << 24
BLOCK_ENTRIES = 32

_CELL_BITS = 32
_CELL_MASK = (1 << _CELL_BITS) - 1


def compute_term_weights(entries: DataFrame) -> DataFrame:
    """Return one posting per distinct (``entry``, ``term``) pair, with its BM25 ``weight``.

    ``entries`` must have a ``terms`` array column; other columns are preserved. Weights are normalised by the entry's
    score against its own text, so the same threshold works for long and short entries.
    """
    n_entries, mean_length = entries.agg(
        F.count("*"), F.coalesce(F.avg(F.size("terms")), F.lit(1.0))
    ).first()
    occurrences = entries.select(
        "*", F.size("terms").alias("length"), F.explode("terms").alias("term")
    ).drop("terms")
    postings = occurrences.groupBy(occurrences.columns).count()
    doc_frequencies = postings.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((n_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    score = (
        idf
        * F.col("count")
        * (K1 + 1)
        / (F.col("count") + K1 * (1 - B + B * F.col("length") / mean_length))
    )
    weight = F.ceil(FULL_SCORE * score / F.sum(score).over(Window.partitionBy("entry")))
    return (
        postings.join(doc_frequencies, "term")
        .withColumn("weight", weight)
        .drop("length", "count", "holders")
    )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists split into blocks of ``BLOCK_ENTRIES`` entries. A cell holds one term's postings in one block.

    Cells are numbered by block and then by term, so sorting cursors by cell also sorts them by block.
    """

    terms: np.ndarray
    n_blocks: int
    cell_term: np.ndarray
    cell_block: np.ndarray
    cell_max: np.ndarray
    list_max: np.ndarray
    cell_offsets: np.ndarray
    posting_slot: np.ndarray
    posting_weight: np.ndarray
    skip_keys: np.ndarray
    skip_cells: np.ndarray
    first_cell: np.ndarray
    next_cell: np.ndarray

    @classmethod
    def build(
        cls, term_hashes: np.ndarray, entry_ids: np.ndarray, weights: np.ndarray
    ) -> BlockMaxIndex:
        """Build an index from postings given as parallel arrays of term hashes, zero-based entry IDs and weights."""
        vocabulary, term_ids = np.unique(term_hashes, return_inverse=True)
        order = np.lexsort((entry_ids, term_ids, entry_ids // BLOCK_ENTRIES))
        term_ids, (blocks, slots), weights = (
            term_ids[order],
            np.divmod(entry_ids[order], BLOCK_ENTRIES),
            weights[order],
        )
        offsets = run_offsets(changes(term_ids) | changes(blocks))
        cell_term = term_ids[offsets[:-1]]
        cell_block = blocks[offsets[:-1]]
        n_blocks = int(blocks.max(initial=0)) + 1
        term_max = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(term_max, term_ids, weights)

        # The skip table lists each term's cells in order, followed by a -1 end-of-list sentinel.
        list_keys = np.arange(len(vocabulary)) * (n_blocks + 1)
        cell_keys = list_keys[cell_term] + cell_block
        keys = np.concatenate([cell_keys, list_keys + n_blocks])
        term_order = np.argsort(keys)
        keys = keys[term_order]
        cells = np.where(term_order < len(cell_keys), term_order, -1)
        return cls(
            terms=vocabulary,
            n_blocks=n_blocks,
            cell_term=cell_term,
            cell_block=cell_block,
            cell_max=np.maximum.reduceat(weights, offsets[:-1]),
            list_max=term_max[cell_term],
            cell_offsets=offsets,
            posting_slot=slots,
            posting_weight=weights.astype(np.float64),
            skip_keys=keys,
            skip_cells=cells,
            first_cell=cells[np.searchsorted(keys, list_keys)],
            next_cell=cells[np.searchsorted(keys, cell_keys + 1)],
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if it is not in the vocabulary."""
        return (
            pc.index_in(pa.array(hashes), pa.array(self.terms)).fill_null(-1).to_numpy()
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, entry IDs and scores of all hits that score at least ``min_score``.

        Query ``query_ids[i]`` contains term ``term_ids[i]``. All queries traverse their posting lists in lockstep.
        A cursor packs a query ID and a cell into one integer, and becomes -1 when its list is exhausted.
        """
        threshold = max(1, round(min_score * FULL_SCORE))
        cursors = distinct(query_ids << _CELL_BITS | self.first_cell[term_ids])
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        while len(cursors):
            cursors, pivots = self._with_pivots(cursors, threshold)
            cursor_queries = cursors >> _CELL_BITS
            cells = cursors & _CELL_MASK
            before_pivot = np.flatnonzero(self.cell_block[cells] < pivots)
            seek_keys = (
                self.cell_term[cells[before_pivot]] * (self.n_blocks + 1)
                + pivots[before_pivot]
            )
            cells[before_pivot] = self.skip_cells[
                np.searchsorted(self.skip_keys, seek_keys)
            ]
            at_pivot = np.flatnonzero((self.cell_block[cells] == pivots) & (cells >= 0))
            hits.append(
                self._score_blocks(cursor_queries[at_pivot], cells[at_pivot], threshold)
            )
            cells[at_pivot] = self.next_cell[cells[at_pivot]]
            cursors = np.sort(cursor_queries << _CELL_BITS | cells)
            cursors = cursors[np.searchsorted(cursors, 0) :]
        return tuple(map(np.concatenate, zip(*hits)))

    def _with_pivots(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cursors of queries that can still reach the threshold, and each cursor's pivot block.

        The pivot is the first block at which the query's cumulative term upper bounds reach the threshold.
        """
        cells = cursors & _CELL_MASK
        offsets = run_offsets(changes(cursors >> _CELL_BITS))
        upper_bounds = self.list_max[cells]
        prefix_sums = np.cumsum(upper_bounds)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        pivots = np.searchsorted(
            prefix_sums, prefix_sums[starts] - upper_bounds[starts] + threshold
        )
        active = pivots < offsets[1:]
        return cursors[np.repeat(active, sizes)], np.repeat(
            self.cell_block[cells[pivots[active]]], sizes[active]
        )

    def _score_blocks(
        self, query_ids: np.ndarray, cells: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Score one block per query, pruning blocks whose upper bound is below the threshold."""
        offsets = run_offsets(changes(query_ids))
        is_candidate = np.add.reduceat(self.cell_max[cells], offsets[:-1]) >= threshold
        starts = offsets[:-1][is_candidate]
        sizes = np.diff(offsets)[is_candidate]
        candidate_cells = cells[concat_ranges(starts, sizes)]
        row = offsets_to_row_indices(lengths_to_offsets(sizes))
        lengths = (
            self.cell_offsets[candidate_cells + 1] - self.cell_offsets[candidate_cells]
        )
        postings = concat_ranges(self.cell_offsets[candidate_cells], lengths)
        score_indices = (
            np.repeat(row * BLOCK_ENTRIES, lengths) + self.posting_slot[postings]
        )
        scores = np.bincount(score_indices, self.posting_weight[postings])
        hits = np.flatnonzero(scores >= threshold)
        row, slot = np.divmod(hits, BLOCK_ENTRIES)
        return (
            query_ids[starts[row]],
            self.cell_block[cells[starts[row]]] * BLOCK_ENTRIES + slot,
            scores[hits] / FULL_SCORE,
        )
