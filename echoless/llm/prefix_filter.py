"""Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) for large groups of texts that share little but a template.

At a similarity threshold of 0.8, a match lacks at most a fifth of a text's n-grams, so it must contain at least one
n-gram from any larger subset, the prefix. If a text has enough rare n-grams to fill its prefix, it only needs comparing
with the few texts that contain them instead of the whole group. No matching pair is lost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.llm.columns import top_n_per_key
from echoless.llm.scratch import ScratchSpace

# An n-gram is rare if it occurs in at most this many texts.
MAX_RARE_DOC_FREQUENCY = 64


def regroup_by_rare_ngrams(
    ngrams: DataFrame, threshold: float, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` with an all-rare prefix, and the postings (``node``, ``bucket``) covering all its matches.

    ``ngrams`` has one row per distinct ``ngram`` of each ``node``, with the node's distinct n-gram count as ``size``.
    """

    def can_match_without(n_missing: Column) -> Column:
        return (F.col("size") - n_missing) / F.col("size") >= threshold

    postings = scratch.store(_rare_postings(ngrams))
    node_window = Window.partitionBy("node")
    n_rare = F.sum("n_ngrams").over(node_window)
    n_preceding = F.sum("n_ngrams").over(
        node_window.orderBy("n_holders", "bucket")
    ) - F.col("n_ngrams")
    flagged = postings.withColumn(
        "in_prefix", can_match_without(n_preceding) & ~can_match_without(n_rare)
    )
    prefixes = scratch.store(flagged.filter("in_prefix").select("node", "bucket"))
    return prefixes.select("node").distinct(), postings.join(
        prefixes, "bucket", "left_semi"
    ).select("node", "bucket")


def _rare_postings(ngrams: DataFrame) -> DataFrame:
    """Bucket rare n-grams by identical posting list. One posting over the limit is enough to rule out an n-gram."""
    capped_postings = top_n_per_key(ngrams, "ngram", count=MAX_RARE_DOC_FREQUENCY + 1)
    posting_lists = capped_postings.groupBy("ngram").agg(
        F.sort_array(F.collect_list(F.struct("node", "size"))).alias("holders")
    )
    buckets = (
        posting_lists.filter(F.size("holders") <= MAX_RARE_DOC_FREQUENCY)
        .groupBy("holders")
        .agg(F.count("*").alias("n_ngrams"))
    )
    return buckets.select(
        F.xxhash64("holders").alias("bucket"),
        F.size("holders").alias("n_holders"),
        "n_ngrams",
        F.inline("holders"),
    )
