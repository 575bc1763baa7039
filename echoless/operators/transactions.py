"""Producer sends, their transaction outcomes and their read-committed visibility.

Rows with the same ``producer_id`` and ``seq_no`` are retries of one send. A transaction is committed if it has a
commit call and no abort call, regardless of call order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.model import SEND_ID, SEND_ORDER
from echoless.operators.dedup import drop_duplicates
from echoless.operators.join import prefix_with_side, interval_join
from echoless.operators.rule import DEFAULT_WINDOW_MS, DedupRule
from echoless.operators.skew import salted_lookup_join
from echoless.sources.folders import materialize


def summarize_transaction_calls(calls: DataFrame) -> DataFrame:
    """Return ``outcome`` and ``duration_ms`` (first begin to last commit or abort) for each transaction with calls."""
    return calls.groupBy("txn_id").agg(
        F.expr(
            "CASE WHEN bool_or(call_name = 'abort') THEN 'aborted' WHEN bool_or(call_name = 'commit') THEN 'committed'"
            " ELSE 'open' END AS outcome"
        ),
        F.expr(
            "max(unix_millis(call_ts)) FILTER (WHERE call_name IN ('commit', 'abort'))"
            " - min(unix_millis(call_ts)) FILTER (WHERE call_name = 'begin') AS duration_ms"
        ),
    )


def with_published_flag(sends: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``published``, true if a send is non-transactional or belongs to a committed transaction."""
    committed = (
        summarize_transaction_calls(calls)
        .filter("outcome = 'committed'")
        .select("txn_id", F.lit(True).alias("published"))
    )
    joined = salted_lookup_join(sends, committed, ["txn_id"], SEND_ID, "left")
    return joined.withColumn("published", F.expr("txn_id IS NULL OR published IS TRUE"))


def filter_published_sends(sends: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the sends that are visible to read-committed consumers."""
    return with_published_flag(sends, calls).filter("published").drop("published")


def get_transaction_outcomes(sends: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the outcome ("unknown" if it has no calls), size and duration of each transaction in either table."""
    send_counts = (
        sends.filter("txn_id IS NOT NULL")
        .select(*SEND_ID, "txn_id", "topic")
        .distinct()
        .groupBy("txn_id")
        .agg(F.count("*").alias("n_sends"), F.count_distinct("topic").alias("n_topics"))
    )
    return (
        send_counts.join(summarize_transaction_calls(calls), "txn_id", "full")
        .fillna({"outcome": "unknown", "n_sends": 0, "n_topics": 0})
        .select("txn_id", "outcome", "n_sends", "n_topics", "duration_ms")
    )


def audit_producer_sequences(sends: DataFrame) -> DataFrame:
    """Count attempts, sends, retries, missing sequence numbers and sequence gaps for each producer.

    To avoid a sort, sequence numbers are packed into a bitmap of 64-bit words and consecutive runs are counted with
    bitwise operations. A run that continues into the next word is counted once.
    """
    bitmap_words = (
        sends.groupBy(*SEND_ID)
        .agg(F.count("*").alias("n"))
        .groupBy("producer_id", F.expr("shiftright(seq_no, 6) AS word_no"))
        .agg(
            F.expr("bit_or(shiftleft(1L, CAST(seq_no & 63 AS INT))) AS bits"),
            F.expr(
                "struct(sum(n) AS n, count_if(n > 1) AS retried, max(n) AS most) AS attempts"
            ),
            F.expr("min(seq_no) AS first_no"),
            F.expr("max(seq_no) AS last_no"),
        )
    )
    is_unshifted = "shift = 0"
    return (
        bitmap_words.withColumn(
            "shift", F.expr("explode(IF(bits < 0, array(0, 1), array(0)))")
        )
        .groupBy("producer_id", F.expr("word_no + shift"))
        .agg(
            F.expr(
                f"any_value(struct(bits, attempts, first_no, last_no)) FILTER (WHERE {is_unshifted}) AS word"
            ),
            F.expr("max(shift) AS carry"),
        )
        .filter("word IS NOT NULL")
        .select("producer_id", "word.*", "carry")
        .groupBy("producer_id")
        .agg(
            F.expr("sum(attempts.n) AS n_attempts"),
            F.expr("sum(bit_count(bits)) AS n_sends"),
            F.expr("sum(attempts.retried) AS n_retried"),
            F.expr("max(attempts.most) AS max_attempts"),
            F.expr(
                "max(last_no) - min(first_no) - (sum(bit_count(bits)) - 1) AS n_missing"
            ),
            F.expr(
                "sum(bit_count(bits & ~(shiftleft(bits, 1) | carry))) - 1 AS n_gaps"
            ),
        )
    )


def get_shadowed_sends(
    sends: DataFrame, calls: DataFrame, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Return the published sends whose only earlier matches are unpublished, with the match count as ``n_shadows``.

    Deduplication that also read aborted and open transactions would drop these. Deduplicated published sends of the
    same value are more than half a window apart, so each unpublished send joins with at most one.
    """
    rule = DedupRule(order=SEND_ORDER, window_ms=window_ms)
    columns = [*SEND_ID, "txn_id", "rec_value", "event_ts"]
    flagged = materialize(
        with_published_flag(
            sends.filter("rec_value IS NOT NULL").select(*columns), calls
        ).distinct()
    )
    deduplicated = prefix_with_side(
        drop_duplicates(flagged.filter("published"), rule), "left", key="rec_value"
    )
    unpublished = prefix_with_side(
        flagged.filter("NOT published"), "right", key="rec_value"
    )
    left_order, right_order = (
        F.struct(f"{side}_ts", f"{side}_producer", f"{side}_seq")
        for side in ("left", "right")
    )
    return (
        interval_join(
            deduplicated, unpublished, "rec_value", rule.before, 0, sparse_left=True
        )
        .filter(right_order < left_order)
        .groupBy("left_producer", "left_seq", "left_txn_id", "rec_value", "left_ts")
        .count()
        .toDF(*columns, "n_shadows")
    )
