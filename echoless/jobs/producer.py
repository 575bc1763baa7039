"""Publish producer sends to their topics exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.model import POSITION, SEND_HEADERS, SEND_ID
from echoless.operators.transactions import filter_published_sends
from echoless.sources.folders import Folder
from echoless.sources.topics import TopicStore


def publish(store: TopicStore, sends_df: DataFrame) -> DataFrame:
    """Append unpublished sends to their target topics in a single commit and return all receipts.

    Retries are deduplicated, even across calls. Order is preserved per producer within each partition.
    """
    next_commit = store.next_commit()
    pending_df = sends_df.dropDuplicates(list(SEND_ID))
    if next_commit:
        # Retries keep their event time, so receipts older than the earliest send can be left out of the anti join.
        published_df = receipts(store).filter(
            F.col("event_ts") >= sends_df.select(F.min("event_ts")).scalar()
        )
        pending_df = pending_df.join(published_df, list(SEND_ID), "left_anti")
    store.append(
        topic=None,
        records=pending_df,
        order=SEND_ID,
        headers=SEND_HEADERS,
        planned_at=next_commit,
    )
    return receipts(store)


def publish_committed(
    store: TopicStore, sends_df: DataFrame, txn_calls_df: DataFrame
) -> DataFrame:
    """Publish committed and non-transactional sends. ``sends_df`` must contain all sends of each transaction.

    The write is atomic, so readers never see a partial transaction, even across topics. Aborted transactions are
    never written; open ones are published by a later call, once ``txn_calls_df`` contains their commit.
    """
    return publish(store, filter_published_sends(sends_df, txn_calls_df))


def receipts(
    store: TopicStore, from_commit: int = 0, before_commit: int | None = None
) -> DataFrame:
    """Return every published send with its topic, partition and offset."""
    return store.read(SEND_HEADERS, None, from_commit, before_commit).filter(
        "producer_id IS NOT NULL"
    )


def write_receipt_report(store: TopicStore, reports_folder: Folder) -> None:
    """Write the topic, partition and offset of each unreported send to a new subfolder of ``reports_folder``."""
    start = max(reports_folder.numbers("before_commit"), default=0)
    end = store.next_commit()
    (reports_folder / f"before_commit={end}").publish(
        receipts(store, start, end).select(*SEND_ID, "topic", *POSITION)
    )
