"""Deduplicate, join and rekey keyed event logs on Apache Spark, in batch or streaming mode."""

from echoless.jobs.consumer import ConsumerGroup, PositionTable
from echoless.jobs.daily import CleanTable, IdRegistry
from echoless.jobs.producer import publish, publish_committed
from echoless.operators.dedup import drop_duplicates, flag_duplicates, with_verdicts
from echoless.operators.join import nearest_join, unmatched_records, window_join
from echoless.operators.matching import match_one_to_one
from echoless.operators.records import JsonMember, select_key, with_string_members
from echoless.operators.rule import ARRIVAL_RULE, PARTITION_RULE, DedupRule
from echoless.operators.spacing import drop_duplicates_of_kept
from echoless.session import build_session
from echoless.sources.broker import Broker
from echoless.sources.tables import ParquetSource
from echoless.sources.topics import TopicStore
from echoless.streaming.dedup import DedupJob
from echoless.streaming.join import JoinJob
from echoless.streaming.rekey import RekeyJob

__all__ = [
    "ARRIVAL_RULE",
    "PARTITION_RULE",
    "Broker",
    "CleanTable",
    "ConsumerGroup",
    "DedupJob",
    "DedupRule",
    "IdRegistry",
    "JoinJob",
    "JsonMember",
    "ParquetSource",
    "PositionTable",
    "RekeyJob",
    "TopicStore",
    "build_session",
    "drop_duplicates",
    "drop_duplicates_of_kept",
    "flag_duplicates",
    "match_one_to_one",
    "nearest_join",
    "publish",
    "publish_committed",
    "select_key",
    "unmatched_records",
    "window_join",
    "with_string_members",
    "with_verdicts",
]
