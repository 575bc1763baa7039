"""The record model shared by all jobs.

A *topic* is an append-only log with a fixed number of partitions. A record's *position* is its partition and
offset. Each record has two timestamps: ``event_ts`` is the producer's event time, used to match duplicates and join
records, and ``arrived_ts`` is the log append time, used to determine which duplicate arrived first.
"""

TOPIC_PARTITIONS = 12

POSITION = ("partition_no", "offset_no")
CONTENT = ("rec_key", "rec_value", "event_ts")
RECORD = (*POSITION, *CONTENT)
ARRIVAL_ORDER = ("arrived_ts", *POSITION)
SOURCE_POSITION = ("source_partition", "source_offset")
PAIR_POSITION = ("left_partition", "left_offset", "right_partition", "right_offset")

SEND_ID = ("producer_id", "seq_no")
SEND_ORDER = ("event_ts", *SEND_ID)
LINE_ID = ("file_id", "line_no")
LINE_ORDER = ("event_ts", *LINE_ID)

RECORD_SCHEMA = "partition_no int, offset_no bigint, rec_key string, rec_value string, event_ts timestamp, arrived_ts timestamp"

# Optional lineage columns for a topic's records.
SOURCE_HEADERS = "source_partition int, source_offset bigint"
PAIR_HEADERS = (
    "left_partition int, left_offset bigint, right_partition int, right_offset bigint"
)
SEND_HEADERS = "producer_id bigint, seq_no bigint, txn_id bigint"
LINE_HEADERS = "file_id bigint, line_no bigint"
