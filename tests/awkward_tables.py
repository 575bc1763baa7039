"""Generate small tables covering the edge cases that the schemas allow.

All data is synthetic, including the malformed JSON and bytes. Timestamps fall on, just before and just after window
and retention boundaries. A third of the records share one value, many are exact duplicates, arrival order often
differs from offset order, and some timestamps predate the Unix epoch.
"""

import json
import random

import pyarrow.parquet as pq

from echoless.functions.time import DAY_MS, END_OF_YEAR_9999_MS, HOUR_MS
from echoless.sources.tables import SCHEMAS
from tests.support import Record, create_arrow_table

# 22:00 UTC on 5 and 7 March 2025. Each starts four hours of traffic that spans midnight.
START_TIMES_MS = (1_741_212_000_000, 1_741_212_000_000 + 2 * DAY_MS)
STEP_MS = 50_000
DELAYS_MS = (
    [0] * 9
    + [3 * STEP_MS] * 2
    + [HOUR_MS - STEP_MS, HOUR_MS, HOUR_MS + STEP_MS, DAY_MS]
)
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "bc",
    "ab",
    "c",
    "é",
    "e\u0301",
    "\U0001f6f0",
    "\uffee",
]
TEXTS += ["%s {0}", "x\0y", "z" * 3000]
BYTES = [
    None,
    b"",
    b"ok",
    b"\0",
    "\ufffdé".encode(),
    b"\xff\xfe",
    b"a\xe2\x82",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "7",
    '[{"event_id":"a"}]',
    '{"event_id":"a"',
    '{"event_id":"a"} x',
    '{"event_id":"a"},1',
]


def write_tables(output_dir, seed, size=500):
    """Write every table to ``output_dir`` and return the directory path as a string."""
    rng = random.Random(seed)
    input_log = make_log(rng, size, _random_value)
    tables = {
        "input_log": input_log,
        "json_log": make_log(rng, size // 2, _random_json_value),
        "left_log": make_log(rng, size // 2, _random_value),
        "right_log": make_log(rng, size // 2, _random_value),
        "wire_records": _with_duplicates(
            rng, [_random_wire_record(rng, offset) for offset in range(size // 3)]
        ),
        "console_lines": [_random_line(rng, i) for i in range(size // 2)],
        "producer_sends": _with_duplicates(rng, _random_sends(rng, size)),
        "txn_calls": [
            (
                rng.randrange(24),
                rng.choice(["begin", "commit", "commit", "commit", "abort", "Commit"]),
                _random_timestamp(rng),
            )
            for _ in range(size // 12)
        ],
        "seen_changelog": _with_duplicates(
            rng,
            [
                (
                    _random_value(rng) or "",
                    rng.choice([0, 3, 7]),
                    _random_timestamp(rng, steps=60),
                )
                for _ in range(size // 8)
            ],
        ),
        "group_commits": [
            (
                3 * i,
                rng.choice(["auditor", "Auditor", ""]),
                rng.choice([record.partition_no] * 5 + [5]),
            )
            + (record.offset_no + rng.choice([-1, 0, 1]), _random_timestamp(rng))
            for i, record in enumerate(rng.sample(input_log, size // 20))
        ],
        "events": _with_duplicates(rng, [_random_event(rng) for _ in range(size // 2)]),
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rng.sample(rows, len(rows)), SCHEMAS[name]),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def make_log(rng, size, make_value):
    messages = []
    while len(messages) < size:
        key = rng.choice([None, *TEXTS[:7], *["busy"] * 5])
        value = make_value(rng)
        base_ts = _random_timestamp(rng, rng.choice(START_TIMES_MS))
        clock_skew_ms = rng.choices(
            [0, HOUR_MS, -START_TIMES_MS[0] - HOUR_MS], [90, 1, 5]
        )[0]
        for _ in range(rng.choices([1, 2, 4, 30], [70, 20, 9, 1])[0]):
            arrived_ts = base_ts + rng.choice(DELAYS_MS) + rng.choice([0, 0, 1])
            event_ts = None if rng.random() < 0.03 else base_ts + clock_skew_ms
            messages.append(
                (arrived_ts, rng.choice([0, 0, 0, 3, 11]), key, value, event_ts)
            )
    messages.sort(key=lambda message: message[0] + rng.choice([0, 0, 0, 4 * STEP_MS]))
    offsets = {0: -1, 3: 2**31 - 20, 11: 2**53}
    records = []
    for arrived_ts, partition, key, value, event_ts in messages:
        offsets[partition] += rng.choice([1, 1, 1, 7, 2**40])
        records.append(
            Record(partition, offsets[partition], key, value, event_ts, arrived_ts)
        )
    return records


def _random_timestamp(rng, start_ms=START_TIMES_MS[0], steps=288):
    return start_ms + rng.randrange(steps) * STEP_MS + rng.choice([0, 0, 0, 1, -1])


def _random_value(rng):
    return rng.choice([None, *TEXTS, *["hot"] * 9])


def _random_json_value(rng):
    if rng.random() < 0.12:
        return rng.choice([None, *INVALID_JSON_OBJECTS])
    fields = {
        "event_id": rng.choice(
            [
                None,
                7,
                "7",
                "",
                "é",
                "hot",
                "hot",
                *(f"n{rng.randrange(60)}" for _ in range(9)),
            ]
        ),
        "token": rng.choice(
            [None, 7, "hot", *(f"n{rng.randrange(90)}" for _ in range(9))]
        ),
        "kind": rng.choice([None, "null", *["hold"] * 9]),
        "account": rng.choice([None, 3, "", "a", *["busy"] * 9]),
        "amount": rng.choice([None, "100", 100.0, 100.5, [100], *[100] * 9]),
        "cause": {"event_id": "nested", "account": "a"},
    }
    payload = {
        name: fields[name]
        for name in rng.sample(list(fields), len(fields))
        if rng.random() < 0.93
    }
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_wire_record(rng, offset):
    event_ms = rng.choice(
        [
            None,
            -1,
            0,
            END_OF_YEAR_9999_MS,
            END_OF_YEAR_9999_MS + 1,
            2**62,
            *[_random_timestamp(rng)] * 6,
        ]
    )
    key, value = (rng.choice(BYTES + BYTES[:5]) for _ in range(2))
    return (
        rng.choice(["doors", "Doors", "a/b"]),
        offset % 2,
        offset // 2,
        key,
        value,
        event_ms,
    )


def _random_line(rng, index):
    text = rng.choice(
        ["", ":", "k:", ":v", "v", "k:v", "j:v", "k:v", " k : v:w ", "k\uff1av", "v:w"]
    )
    return (
        index % 3,
        index // 3 + 1,
        text,
        rng.random() < 0.8,
        _random_timestamp(rng, steps=150),
    )


def _random_sends(rng, size):
    return [
        (
            producer,
            seq_no,
            rng.choice([None, None, 1, rng.randrange(30), rng.randrange(30)]),
        )
        + (
            rng.choice(["input"] * 4 + ["left", "right"] * 2 + ["audit", "a/b é", ""]),
            rng.choice([None, "", "k", "k"]),
        )
        + (_random_value(rng), _random_timestamp(rng, steps=120))
        for producer, first_seq_no in ((0, 0), (1, 60), (2, 2**40 - 30))
        for seq_no in range(first_seq_no, first_seq_no + size // 3)
        if rng.random() < 0.9
    ]


def _random_event(rng):
    base_ts = _random_timestamp(
        rng, rng.choice([START_TIMES_MS[0], -HOUR_MS]), steps=100
    ) + rng.choice([0, 0.5])
    event_ts = None if rng.random() < 0.1 else base_ts
    event_type = rng.choice([None, "", "click", "click", "Click"])
    return (
        rng.randrange(80),
        event_ts,
        rng.choice([None, 1, 2]),
        event_type,
        rng.choice([None, 0.5]),
        rng.choice([None, *TEXTS]),
    )


def _with_duplicates(rng, rows):
    return [row for row in rows for _ in range(rng.choices([1, 2, 20], [85, 14, 1])[0])]
