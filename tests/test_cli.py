import os

import pyarrow.parquet as pq
import pytest

from echoless import TopicStore
from echoless.cli import duration_ms, main
from echoless.sources.tables import SCHEMAS
from tests.support import create_arrow_table, make_records, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands "@" to the test's temporary directory."""
    return lambda command: main(
        [
            arg.replace("@", f"{tmp_path}/")
            for arg in f"--topics @topics {command}".split()
        ],
        spark,
    )


def read_topic_contents(spark, tmp_path, topic):
    return sorted(
        row[2:4]
        for row in collect_rows(
            TopicStore(spark, tmp_path / "topics").topic(topic).read()
        )
    )


def test_duplicate_line_is_written_once_to_each_output(spark, tmp_path, run):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "typed.txt").write_text(
        "0:hello there\n0:hello there\nno separator\n"
    )
    run("ingest @lines input --quarantine @quarantine")
    run("dedup input through output --state @state --once --window 2m --retention 1h")
    assert (
        read_topic_contents(spark, tmp_path, "through")
        == read_topic_contents(spark, tmp_path, "output")
        == [("0", "hello there")]
    )
    assert pq.read_table(tmp_path / "quarantine")["line_text"].to_pylist() == [
        "no separator"
    ]

    run("export output @export")
    exported = "".join(
        file.read_text() for file in (tmp_path / "export").glob("part-*")
    )
    assert exported == "0: {partition=5, offset=0, value=hello there, key=0}\n"


def test_publish_join_and_rekey(spark, tmp_path, run):
    sends = [
        (1, 0, None, "left", "k", "l", 0),
        (1, 0, None, "left", "k", "l", 0),
        (1, 1, None, "right", "k", "r", 9),
    ]
    pq.write_table(
        create_arrow_table(sends, SCHEMAS["producer_sends"]), tmp_path / "sends.parquet"
    )
    run("publish @sends.parquet --receipts @receipts")
    run("join left right joined --state @join --once")
    run("rekey joined through output --state @rekey --once --reset")
    assert pq.read_table(tmp_path / "receipts").num_rows == 2
    assert read_topic_contents(spark, tmp_path, "output") == [
        ("left=l, right=r", "left=l, right=r")
    ]


def test_consume_and_rewind(tmp_path, run):
    pq.write_table(
        create_arrow_table(make_records(("early", 0), ("late", 2000))),
        tmp_path / "log.parquet",
    )
    run("load @log.parquet input")
    run("consume input readers @deliveries --positions @positions")
    run("rewind input readers 1970-01-01T00:00:01 --positions @positions")
    run("consume input readers @deliveries --positions @positions")
    assert sorted(pq.read_table(tmp_path / "deliveries")["rec_value"].to_pylist()) == [
        "early",
        "late",
        "late",
    ]


def test_logs_with_same_offsets_are_delivered_once_to_separate_directories(
    tmp_path, run
):
    for name in "abc":
        pq.write_table(
            create_arrow_table(
                make_records((name, 0), (name, 1), partition=5, key="0")
            ),
            tmp_path / f"{name}.parquet",
        )
        run(f"load @{name}.parquet input")
        run(f"consume input readers @deliveries-{name} --positions @positions")
    delivered = [
        collect_rows(pq.read_table(tmp_path / f"deliveries-{name}")) for name in "abc"
    ]
    assert [
        (row.offset_no, row.rec_value) for rows in delivered for row in sorted(rows)
    ] == list(enumerate("aabbcc"))


def test_json_lines_are_ingested_once_and_deduplicated_by_id_across_restarts(
    spark, tmp_path, run
):
    (tmp_path / "lines").mkdir()
    values = [
        f'{{"event_id":"{event_id}","account":"x","attempt":{n}}}'
        for n, event_id in enumerate("aab")
    ]
    for name, lines in (("first", values[:1]), ("second", values[1:])):
        (tmp_path / "lines" / name).write_text("\n".join(lines))
        os.utime(tmp_path / "lines" / name, (1000, 1000))
        run("ingest @lines input --plain --quarantine @quarantine")
        run(
            "dedup input output --state @state --once --across-partitions --id-member event_id"
        )
    run("ingest @lines input --plain --quarantine @quarantine")
    run("rekey output through by-account --state @rekey --once --key-member account")
    assert len(read_topic_contents(spark, tmp_path, "input")) == 3
    assert read_topic_contents(spark, tmp_path, "by-account") == [
        ("x", values[0]),
        ("x", values[2]),
    ]


def test_parses_and_validates_durations(run):
    assert [duration_ms(text) for text in ("7ms", "150s", "5m", "1d")] == [
        7,
        150_000,
        300_000,
        86_400_000,
    ]
    with pytest.raises(SystemExit):
        run("dedup input output --state @state --window 5")
    with pytest.raises(ValueError, match="at least 1 ms"):
        run("dedup input output --state @state --window 0ms")
