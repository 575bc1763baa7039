"""Tests for record decoding and parsing. All malformed bytes and JSON are synthetic test data."""

import itertools
import json
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from echoless import ParquetSource
from echoless.functions.json_text import parse_canonical_members
from echoless.functions.time import END_OF_YEAR_9999_MS
from echoless.operators.dedup_reports import find_conflicting_payloads
from echoless.operators.records import decode_records, parse_lines, with_event_id
from echoless.plans.records import inspect_records, read_records
from echoless.sources.tables import SCHEMAS
from echoless.sources.text import read_text_lines
from tests.support import (
    to_multiset,
    create_df,
    make_records,
    collect_rows,
    setting,
    read_stored_rows,
)


def decoded(wire_record):
    topic, partition, offset, *raw_fields, timestamp_ms = wire_record
    event_ts = (
        timestamp_ms
        if timestamp_ms is not None and 0 <= timestamp_ms <= END_OF_YEAR_9999_MS
        else None
    )
    return (
        topic,
        partition,
        offset,
        *(
            None if field is None else field.decode(errors="replace")
            for field in raw_fields
        ),
        event_ts,
    )


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_read_records_decodes_each_position_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert to_multiset(read_records(spark, folder)) == Counter(
        map(decoded, set(read_stored_rows(folder, "wire_records")))
    )


def test_each_maximal_invalid_utf8_subpart_becomes_one_replacement_character(spark):
    alphabet = b"\x00a\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5"
    wire_records = [
        ("t", 0, n, None, bytes(sequence), 0)
        for n, sequence in enumerate(itertools.product(alphabet, repeat=4))
    ]
    assert to_multiset(
        decode_records(create_df(spark, wire_records, SCHEMAS["wire_records"]))
    ) == Counter(map(decoded, wire_records))


def test_rejects_source_with_missing_column(spark, awkward_folder):
    with pytest.raises(ValueError, match="key_bytes"):
        ParquetSource(
            spark, f"{awkward_folder}/input_log.parquet", SCHEMAS["wire_records"]
        ).read()


def expected_id_and_status(text):
    def reject_constant(constant):
        raise ValueError(constant)

    if text is None:
        return None, "no_value"
    try:
        document = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return None, "malformed"
    return (
        (document["event_id"], "ok")
        if isinstance(document.get("event_id"), str)
        else (None, "no_id")
    )


def assert_ids_agree_with_python(spark, payloads):
    rows = collect_rows(
        with_event_id(create_df(spark, make_records(*((text, 0) for text in payloads))))
    )
    assert {row.rec_value: (row.event_id, row.status) for row in rows} == {
        text: expected_id_and_status(text) for text in payloads
    }


def test_id_extraction_requires_single_valid_json_object(spark):
    valid_json = '{"cause":{"event_id":"inner"},"event\\u005fid":" a\\u002d\\"\\ud83d\\udef0","n":[1e400,-0.0]}'
    suffixes = ["x", "]", ",1]", ',{"a":1}', "{}", "\n ", " ", "\0", "//"]
    values = [
        '""',
        "null",
        "7",
        "true",
        '["a"]',
        "{}",
        "NaN",
        "01",
        "'a'",
        '"\t"',
        '"\\x"',
        '"a",',
        '"null"',
        '"7"',
    ]
    payloads = [
        None,
        "\ufeff" + valid_json,
        " \n" + valid_json,
        "\f" + valid_json,
        f"[{valid_json}]",
        '{"EVENT_ID":"a"}',
        '{event_id:"a"}',
    ]
    payloads += [valid_json[:length] for length in range(len(valid_json) + 1)] + [
        valid_json + suffix for suffix in suffixes
    ]
    assert_ids_agree_with_python(
        spark, payloads + [f'{{"event_id":{value}}}' for value in values]
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.text(), st.integers(0, 40), st.text('{}[],:" 1e-', max_size=2)),
        min_size=60,
        max_size=80,
    )
)
def test_id_extraction_matches_python_on_mutated_json(spark, mutations):
    cases = [
        (
            json.dumps({"n": [1], "event_id": event_id}, ensure_ascii=False),
            index,
            inserted,
        )
        for event_id, index, inserted in mutations
    ]
    assert_ids_agree_with_python(
        spark,
        [text[:index] + inserted + text[index:] for text, index, inserted in cases],
    )


def test_extracts_id_from_json_exceeding_spark_parser_limits(spark):
    oversized_members = [
        '"deep":' + "[" * 50_000 + "]" * 50_000,
        '"long":' + "7" * 5_000,
        f'"{"n" * 60_000}":1',
    ]
    payloads = [
        f'{{{member},"event_id":"a"{suffix}'
        for suffix in ("}", "", ",}")
        for member in oversized_members
    ]
    rows = sorted(
        collect_rows(
            with_event_id(
                create_df(spark, make_records(*((text, 0) for text in payloads)))
            )
        )
    )
    assert [(row.event_id, row.status) for row in rows] == [("a", "ok")] * 3 + [
        (None, "malformed")
    ] * 6


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 60), st.integers(0, 3), st.text('{}[],:" 10e-.\\\tsv', max_size=3)
)
def test_fallback_parser_matches_python_json(index, n_removed, inserted):
    valid_json = '{"event_id":"a\\u00e9","n":[1.5e3,{},[]],"o":{"t":true},"":-0}'
    text = valid_json[:index] + inserted + valid_json[index + n_removed :]
    event_id, status = expected_id_and_status(text)
    members = parse_canonical_members(text)
    assert (members is None) == (status == "malformed")
    assert status != "ok" or members["event_id"] == f'"{event_id}'


def test_payloads_compare_as_json_values(spark):
    equivalent_groups = [
        ["1e23", "1" + "0" * 23],
        ["1e-30", "0." + "0" * 29 + "1"],
        ["9007199254740993e0", "9007199254740993"],
        ["-12.50", "-125e-1", "-12.5" + "0" * 50],
        ["1e400", "0.1e401", "1" + "0" * 400],
        ["100", "100.00", "1e2", "1000E-1"],
        ["0", "-0", "-0.0", "-0e0"],
        ["12345678", "1.2345678e7"],
        ["0.00000001", "1e-8"],
        ['"\\u0041"', '"A"'],
        ['{"a":1,"b":[2.50]}', '{ "b":[25e-1], "a":1e0 }'],
    ]
    conflicting_groups = [
        ["1", '"1"'],
        ["null", '"null"'],
        ["9007199254740993", "9007199254740992"],
        ["[1,2]", "[2,1]"],
    ]
    conflicting_groups += [
        ["1" * 40, "1" * 39 + "2"],
        ["9007199254740993e0", "9007199254740992"],
        ["[1e400]", "[2e400]"],
    ]
    payloads = [
        f'{{"event_id":"{n}","amount":{amount}}}'
        for n, group in enumerate(conflicting_groups + equivalent_groups)
        for amount in group
    ]
    payloads += [
        '{"event_id":"absent"}',
        '{"event_id":"absent","amount":null,"other":1}',
    ]
    conflicts_df = find_conflicting_payloads(
        create_df(spark, make_records(*((text, 0) for text in payloads))), ["amount"]
    )
    assert sorted(row.event_id for row in collect_rows(conflicts_df)) == list("0123456")


@pytest.mark.parametrize("separator", [".", "|*", "\\E", "\t", " é"])
def test_separator_is_treated_as_literal(spark, separator):
    lines_df = create_df(
        spark,
        [(0, 1, separator.join("abc"), True, 0), (0, 2, "abc", True, 0)],
        SCHEMAS["console_lines"],
    )
    parsed_df = parse_lines(lines_df, separator).select(
        "rec_key", "rec_value", "rejected"
    )
    assert to_multiset(parsed_df) == Counter(
        [("a", f"b{separator}c", False), (None, None, True)]
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path, any_groups):
    files = {
        "long.txt": [f"key:{n}" if n % 7 else "" for n in range(1, 200)],
        "short.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 200):
        rows = sorted(collect_rows(read_text_lines(spark, tmp_path)))
    rows_by_file = itertools.groupby(rows, lambda row: row.file_id)
    actual = [
        [(row.line_no, row.line_text) for row in file_rows]
        for _, file_rows in rows_by_file
    ]
    assert sorted(actual) == sorted(
        list(enumerate(lines, 1)) for lines in files.values()
    )


def test_export_contains_all_lines(spark, awkward_folder, tmp_path):
    lines = [
        row.line
        for row in collect_rows(
            inspect_records(spark, awkward_folder, tmp_path / "export")
        )
    ]
    exported = "".join(
        file.read_text("utf-8") for file in Path(tmp_path, "export").glob("part-*")
    )
    assert sorted(exported.split("\n")[:-1]) == sorted(lines)
