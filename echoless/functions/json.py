"""Strict extraction of top-level members from JSON objects.

``get_json_object`` and ``from_json`` accept truncated input and coerce numbers to strings, which would assign IDs to
malformed records. These functions use Spark's variant type, which preserves each member's JSON type. They fall back
to a Python parser for values that a variant cannot represent exactly and for input over Spark's parser limits.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.json_text import parse_canonical_members

# Spark's parser limits nesting depth and the length of numbers and names. Input up to this size never hits a limit.
SAFE_BYTES = 1000


def with_json_members(
    df: DataFrame,
    json_col: str,
    string_members: Sequence[str],
    value_members: Sequence[str] = (),
) -> DataFrame:
    """Add ``members``: the named top-level members of ``json_col``, or null unless it is a single valid JSON object.

    Members are canonicalized to strings that match only for equal JSON values: whitespace, escapes and nested member
    order are normalized, a missing member is treated as null, and 100, 100.0 and 1e2 are equal. ``string_members``
    come first and can be decoded with ``decode_string_member``; they may be left null if they are not strings.
    """
    names = [*string_members, *value_members]
    json_text = F.col(json_col)

    def parse_in_python(texts: pa.Array) -> pa.Array:
        objects = (
            None if text is None else parse_canonical_members(text)
            for text in texts.to_pylist()
        )
        extracted = [
            None if members is None else [members.get(name, "null") for name in names]
            for members in objects
        ]
        return pa.array(extracted, pa.list_(pa.string()))

    def evaluate_once(input_df: DataFrame, expr: Column) -> DataFrame:
        # Spark does not inline a generator's output, so later filters and projections share one evaluation.
        return input_df.withColumn("members", F.explode(F.array(expr)))

    members = F.col("members")
    parsed_df = evaluate_once(df, _parse_wrapped_json(json_text)).withColumn(
        "members", _unwrap_json(members, json_text)
    )
    fast_path_df = evaluate_once(
        parsed_df,
        F.when(
            members.isNotNull(),
            F.array(*(_extract_scalar_member(members, name) for name in names)),
        ),
    )
    needs_fallback = (
        members.isNull()
        & (F.octet_length(json_text) > SAFE_BYTES)
        & _starts_like_object(json_text)
    )
    for index in range(len(string_members), len(names)):
        needs_fallback |= members.isNotNull() & members[index].isNull()
    fallback_members = F.arrow_udf(
        parse_in_python, "array<string>"
    ).asNondeterministic()(F.when(needs_fallback, F.make_valid_utf8(json_text)))
    return fast_path_df.withColumn("members", F.coalesce(fallback_members, members))


def decode_string_member(member: Column) -> Column:
    """Decode an element of ``members``, returning null if it is missing or not a string."""
    return F.when(member.startswith('"'), F.substr(member, F.lit(2)))


def _parse_wrapped_json(text: Column) -> Column:
    """Wrap and parse text that starts like a JSON object. Use ``_unwrap_json`` to extract the object.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an array with its hash
    as a sentinel. The sentinel is parsed as the second element only if the object has no trailing content.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    return F.try_parse_json(F.when(_starts_like_object(text), wrapped))


def _starts_like_object(text: Column) -> Column:
    return text.startswith("{") | text.rlike(r"^\s+\{")


def _unwrap_json(parsed: Column, text: Column) -> Column:
    """Return the object as a variant if ``text`` is exactly one valid JSON object, otherwise null."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(sentinel_matches, F.variant_get(parsed, "$[0]", "variant"))


def _extract_scalar_member(document: Column, name: str) -> Column:
    """Extract a member in ``parse_canonical_members`` format; null for arrays, objects and numbers parsed as doubles."""
    member = F.try_variant_get(document, f'$["{name}"]', "variant")
    member_type = F.coalesce(F.schema_of_variant(member), F.lit("VOID"))
    return (
        F.when(member_type == "STRING", F.concat(F.lit('"'), member.cast("string")))
        .when(member_type == "VOID", "null")
        .when(
            member_type.isin("BIGINT", "BOOLEAN") | member_type.startswith("DECIMAL"),
            F.to_json(member),
        )
    )
