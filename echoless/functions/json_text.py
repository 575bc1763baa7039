"""Strict parser for a single JSON object, with no limit on nesting depth or the length of numbers and names."""

import json
import re
import sys
from decimal import Decimal
from hashlib import sha256

from pyspark import cloudpickle

# Numbers use plain notation up to this absolute exponent, which covers the full range of Spark's decimals.
MAX_PLAIN_EXPONENT = 40

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<number>(?P<sign>-?)(?P<whole>0|[1-9][0-9]*+)(?:\.(?P<fraction>[0-9]++))?(?:[eE](?P<power>[+-]?[0-9]++))?)"
    r"|(?P<word>true|false|null)|(?P<other>.))",
    re.DOTALL,
)
# Valid token sequences for arrays and objects, where s is a string and v is any other value.
_CONTAINER_PATTERNS = {
    "]": re.compile(r"\[(?:[sv](?:,[sv])*+)?"),
    "}": re.compile(r"\{(?:s:[sv](?:,s:[sv])*+)?"),
}

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_canonical_members(text: str) -> dict[str, str] | None:
    """Return the canonicalized members of a JSON object, or None if the text is not a single valid object.

    Strings are decoded and prefixed with a double quote, numbers are normalized, and arrays and objects are hashed.
    """
    stack, members = [([], [])], None
    for token in _TOKEN_PATTERN.finditer(text.rstrip(" \t\r\n")):
        lexeme = token[token.lastgroup]
        if token.lastgroup != "other":
            symbol, value = "s" if token["string"] else "v", _canonicalize_scalar(token)
        elif lexeme in "[{":
            stack.append(([lexeme], []))
            continue
        elif lexeme in ",:":
            stack[-1][0].append(lexeme)
            continue
        elif (
            len(stack) > 1
            and lexeme in _CONTAINER_PATTERNS
            and _CONTAINER_PATTERNS[lexeme].fullmatch("".join(stack[-1][0]))
        ):
            values = stack.pop()[1]
            members = (
                {name[1:]: value for name, value in zip(values[::2], values[1::2])}
                if lexeme == "}"
                else None
            )
            serialized = json.dumps(
                values if members is None else members, sort_keys=True
            )
            symbol, value = "v", lexeme + sha256(serialized.encode()).hexdigest()
        else:
            return None
        stack[-1][0].append(symbol)
        stack[-1][1].append(value)
    return members if len(stack) == 1 and stack[0][0] == ["v"] else None


def _canonicalize_scalar(token: re.Match) -> str:
    if token["string"]:
        return '"' + json.loads(token["string"]).encode(errors="replace").decode()
    if token["word"]:
        return token["word"]
    fraction = token["fraction"] or ""
    digits = (token["whole"] + fraction).lstrip("0")
    significant = digits.rstrip("0")
    if not significant:
        return "0"
    exponent = (
        int(Decimal(token["power"] or 0))
        - len(fraction)
        + len(digits)
        - len(significant)
    )
    scientific = f"{token['sign']}{significant}e{Decimal(exponent)}"
    return (
        format(Decimal(scientific), "f")
        if abs(exponent) <= MAX_PLAIN_EXPONENT
        else scientific
    )
