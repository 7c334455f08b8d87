"""Executor-side helpers for raw JSON that Spark's parser would alter or reject.

Spark round-trips numbers through doubles and limits nesting depth and the length of keys, strings and numbers.
These helpers therefore slice members from the original text and provide a fallback parser for input Spark rejects.
"""

import json
import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

WHITESPACE = re.compile(r"[ \t\r\n]*")
STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]', re.DOTALL)
# No schema nests deeper than this. The fallback decoder validates deeper values in chunks and reads them as null.
MAX_DEPTH_PER_PASS = 100
MAX_INTEGER_LENGTH = len(str(-(2**63)))
# CR and LF only occur between tokens. The other three can occur in strings, and some readers treat them as newlines.
LINE_BREAK_TRANSLATION = str.maketrans(
    {"\r": " ", "\n": " ", "\x85": r"\u0085", "\u2028": r"\u2028", "\u2029": r"\u2029"}
)


class Member(NamedTuple):
    """An object entry or an array element (``name`` is None). ``text`` is the raw JSON, including any key."""

    name: str | None
    value: str
    text: str


def parse(text: str) -> Any:
    """Parse exactly one strict JSON value. Raise ``ValueError`` for any other input."""
    value, end = _decode_value_at(_build_decoder(), text, _skip_whitespace(text, 0))
    _expect_end(text, end)
    return value


def members(text: str, brackets: str) -> list[Member]:
    """Split a JSON array (``[]``) or object (``{}``) into raw members. Raise ``ValueError`` for any other input."""
    decoder, entries = _build_decoder(), []
    pos = _consume_delimiter(text, 0, brackets[0])
    while not text.startswith(brackets[1], pos):
        start = pos = _consume_delimiter(text, pos, ",") if entries else pos
        name = None
        if brackets == "{}":
            _consume_delimiter(text, pos, '"')
            name, pos = decoder.raw_decode(text, pos)
            pos = _consume_delimiter(text, pos, ":")
        _, end = _decode_value_at(decoder, text, pos)
        entries.append(
            Member(
                name and _replace_lone_surrogates(name), text[pos:end], text[start:end]
            )
        )
        pos = _skip_whitespace(text, end)
    _expect_end(text, pos + 1)
    return entries


def names(text: str) -> list[str]:
    """Return the keys of a JSON object."""
    return [member.name for member in members(text, "{}")]


def documents(text: str) -> list[str] | None:
    """Split a JSON array into raw elements, or wrap any other value in a list. Return None for invalid JSON."""
    try:
        if text.startswith("[", _skip_whitespace(text, 0)):
            return [member.value for member in members(text, "[]")]
        parse(text)
        return [text]
    except ValueError:
        return None


def with_sentiments(movie: str, sentiments: Sequence[int]) -> str:
    """Set each review's sentiment in a valid movie and return single-line JSON, preserving all other fields."""

    def set_field(entries: list[Member], name: str, value: str) -> str:
        return (
            "{"
            + ",".join(
                [
                    *(entry.text for entry in entries if entry.name != name),
                    f'"{name}":{value}',
                ]
            )
            + "}"
        )

    fields = members(movie, "{}")
    reviews = members({field.name: field.value for field in fields}["reviews"], "[]")
    annotated = (
        set_field(members(review.value, "{}"), "sentiment", str(value))
        for review, value in zip(reviews, sentiments)
    )
    return set_field(fields, "reviews", f"[{','.join(annotated)}]").translate(
        LINE_BREAK_TRANSLATION
    )


def read_as(value: Any, data_type: DataType) -> Any:
    """Convert a parsed value to ``data_type``, dropping undeclared fields. Raise ``TypeError`` on a mismatch."""
    match data_type, value:
        case StructType(), dict():
            fields = (
                field
                for field in data_type
                if not field.nullable or value.get(field.name) is not None
            )
            return {
                field.name: read_as(value.get(field.name), field.dataType)
                for field in fields
            }
        case MapType(), dict():
            return {
                _replace_lone_surrogates(name): read_as(entry, data_type.valueType)
                for name, entry in value.items()
            }
        case ArrayType(), list():
            return [read_as(element, data_type.elementType) for element in value]
        case StringType(), str():
            return _replace_lone_surrogates(value)
        case DoubleType(), _ if type(value) in (int, float):
            return float(value)
        case IntegerType(), _ if type(value) is int and -(2**31) <= value < 2**31:
            return value
        case LongType(), _ if type(value) is int and -(2**63) <= value < 2**63:
            return value
    raise TypeError(f"Not {data_type.simpleString()}")


def has_missing_field(value: Any, data_type: DataType) -> bool:
    """Check whether a required field is missing or null, recursing into required structs and arrays."""
    match data_type, value:
        case StructType(), dict():
            required = [
                (value.get(field.name), field.dataType)
                for field in data_type
                if not field.nullable
            ]
            return any(
                child is None or has_missing_field(child, child_type)
                for child, child_type in required
            )
        case ArrayType(), list():
            return any(
                has_missing_field(element, data_type.elementType) for element in value
            )
    return False


def _build_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def parse_int(digits: str) -> int | float:
        return int(digits) if len(digits) <= MAX_INTEGER_LENGTH else float(digits)

    return json.JSONDecoder(parse_constant=reject_constant, parse_int=parse_int)


def _decode_value_at(
    decoder: json.JSONDecoder, text: str, start: int
) -> tuple[Any, int]:
    """Decode the JSON value at ``start`` and return it with its end offset."""
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        return _decode_deep_value_at(decoder, text, start)


def _decode_deep_value_at(
    decoder: json.JSONDecoder, text: str, start: int
) -> tuple[Any, int]:
    chunk_stack, depth, pos = [[]], 0, start
    for token in STRING_OR_BRACKET.finditer(text, start):
        if token[0] in "[{":
            if depth % MAX_DEPTH_PER_PASS == 0:
                chunk_stack[-1].append(text[pos : token.start()] + " null ")
                chunk_stack.append([])
                pos = token.start()
            depth += 1
        elif token[0] in "]}":
            depth -= 1
            if depth % MAX_DEPTH_PER_PASS == 0:
                value = decoder.decode(
                    "".join([*chunk_stack.pop(), text[pos : token.end()]])
                )
                pos = token.end()
                if depth == 0:
                    return value, pos
    raise ValueError("The text is cut off")


def _skip_whitespace(text: str, pos: int) -> int:
    return WHITESPACE.match(text, pos).end()


def _consume_delimiter(text: str, pos: int, delimiter: str) -> int:
    pos = _skip_whitespace(text, pos)
    if not text.startswith(delimiter, pos):
        raise ValueError(f"Expected {delimiter} at {pos}")
    return _skip_whitespace(text, pos + 1)


def _expect_end(text: str, pos: int) -> None:
    if _skip_whitespace(text, pos) != len(text):
        raise ValueError(f"More text follows at {pos}")


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can produce, with ``?`` to match Spark."""
    return text.encode(errors="replace").decode()
