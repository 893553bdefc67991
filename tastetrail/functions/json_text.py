"""Lossless slicing of strict JSON that Spark's parser would reject or alter.

Values are kept as raw substrings, which preserves arbitrarily long numbers and deep nesting.
"""

import json
import re

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_BRACKET = re.compile(rf"{_STRING}|[\[\]{{}}]", re.DOTALL)
_STRING_OR_WHITESPACE = re.compile(rf"({_STRING})|\s+", re.DOTALL)
_SEPARATOR = re.compile(r"[ \t\r\n,:]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def find_brackets(text: str, start: int = 0) -> list[re.Match]:
    """Find all brackets and braces outside string literals."""
    return [
        token
        for token in _STRING_OR_BRACKET.finditer(text, start)
        if token[0][0] != '"'
    ]


def find_value_end(text: str, start: int = 0) -> int | None:
    """Return the end offset of the JSON value at ``start``, or None if it is invalid."""
    decoder = json.JSONDecoder(parse_constant=_reject_constant, parse_int=float)
    try:
        try:
            return decoder.raw_decode(text, start)[1]
        except RecursionError:
            return _find_nested_value_end(text, start, decoder)
    except ValueError:
        return None


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _find_nested_value_end(
    text: str, start: int, decoder: json.JSONDecoder
) -> int | None:
    """Find the end offset iteratively, validating each container with nested ones set to null."""
    stack, position = [[]], start
    for bracket in find_brackets(text, start):
        if bracket[0] in "[{":
            stack[-1].append(text[position : bracket.start()] + " null ")
            stack.append([])
            position = bracket.start()
        else:
            decoder.decode("".join(stack.pop()) + text[position : bracket.end()])
            position = bracket.end()
            if len(stack) == 1:
                return position
    return None


def is_json_container(text: str, opener: str) -> bool:
    """Check whether ``text`` is exactly one array (``[``) or object (``{``), with no padding."""
    return text.startswith(opener) and find_value_end(text) == len(text)


def elements(array_text: str) -> list[str]:
    """Return the raw JSON of each element of the valid array at the start of ``array_text``."""
    raw_elements, end = [], 1
    while array_text[start := _SEPARATOR.match(array_text, end).end()] not in "]}":
        end = find_value_end(array_text, start)
        raw_elements.append(array_text[start:end])
    return raw_elements


def members(value: str) -> dict[str, str]:
    """Map each key of a valid JSON object to its raw value; other JSON types give an empty dict.

    For duplicate keys, the last value is kept.
    """
    parts = elements(value) if value.startswith("{") else []
    return dict(zip(map(json.loads, parts[::2]), parts[1::2], strict=True))


def string(value: str | None) -> str | None:
    """Decode a valid JSON value if it is a string, otherwise return None."""
    if value is None or not value.startswith('"'):
        return None
    return _LONE_SURROGATE.sub("\ufffd", json.loads(value))


def compact(value: str) -> str:
    """Remove the whitespace between the tokens of a valid JSON value."""
    return _STRING_OR_WHITESPACE.sub(r"\1", value)
