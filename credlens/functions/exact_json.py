"""Strict fallback JSON parser for the few documents that exceed the limits of Spark's parser.

Spark's parser rejects very long keys and numbers as well as deep nesting, and converts fractions
to doubles. This parser has no such limits: it is iterative and keeps numbers as text.
"""

import json
import re
from collections.abc import Iterator

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        |(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        |(?P<sign>.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = frozenset(["string", "scalar", "{", "["])
_CLOSING_BRACKETS = {"{": "}", "[": "]"}

Tokens = list[str]


def parse_object_members(text: str) -> dict[str, Tokens] | None:
    """Map each key to its last value's tokens; None unless the text is one valid JSON object."""
    tokens = _tokenize_object(text)
    return tokens and {
        tokens_to_text(member[:1]): member[2:] for member in items(tokens)
    }


def items(container: Tokens) -> Iterator[Tokens]:
    """Yield the tokens of each array element or object member."""
    depth, start = 0, 1
    for index, token in enumerate(container):
        depth += (token in _CLOSING_BRACKETS) - (token in ("}", "]"))
        if (depth == 0 or (depth == 1 and token == ",")) and index > start:
            yield container[start:index]
            start = index + 1


def tokens_to_text(tokens: Tokens) -> str | None:
    """Return an unescaped string, None for null, or compact JSON with numbers kept verbatim."""
    if tokens[0].startswith('"'):
        # Unpaired surrogates cannot be encoded as UTF-8 and become "?", matching Spark.
        return json.loads(tokens[0]).encode(errors="replace").decode()
    if tokens == ["null"]:
        return None
    return "".join(
        (
            json.dumps(tokens_to_text([token]), ensure_ascii=False)
            if "\\" in token
            else token
        )
        for token in tokens
    )


def _tokenize_object(text: str) -> Tokens | None:
    tokens = []
    bracket_stack = []
    expected = {"{"}
    expects_key = False
    for match in _TOKEN.finditer(text.rstrip(" \t\n\r")):
        token = match[match.lastgroup]
        kind = token if match.lastgroup == "sign" else match.lastgroup
        if kind not in expected:
            return None
        tokens.append(token)
        if kind in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[kind])
        elif kind == bracket_stack[-1]:
            bracket_stack.pop()

        if kind in ("{", "[", ",", ":"):
            expects_key = bracket_stack[-1] == "}" and kind != ":"
            expected = ({"string"} if expects_key else _VALUE_START_TOKENS) | {
                _CLOSING_BRACKETS.get(kind)
            }
        elif expects_key and kind == "string":
            expected = {":"}
        else:
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    return tokens if tokens and not bracket_stack else None
