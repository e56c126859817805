"""Strict token-based JSON parser, a fallback for values Spark's parsers reject or would alter.

There is no length or depth limit, and numbers keep their original text. Duplicate keys resolve to
the last value. The module is pickled by value for executors, so it must not import from the package.
"""

from __future__ import annotations

import json
import re

_TOKEN = re.compile(
    r'[ \t\r\n]*+([\[\]{}:,]|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
)
_TYPES = {'"': "string", "t": "boolean", "f": "boolean", "n": "null"}
_CLOSERS = {dict: "}", list: "]"}

Tree = dict[str, "Tree"] | list["Tree"] | str


def object_fields(text: str) -> list[tuple[str, dict]] | None:
    """Return each field's name with its compact `json` and, for strings, its decoded `text`.

    Return None unless `text` is exactly one JSON object.
    """
    try:
        tokens = _tokenize(text)
        if not isinstance(_parse_tokens(tokens), dict):
            return None
    except ValueError:
        return None
    fields, depth, start = {}, 0, 1
    for index, token in enumerate(tokens):
        if depth == 1 and token in (",", "}") and index > start:
            value = "".join(map(_normalize_escapes, tokens[start + 2 : index]))
            content = _unquote(value) if value[0] == '"' else None
            fields[_unquote(tokens[start])], start = {
                "json": value,
                "text": content,
            }, index + 1
        depth += (token in ("{", "[")) - (token in ("}", "]"))
    return list(fields.items())


def leaves(text: str) -> list[tuple[str, str, str | None]]:
    """Return the JSON Pointer, type and text of each scalar and empty container."""
    results = []
    stack = [("", _parse_tokens(_tokenize(text)))]
    while stack:
        path, node = stack.pop()
        if isinstance(node, str):
            kind = _TYPES.get(node[0], "number")
            content = (
                _unquote(node) if kind == "string" else None if kind == "null" else node
            )
            results.append((path, kind, content))
        elif not node:
            results.append(
                (path, "object" if isinstance(node, dict) else "array", None)
            )
        else:
            for key, child in (
                node.items() if isinstance(node, dict) else enumerate(node)
            ):
                segment = str(key).replace("~", "~0").replace("/", "~1")
                stack.append((f"{path}/{segment}", child))
    return results


def _tokenize(text: str) -> list[str]:
    text = text.rstrip(" \t\r\n")
    tokens = []
    offset = 0
    while offset < len(text):
        match = _TOKEN.match(text, offset)
        _require_well_formed(match is not None)
        tokens.append(match[1])
        offset = match.end()
    return tokens


def _parse_tokens(tokens: list[str]) -> Tree:
    """Parse `tokens` as exactly one JSON value, leaving scalars as raw tokens."""
    # Parse the top-level value as an element of an implicit array, so it needs no special case.
    # The empty strings are end-of-input sentinels that never match a valid token.
    token_iter = iter([*tokens, "]", "", "", ""])
    root: list[Tree] = []
    stack, token = [root], next(token_iter)
    while stack:
        key = None
        if isinstance(stack[-1], dict):
            _require_well_formed(token.startswith('"') and next(token_iter) == ":")
            key, token = _unquote(token), next(token_iter)
        _require_well_formed(token not in ("", ",", ":", "}", "]"))
        value = {} if token == "{" else [] if token == "[" else token
        if key is None:
            stack[-1].append(value)
        else:
            stack[-1][key] = value
        token = next(token_iter)
        if not isinstance(value, str):
            stack.append(value)
            if token != _CLOSERS[type(value)]:
                continue
        while stack and token == _CLOSERS[type(stack[-1])]:
            stack.pop()
            token = next(token_iter)
        _require_well_formed(token == ("," if stack else ""))
        token = next(token_iter)
    _require_well_formed(len(root) == 1)
    return root[0]


def _require_well_formed(is_well_formed: bool) -> None:
    if not is_well_formed:
        raise ValueError("not strict JSON")


def _normalize_escapes(token: str) -> str:
    if "\\" not in token:
        return token
    normalized = json.dumps(json.loads(token), ensure_ascii=False)
    return normalized.encode(errors="backslashreplace").decode()


def _unquote(token: str) -> str:
    """Decode a JSON string token. An unpaired surrogate becomes `?`, as it does in Spark."""
    return json.loads(token).encode(errors="replace").decode()
