"""Edits of JSON text that leave the rest of it as it was."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator

_SPACE = re.compile(r"[ \t\r\n]*")
_READER = json.JSONDecoder(strict=False, parse_int=str, parse_float=str)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _members(text: str, at: int) -> Iterator[tuple[str | None, int, int]]:
    """Key (null in a list), begin and end of each member of the object or list that begins at ``at``."""
    named, at = text[at] == "{", _skip(text, at + 1)
    while text[at] not in "]}":
        key = None
        if named:
            key, at = _READER.raw_decode(text, at)
            at = _skip(text, _skip(text, at) + 1)
        _, end = _READER.raw_decode(text, at)
        yield key, at, end
        at = _skip(text, end)
        if text[at] == ",":
            at = _skip(text, at + 1)


def without_items(text: str, path: list[str], places: Collection[int]) -> str:
    """Valid JSON ``text`` without the items at ``places`` (from 0) of the list under ``path``.

    What is left keeps its own text: numbers, escapes and the order of keys don't change.  Of a repeated key, the last one counts.
    """
    begin, end = _skip(text, 0), len(text)
    for name in path:
        begin, end = [(b, e) for key, b, e in _members(text, begin) if key == name][-1]
    kept = [text[b:e] for k, (_, b, e) in enumerate(_members(text, begin)) if k not in places]
    return f"{text[:begin]}[{', '.join(kept)}]{text[end:]}"
