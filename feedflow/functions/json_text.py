"""Places of values in JSON text, so that some can change and the rest stays as it is.

Decoding an object and encoding it again loses what no schema names and what a
number can't hold. Here the text is cut where values stand that are to change;
everything between is passed on character by character.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring
from typing import NamedTuple

_SPACE = re.compile(r"[ \t\n\r]*")
# Numbers are only skipped, so they stay text: a very long one costs nothing.
_scan = json.JSONDecoder(parse_int=str, parse_float=str).scan_once


class Member(NamedTuple):
    """A value in JSON text: what it decodes to, and its first and last place."""

    value: object
    start: int
    end: int


def members(text: str, start: int = 0) -> dict[str, Member]:
    """The members of the JSON object at ``start``; of a repeated name the last one."""
    found = {}
    at = _SPACE.match(text, _SPACE.match(text, start).end() + 1).end()
    while text[at] == '"':
        name, at = scanstring(text, at + 1)
        first = _SPACE.match(text, _SPACE.match(text, at).end() + 1).end()
        value, at = _scan(text, first)
        found[name] = Member(value, first, at)
        at = _SPACE.match(text, at).end()
        if text[at] == ",":
            at = _SPACE.match(text, at + 1).end()
    return found


def cut(text: str, start: int, end: int, holes: list[Member]) -> tuple[list[str], list[str | None]]:
    """``text[start:end]`` without the ``holes``, in pieces, and the text each hole held.

    A hole that held anything but a string gives None.
    """
    holes = sorted(holes, key=lambda hole: hole.start)
    edges = [start, *[edge for hole in holes for edge in hole[1:]], end]
    pieces = [text[a:b] for a, b in zip(edges[::2], edges[1::2])]
    return pieces, [hole.value if text[hole.start] == '"' else None for hole in holes]
