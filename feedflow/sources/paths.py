"""Paths that Spark's file sources can watch."""

from __future__ import annotations

import re

_GLOB_CHARS = re.compile(r"[*?\[\]{}]")


def stream_path(path: str) -> str:
    """A path a file stream source can watch.

    A streaming file source watches a folder or a glob. A path ending in a
    file extension is taken to name a single file and is turned into a glob
    that matches only that file, so a one-file table can be streamed too.
    """
    path = path.rstrip("/")
    last = path.rsplit("/", 1)[-1]
    if _GLOB_CHARS.search(path) or "." not in last:
        return path
    return f"{path[:-1]}[{path[-1]}]"

