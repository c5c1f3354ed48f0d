"""Hashed words of texts for any set of separators, and arrays packed for a shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedflow.llm.blocks import _BASE, _BASE_INVERSE, _BYTE_VALUES, TextBlock, mixed, powers

#: A text is worked on in slices of so many bytes, so memory per byte stays small however long it is.
SLICE_BYTES = 1 << 20

#: Each byte with A-Z put in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_zstd = pa.Codec("zstd", 1)


def byte_set(text: str) -> np.ndarray:
    """For each byte, whether it is one of the ASCII characters of ``text``."""
    found = np.zeros(256, bool)
    found[list(text.encode("ascii"))] = True
    return found


@dataclass
class HashedWords:
    """Words of a block in order: hashes, byte ranges, and where each row's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def hashed_words(block: TextBlock, gap: np.ndarray) -> HashedWords:
    """The words between bytes of ``gap``, A-Z as a-z; no word spans two rows.

    A hash depends on the word alone, not on where it stands or how the block was cut.
    """
    starts, ends, opened, scale, closed = ([np.zeros(0, kind)] for kind in (np.int64, np.int64, np.uint64, np.uint64, np.uint64))
    total, inside = np.zeros(1, np.uint64), False
    for first in range(0, len(block.data), SLICE_BYTES):
        part = LOWER[block.data[first : first + SLICE_BYTES]]
        word = ~gap[part]
        before = np.concatenate([[inside], word[:-1]])
        begin, stop = word & ~before, before & ~word
        cuts = block.offsets[np.searchsorted(block.offsets, first) : np.searchsorted(block.offsets, first + len(part))] - first
        begin[cuts], stop[cuts] = word[cuts], before[cuts]
        up = np.uint64(pow(_BASE, first, 2**64))
        down = np.uint64(pow(_BASE_INVERSE, first, 2**64))
        sums = np.concatenate([total, np.cumsum(_BYTE_VALUES[part] * powers(_BASE, len(part))) * up + total])
        at, to = np.flatnonzero(begin), np.flatnonzero(stop)
        starts.append(at + first)
        ends.append(to + first)
        opened.append(sums[at])
        scale.append(powers(_BASE_INVERSE, len(part))[at] * down)
        closed.append(sums[to])
        total, inside = sums[-1:], bool(word[-1])
    if inside:
        ends.append(np.array([len(block.data)]))
        closed.append(total)
    starts, ends, opened, scale, closed = map(np.concatenate, (starts, ends, opened, scale, closed))
    return HashedWords(mixed((closed - opened) * scale), starts, ends, np.searchsorted(starts, block.offsets))


def packed(values: np.ndarray) -> bytes:
    """The array's bytes, compressed, behind their number."""
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + (_zstd.compress(data, asbytes=True) if data else b"")


def unpacked(blob: bytes, kind: type) -> np.ndarray:
    """The array that ``packed`` was given, with elements of type ``kind``."""
    size = int.from_bytes(blob[:8], "little")
    return np.frombuffer(_zstd.decompress(blob[8:], size) if size else b"", kind)


def joined(blobs: Iterable[bytes], kind: type) -> np.ndarray:
    """The arrays of several packed ones, one after the other."""
    return np.concatenate([np.zeros(0, kind), *[unpacked(blob, kind) for blob in blobs]])
