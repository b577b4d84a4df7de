"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space and the control characters
tab to carriage return. Long texts are cut into overlapping sections, so
memory depends on the section length and never on the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SECTION_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# A window's hash is a sum of byte values times powers of an odd base, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(42).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class Words:
    """Words of consecutive sections: bytes with one space after each word, and where each word begins."""

    data: np.ndarray
    starts: np.ndarray  # one more entry than there are words
    section: np.ndarray  # of each word
    position: np.ndarray  # of each word in its own text


def utf8(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    return [data[a:b] if ok else data[:0] for a, b, ok in zip(offsets[:-1], offsets[1:], present)]


def word_bounds(data: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every word of ``data``; no word runs across a cut."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    if cuts is not None:
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts + 1]
        ends[cuts - 1] = inside[cuts]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _sections(text: np.ndarray, overlap: int, limit: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(number of the first word, bytes)`` of sections that share ``overlap`` words."""
    at, first = 0, 0
    while len(text) - at > limit:
        begins, ends = word_bounds(text[at : at + limit])
        whole = len(begins) - 1  # the last word may go on
        if whole <= overlap:
            limit *= 2
            continue
        yield first, text[at : at + ends[whole - 1]]
        first += whole - overlap
        at += begins[whole - overlap]
    yield first, text[at:]


def word_chunks(
    texts: list[np.ndarray], overlap: int = 0, limit: int = SECTION_BYTES
) -> Iterator[tuple[np.ndarray, Words]]:
    """Words of all texts in chunks of about ``limit`` bytes.

    Yields the index of the text behind each section of a chunk, and the
    chunk's words. Neighbouring sections of one text share ``overlap`` words.
    """
    rows, firsts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for first, part in _sections(text, overlap, limit):
            if size and size + len(part) > limit:
                yield np.array(rows), _joined(parts, firsts)
                rows, firsts, parts, size = [], [], [], 0
            rows.append(row)
            firsts.append(first)
            parts.append(part)
            size += len(part)
    if rows:
        yield np.array(rows), _joined(parts, firsts)


def _joined(parts: list[np.ndarray], firsts: list[int]) -> Words:
    data = np.concatenate(parts)
    cuts = np.cumsum([0, *map(len, parts)])
    begins, ends = word_bounds(data, cuts)
    section = np.searchsorted(cuts, begins, side="right") - 1
    counts = np.bincount(section, minlength=len(parts))
    before = np.cumsum(counts) - counts
    position = np.arange(len(begins)) - before[section] + np.array(firsts, dtype=np.int64)[section]
    packed, starts = gather(data, begins, ends - begins, gap=1)
    packed[starts[1:] - 1] = 32
    return Words(packed, starts, section, position)


def gather(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``data`` end to end, each with ``gap`` spare places after it, and where each begins."""
    starts = np.zeros(len(begins) + 1, dtype=np.int64)
    np.cumsum(sizes + gap, out=starts[1:])
    index = np.repeat(begins - starts[:-1], sizes + gap) + np.arange(starts[-1])
    if gap:
        np.minimum(index, max(len(data) - 1, 0), out=index)
    return data[index], starts


def same_slices(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, other_begins: np.ndarray, other_ends: np.ndarray
) -> np.ndarray:
    """Whether each slice, none of them empty, has the same bytes as its partner."""
    sizes = ends - begins
    same = sizes == other_ends - other_begins
    for at in np.array_split(np.flatnonzero(same), len(sizes) // 20_000 + 1):
        if len(at):
            own, places = gather(data, begins[at], sizes[at])
            other, _ = gather(data, other_begins[at], sizes[at])
            same[at] = np.logical_and.reduceat(own == other, places[:-1])
    return same


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, base, dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_slices(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of bytes or characters, equal for equal slices wherever they lie."""
    size = 1 << max(len(data), 1).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else scramble(data.astype(np.uint64) + np.uint64(1))
    np.cumsum(values * up[: len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[begins]) * down[begins])


def scramble(value: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))
