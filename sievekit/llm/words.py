"""Whole columns of text cut into words and hashed with array operations.

Tasks receive text as Arrow batches. The functions here work on the bytes of a whole
block of texts at once instead of looping over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = b"\t\n\x0b\x0c\r "
# Arrays of about 25 times this size are in memory at once.
BLOCK_BYTES = 512 << 10


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE_BREAKS = _byte_set(ASCII_SPACE)
# Every ASCII byte that is neither a letter nor a digit ends a word as well.
SYMBOL_BREAKS = _byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One random value for each byte at each of 64 places of a word.
_PLACES = _mixed(np.arange(1, 64 * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Words(NamedTuple):
    """Words of a block of texts; text ``i`` has the words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text; a longer text stands alone.

    Python workers serve many tasks, so memory that a finished task has freed is given back.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(batch):
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()


def cut_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE_BREAKS) -> Words:
    """Words of every text (a null text has none) and their 64-bit hashes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, at, raw = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    inside = ~breaks[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[at[:-1][at[:-1] < len(data)]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at), _hashed(data[inside], ends - starts))


def _hashed(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    if not len(sizes):
        return np.zeros(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    values = _PLACES[((place & 63) << 8) | letters]
    if sizes.max() > 64:
        values = values * ((place >> 6).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return _mixed(np.add.reduceat(values, first))


def grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one text, and the text each belongs to.

    Entry ``k`` of the result starts at the word that :func:`gram_starts` gives for it.
    """
    at = gram_starts(words, size)
    owner = np.searchsorted(words.first, at, "right") - 1
    return window_hashes(words.hashes, size)[at], owner


def gram_starts(words: Words, size: int) -> np.ndarray:
    """Indexes of the words at which a run of ``size`` words of one text starts."""
    counts = np.diff(words.first)
    runs = np.maximum(counts - size + 1, 0)
    skipped = np.repeat(words.first[:-1] - (np.cumsum(runs) - runs), runs)
    return np.arange(runs.sum()) + skipped


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring values."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return _mixed(out)


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return pa.array(values.view(np.int64))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``keys`` so that no group is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = np.ones(len(batch), bool)
        for key in keys:
            column = batch[key].to_numpy(zero_copy_only=False)
            last &= column == column[-1]
        at = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
        if at or (held and any(held[-1][k][-1].as_py() != batch[k][0].as_py() for k in keys)):
            yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held = []
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group starts, and the row count."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.append(np.flatnonzero(new), len(table))
