"""Run array code over a text column in blocks of bounded size.

A block holds the UTF-8 bytes of some rows in one flat array, so that one
vectorised pass serves many short texts.  A text longer than a block forms a
block of its own: no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


@dataclass
class Block:
    """Rows ``first .. first + len(offsets) - 1`` of a column; row i holds
    ``data[offsets[i]:offsets[i + 1]]``.  A null text is an empty one."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string or binary column into blocks of about ``block_bytes``."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1)
        yield Block(row, every[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def with_text_results(
    df: DataFrame, text: str, results: T.StructType, compute: Callable[[Block], list]
) -> DataFrame:
    """Append the columns ``results`` that ``compute`` makes from each block.

    All columns of ``df`` pass through, except those whose name a result takes.
    """
    taken = {f.name.lower() for f in results}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]
    place = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(place)):
                columns = compute(block)
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)],
                    names=[*names, *results.names],
                )

    return df.select(*[df[f"`{n}`"] for n in names]).mapInArrow(run, T.StructType([*kept, *results.fields]))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    known = _powers.get(int(base))
    if known is None or len(known) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known


class RangeHashes:
    """64-bit polynomial hashes of any ranges of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values))[: len(values)], out=self.sums[1:])
        self.back = _power(_BASE_INVERSE, len(values))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def word_bounds(block: Block, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that ``is_word`` (a table of
    256 flags) marks, and the row of each; no run crosses two rows."""
    flags = np.zeros(len(block.data) + 1, bool)
    flags[:-1] = is_word[block.data]
    starts = flags.copy()
    starts[1:] &= ~flags[:-1]
    heads = block.offsets[:-1]
    starts[heads] = flags[heads]
    first = np.flatnonzero(starts)
    stops = np.zeros(len(block.data) + 1, bool)
    stops[1:] = flags[:-1] & ~flags[1:]
    tails = block.offsets[1:][block.offsets[1:] > block.offsets[:-1]]
    stops[tails] |= flags[tails - 1]
    last = np.flatnonzero(stops)
    return first, last, np.searchsorted(block.offsets, first, "right") - 1
