"""Small helpers for tasks that work on Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Text bytes that a task works on at a time.
CHUNK_BYTES = 4 << 20


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, re-cut so that each piece holds about ``most`` bytes of ``column``.

    A single longer value gets a piece of its own, whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        piece = np.cumsum(value_bytes(batch.column(column))) // most
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def value_bytes(values: pa.Array) -> np.ndarray:
    """UTF-8 length of each value, 0 for null."""
    return pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def texts_of(values: pa.Array) -> list[bytes | None]:
    """The column's values as UTF-8 bytes."""
    return values.cast(pa.large_binary()).to_pylist()


def in_lines(words: pa.Array) -> bytes:
    """The words, which hold no white space, one per line.  Much faster than a Python list of them."""
    whole = pa.LargeListArray.from_arrays([0, len(words)], words)
    return pc.binary_join(whole, pa.scalar("\n", pa.large_string()))[0].as_buffer().to_pybytes()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """The rows, sorted by ``keys``, in tables of about ``most`` bytes that never part rows of equal keys."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < most:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        last = [table[k][-1] for k in keys]
        whole = table.num_rows
        step = 1
        # Rows of the last key stand at the end; look back in growing steps.
        while whole and [table[k][whole - 1] for k in keys] == last:
            whole = max(0, whole - step)
            step *= 2
        while [table[k][whole] for k in keys] != last:
            whole += 1
        if whole:
            yield table.slice(0, whole)
        held = table.slice(whole).to_batches()
        size = 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
