"""Packing by online best fit: short documents share sequences, whole.

Documents are placed one after another, each in the fullest open sequence that
still has room for it.  Open sequences are found through a bitset whose bit k
says that one with k free places is open, so the search is a shift and a
lowest-bit test.  Only so many stay open; one more closes the fullest, which
has the least room to lose.  A document longer than a sequence is cut, and
only its last piece shares.

Every task packs what it reads, so nothing is shuffled and a task keeps no
more than the free places of its open sequences.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import by_bytes, texts_of
from spark_demand.llm.word_ids import tokenizer_json, worker_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Sequences a task keeps open.  More save next to nothing: on invented prose,
#: 16 need 2.0 per cent more sequences than the tokens would fill, 64 and more 1.5.
OPEN_BINS = 64
#: Sequence numbers that a task can give.
TASK_IDS = 1 << 40

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


class OpenBins:
    """At most ``most`` part-filled bins of ``capacity`` places, by their free places."""

    def __init__(self, capacity: int, most: int, first: int = 0):
        self.capacity, self.most, self.next = capacity, most, first
        self.free = 0
        self.bins: defaultdict[int, list[int]] = defaultdict(list)
        self.open = 0

    def _take(self, free: int) -> int:
        number = self.bins[free].pop()
        self.open -= 1
        if not self.bins[free]:
            self.free ^= 1 << free
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin that ``length`` places go to, and how many were taken there before."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.next
            self.next += 1
        left = free - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - free


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    end_id: int = 0,
    open_bins: int = OPEN_BINS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Sequences of ``doc_id, text``: one row per piece with its place in its sequence.

    Columns: ``doc_id, piece`` (from 0), ``start`` (the document's ids before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers,
    ``end_id`` last), ``sequence_id`` and ``offset``.  The pieces of a sequence
    follow each other without a gap; what is left at its end is padding.  A
    null or empty text is one piece with the end id alone.  Rows that share an
    id, or have none, are packed apart.  Other columns are ignored.  An empty
    table gives no rows.
    """
    if sequence_length < 1 or open_bins < 1:
        raise ValueError("sequence_length and open_bins must be at least 1")
    tokenizer = tokenizer_json(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        bins = OpenBins(sequence_length, open_bins, TaskContext.get().partitionId() * TASK_IDS)
        for batch in by_bytes(batches, "text"):
            ids, totals = encoder.encode(texts_of(batch.column("text")), end_id)
            pieces = -(-totals // sequence_length)
            owner = np.repeat(np.arange(batch.num_rows), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * sequence_length
            length = np.minimum(sequence_length, totals[owner] - start)
            placed = np.array([bins.place(n) for n in length.tolist()], np.int64).reshape(-1, 2)
            ends = pa.py_buffer(np.concatenate([[0], 4 * np.cumsum(length)]))
            values = pa.Array.from_buffers(
                pa.large_binary(), len(length), [None, ends, pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(owner)),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids": values.cast(pa.binary()),
                    "sequence_id": placed[:, 0],
                    "offset": placed[:, 1],
                }
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECE_SCHEMA)
