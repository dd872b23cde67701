"""Packing by powers of two: training sequences that never cross documents.

A document of n tokens is cut into pieces whose lengths are the binary digits
of n, longest first, none above the sequence length.  Every piece is a
sequence of its own, so it needs no padding, holds one document only, and
batches are formed from the bucket of one length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import by_bytes, texts_of
from spark_demand.llm.word_ids import tokenizer_json, worker_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_SCHEMA = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that sum to ``n``, falling, none above ``longest`` (itself one)."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 4096,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Sequences of ``doc_id, text``: one row per piece, each a whole sequence.

    Columns: ``doc_id, doc_tokens`` (with the end id), ``start`` (the
    document's ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``bucket`` (the power of
    two; write partitioned by it to read batches of one length).  A null or
    empty text gives one piece with the end id alone.  Rows that share an id,
    or have none, are packed apart.  Other columns are ignored.  The work is
    one pass without a shuffle.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    tokenizer = tokenizer_json(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in by_bytes(batches, "text"):
            ids, totals = encoder.encode(texts_of(batch.column("text")), end_id)
            cuts = [binary_lengths(n, sequence_length) for n in totals.tolist()]
            pieces = np.array([len(c) for c in cuts])
            lengths = np.array([n for c in cuts for n in c], np.int64)
            ends = np.cumsum(lengths)
            offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]))
            values = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(batch.num_rows), pieces))),
                    "doc_tokens": np.repeat(totals, pieces),
                    "start": ends - lengths - np.repeat(np.cumsum(totals) - totals, pieces),
                    "length": lengths,
                    "ids": values.cast(pa.binary()),
                }
            )

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(pack, PIECE_SCHEMA)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("bucket", F.log2("length").cast("int"))
    )
