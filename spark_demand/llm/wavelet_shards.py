"""Token-ID output as wavelet matrices: one compressed, searchable file per shard.

A wavelet matrix keeps a sequence of ids as one bit-plane per binary digit.
Each plane is ordered by the digits above it (zeros first, order kept), so a
count of ones up to a position leads from plane to plane.  That gives, from
the compressed file alone,

* ``access(i)``: the token at a position,
* ``rank(token, i)``: how often a token occurs before a position,
* ``select(token, k)``: where its k-th occurrence stands,

and ``decode`` for the whole sequence.  A shard is one Parquet file of one
row: planes, their rank directories, and the id and length of every document.
Spark's own writer commits the files, so a lost executor leaves no half shard.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import by_bytes, texts_of
from spark_demand.llm.word_ids import tokenizer_json, worker_encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Text bytes of a shard, on average; bounds the memory of a task.
SHARD_BYTES = 16 << 20
#: Bytes of a plane between two entries of its rank directory.
BLOCK = 64

SHARD_SCHEMA = (
    "shard int, n_tokens bigint, planes array<binary>, ranks array<binary>, "
    "doc_ids array<bigint>, doc_tokens array<bigint>"
)


@dataclass
class WaveletMatrix:
    """Bit-planes of a token sequence, most significant digit first."""

    size: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        planes, ranks = [], []
        for level in reversed(range(levels)):
            ones = (ids >> level & 1).astype(bool)
            planes.append(plane := np.packbits(ones, bitorder="little"))
            ranks.append(block_ranks(plane))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes, ranks)

    @cached_property
    def zeros(self) -> list[int]:
        return [self.size - self._ones(k, self.size) for k in range(len(self.planes))]

    def _ones(self, level: int, end: int) -> int:
        """Ones before position ``end`` of a plane."""
        plane, byte = self.planes[level], end >> 3
        block = byte // BLOCK
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * BLOCK : byte]).sum())
        return count + (int(plane[byte]) & (1 << (end & 7)) - 1).bit_count() if end & 7 else count

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (at & 7) & 1

    def access(self, at: int) -> int:
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = self._bit(level, at)
            ones = self._ones(level, at)
            at = zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand below the last plane."""
        start, levels = 0, len(self.planes)
        if token < 0 or token >> levels:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            first, last = self._ones(level, start), self._ones(level, end)
            if token >> (levels - 1 - level) & 1:
                start, end = zeros + first, zeros + last
            else:
                start, end = start - first, end - last
        return start, end

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` before position ``end``."""
        start, stop = self._range(token, min(max(end, 0), self.size))
        return stop - start

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``token``; -1 if there are fewer."""
        start, stop = self._range(token, self.size)
        at = start + k
        if k < 0 or at >= stop:
            return -1
        for level in reversed(range(len(self.planes))):
            zeros = self.zeros[level]
            at = self._find(level, at - zeros, True) if at >= zeros else self._find(level, at, False)
        return at

    def _find(self, level: int, k: int, ones: bool) -> int:
        """Position of bit ``k`` (from 0) among the ones, or the zeros, of a plane."""
        ranks, plane = self.ranks[level].astype(np.int64), self.planes[level]
        before = ranks if ones else np.arange(len(ranks)) * BLOCK * 8 - ranks
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(plane[block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        return block * BLOCK * 8 + int(np.flatnonzero(bits == ones)[k - before[block]])

    def positions(self, token: int) -> list[int]:
        """All positions of ``token``, in order."""
        return [self.select(token, k) for k in range(self.rank(token, self.size))]

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        levels = len(self.planes)
        ids = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            zeros, above = self.size - int(np.count_nonzero(ones)), np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << (levels - 1 - level))
            ids = above
        return ids.astype(np.uint32)


def block_ranks(plane: np.ndarray) -> np.ndarray:
    """Ones before each block of a plane, one entry more than there are full blocks."""
    full = len(plane) // BLOCK
    counts = np.bitwise_count(plane[: full * BLOCK]).reshape(full, BLOCK).sum(1, dtype=np.int64)
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32)


def matrix_of(row: dict) -> WaveletMatrix:
    """The matrix kept in one row of a shard file."""
    return WaveletMatrix(
        row["n_tokens"],
        [np.frombuffer(p, np.uint8) for p in row["planes"]],
        [np.frombuffer(p, np.uint32) for p in row["ranks"]],
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode ``doc_id, text`` and write one wavelet matrix file per shard, by ascending ``doc_id``.

    Every text is encoded whole and closed by ``end_id``; a null text is
    empty.  Shards are ranges of ``doc_id`` of about ``shard_bytes`` of text
    each.  Documents without an id come first; rows that share an id all stay,
    next to each other.  An empty table gives an empty table of shards.  Other
    columns are ignored.  ``folder`` must be new.  Returns the shards as read back.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tokenizer = tokenizer_json(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        levels = int(max(len(encoder.closes_word) - 1, end_id)).bit_length()
        ids, doc_ids, lengths = [], [], []
        for batch in by_bytes(batches, "text"):
            found, counts = encoder.encode(texts_of(batch.column("text")), end_id)
            ids.append(found.astype(np.uint16) if levels <= 16 else found)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths.append(counts)
        if not doc_ids:
            return
        matrix = WaveletMatrix.build(np.concatenate(ids), levels)
        row = {
            "shard": TaskContext.get().partitionId(),
            "n_tokens": matrix.size,
            "planes": [p.tobytes() for p in matrix.planes],
            "ranks": [r.tobytes() for r in matrix.ranks],
            "doc_ids": doc_ids,
            "doc_tokens": np.concatenate(lengths),
        }
        yield pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()}, schema=shard_arrow())

    (
        rows.repartitionByRange(max(1, -(-total // shard_bytes)), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, SHARD_SCHEMA)
        .write.parquet(folder)
    )
    return read_shards(spark, folder)


def shard_arrow() -> pa.Schema:
    return pa.schema(
        {
            "shard": pa.int32(),
            "n_tokens": pa.int64(),
            "planes": pa.list_(pa.binary()),
            "ranks": pa.list_(pa.binary()),
            "doc_ids": pa.list_(pa.int64()),
            "doc_tokens": pa.list_(pa.int64()),
        }
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder with ``start``, the number of ids in all shards before."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(
        "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )
    # One small row per shard, however many documents there are.
    return shards.join(F.broadcast(starts), "shard")


def map_shards(
    shards: DataFrame,
    work: Callable[[dict, WaveletMatrix], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Rows that ``work`` makes from each shard's row and matrix, as columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                yield pa.RecordBatch.from_pydict(work(row, matrix_of(row)))

    return shards.mapInArrow(run, schema)


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token as ``doc_id, position`` (ids of the document before it).

    Looked up in the planes; no sequence is decoded.
    """

    def work(row: dict, matrix: WaveletMatrix) -> dict[str, np.ndarray]:
        at = np.array(matrix.positions(token), np.int64)
        ends = np.cumsum(row["doc_tokens"])
        doc = np.searchsorted(ends, at, "right")
        return {
            "doc_id": pa.array([row["doc_ids"][k] for k in doc], pa.int64()),
            "position": at - (ends - row["doc_tokens"])[doc],
        }

    return map_shards(shards, work, "doc_id bigint, position bigint")


def document_checksums(shards: DataFrame) -> DataFrame:
    """Per document, its place in the corpus, its id count and the CRC-32 of its ids.

    ``doc_id, start, n_tokens, ids_crc32``, from the decoded shards; the
    checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def work(row: dict, matrix: WaveletMatrix) -> dict[str, np.ndarray]:
        ids = memoryview(matrix.decode().astype("<u4").tobytes())
        lengths = np.array(row["doc_tokens"], np.int64)
        ends = np.cumsum(lengths)
        return {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "start": row["start"] + ends - lengths,
            "n_tokens": lengths,
            "ids_crc32": np.array(
                [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)],
                np.int64,
            ),
        }

    return map_shards(shards, work, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
