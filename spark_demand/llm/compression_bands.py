"""Text quality by compression bands.

Prose of a given length compresses to a limited range of sizes.  Text below
its band repeats itself (loops, filled-in templates); text above it looks random
(encoded data, noise).  The whole document is held against limits for its
length, and fixed chunks against limits of their own, which finds long
documents that are only partly bad.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import texts_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Band(NamedTuple):
    """Texts of under ``below`` bytes must compress to between ``least`` and ``most`` of their size.

    ``least`` holds for one byte per character.  Wider characters carry less
    per byte, so it is divided by the square root of the bytes per character.
    """

    below: float
    least: float
    most: float


#: Ratios of zstandard level 3.  Short texts hardly compress, long ones do.
#: ``least`` is about what one sentence frame, written again and again with
#: every sixth to eighth word changed, compresses to.  Ordinary manuals and
#: licences reuse their terms too, but stay well above it.
WHOLE_TEXT = (
    Band(128, 0.45, 1.15),
    Band(256, 0.40, 0.98),
    Band(512, 0.35, 0.90),
    Band(1024, 0.30, 0.85),
    Band(2048, 0.26, 0.80),
    Band(4096, 0.23, 0.75),
    Band(8192, 0.20, 0.75),
    Band(16384, 0.18, 0.75),
    Band(65536, 0.17, 0.75),
    Band(float("inf"), 0.15, 0.75),
)
CHUNK_BYTES = 2048
CHUNK = Band(float("inf"), 0.25, 0.80)
#: Share of a text's full chunks that may lie outside their band.
MOST_BAD_CHUNKS = 0.25
LEVEL = 3

#: Texts with fewer words, or a larger share of words in repeated windows, fail outright.
LEAST_WORDS = 20
MOST_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\f\r"
#: Bytes that go on with a UTF-8 character; all others start one.
INNER_BYTES = bytes(range(0x80, 0xC0))

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def repeated_words(words: Sequence[bytes], window: int = WINDOW) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    at = np.flatnonzero(counts[which] > 1)
    inside = np.zeros(len(words) + 1, np.int64)
    inside[at] += 1
    np.subtract.at(inside, at + window, 1)
    return int(np.count_nonzero(np.cumsum(inside)))


def fits(text: bytes, ratio: float, bands: Sequence[Band]) -> bool:
    band = next(b for b in bands if len(text) < b.below)
    width = len(text) / max(1, len(text.translate(None, INNER_BYTES)))
    return band.least <= ratio * max(1.0, width) ** 0.5 and ratio <= band.most


def measures(
    text: Column,
    whole: Sequence[Band] = WHOLE_TEXT,
    chunk: Band = CHUNK,
    chunk_bytes: int = CHUNK_BYTES,
    most_bad_chunks: float = MOST_BAD_CHUNKS,
) -> Column:
    """A struct of a text's measures and the verdict ``kept``; a null text has no words and fails."""

    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        import zstandard

        packed = lambda data: len(compressor.compress(data)) / len(data)
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        chars = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
        rows = []
        for text, n_chars in zip(texts_of(texts), chars, strict=True):
            text = text or b""
            words = text.split()
            lines = [x for x in text.split(b"\n") if x.strip()]
            repeats = repeated_words(words)
            failed = len(words) < LEAST_WORDS or 100 * repeats > MOST_REPEAT_PERCENT * len(words)
            ratio = packed(text) if text else 1.0
            full = [text[k : k + chunk_bytes] for k in range(0, len(text) - chunk_bytes + 1, chunk_bytes)]
            bad = sum(not fits(part, packed(part), [chunk]) for part in full)
            bad_chunks = bad / max(1, len(full))
            good = not failed and fits(text, ratio, whole) and bad_chunks <= most_bad_chunks
            rows.append(
                (
                    len(words),
                    n_chars - len(text) + len(text.translate(None, BLANKS)),
                    len(text) - len(text.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)),
                    repeats,
                    ratio,
                    bad_chunks,
                    failed,
                    good,
                )
            )
        names = [part.split()[0] for part in MEASURES.split(", ")]
        return pa.array([dict(zip(names, row, strict=True)) for row in rows], kind)

    long, real, flag = pa.int64(), pa.float64(), pa.bool_()
    kinds = {"bigint": long, "double": real, "boolean": flag}
    kind = pa.struct([(part.split()[0], kinds[part.split()[1]]) for part in MEASURES.split(", ")])
    return measure(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with all their columns as they were.

    A null, empty or very short text fails.  Every row is judged by itself, so
    repeated rows fare alike.
    """
    return docs.filter(measures(F.col("text"))["kept"])
