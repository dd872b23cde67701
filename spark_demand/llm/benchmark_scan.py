"""Benchmark decontamination by Wu-Manber search over words.

All windows of the test items are searched at once.  A shift table says, for
the two words at the end of the search frame, how far the frame can move
without missing a window; most pairs stand in no window, so most of a text is
never looked at.  Where the shift is zero, the pair picks a bucket of windows,
and comparing all words confirms an occurrence.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import texts_of
from spark_demand.llm.words import plain_words
from spark_demand.workspace import run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
#: Item text that one pass searches for; more items take more passes.
PASS_BYTES = 16 << 20

FOUND = "n_words bigint, hits array<bigint>, items array<bigint>"


class WindowSearch:
    """Finds all windows of one length.

    Windows are kept as places in the items' words, in flat arrays: about 40
    bytes a word.  Pairs of words are told apart by hash; where two share a
    slot, the smaller shift holds, so no window is missed.
    """

    def __init__(self, length: int, items: list[tuple[int, list[bytes]]]):
        self.length = length
        self.block = min(2, length)
        self.words = [w for _, words in items for w in words]
        sizes = np.array([len(words) for _, words in items])
        windows = sizes - length + 1
        first = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows)
        starts = first + np.arange(len(first))
        owners = np.repeat(np.array([item for item, _ in items]), windows)

        self.mask = (1 << len(self.words).bit_length()) - 1
        blocks = zip(*(self.words[k:] for k in range(self.block)), strict=False)
        slots = np.fromiter(map(hash, blocks), np.int64) & self.mask
        steps = length - self.block
        shifts = np.full(self.mask + 1, min(255, steps + 1), np.uint8)
        for k in range(steps + 1):
            # Later blocks have smaller shifts and overwrite larger ones.
            shifts[slots[starts + k]] = min(255, steps - k)
        self.shifts = shifts.tobytes()

        last = slots[starts + steps]
        keys = np.fromiter((hash(tuple(self.words[k : k + length])) for k in starts.tolist()), np.int64, len(starts))
        order = np.lexsort((keys, last))
        self.buckets = memoryview(np.searchsorted(last[order], np.arange(self.mask + 2)).astype(np.int32))
        self.keys = memoryview(keys[order])
        self.starts = memoryview(starts[order].astype(np.int32))
        self.owners = memoryview(owners[order].astype(np.int32))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start of every occurrence and the items that hold the window."""
        shifts, mask, length, block = self.shifts, self.mask, self.length, self.block
        at, n = length, len(words)
        while at <= n:
            slot = hash(tuple(words[at - block : at])) & mask
            step = shifts[slot]
            if not step:
                if items := self.holders(slot, words[at - length : at]):
                    yield at - length, items
                step = 1
            at += step

    def holders(self, slot: int, window: list[bytes]) -> set[int]:
        """Items of the slot's bucket that hold the window, word for word."""
        key, end = hash(tuple(window)), self.buckets[slot + 1]
        k = bisect_left(self.keys, key, self.buckets[slot], end)
        items = set()
        while k < end and self.keys[k] == key:
            start = self.starts[k]
            if self.words[start : start + self.length] == window:
                items.add(self.owners[k])
            k += 1
        return items


def searches(texts: Iterable[bytes | None], window: int = WINDOW) -> list[WindowSearch]:
    """One search per window length; an item shorter than ``window`` is one window."""
    by_length: dict[int, list[tuple[int, list[bytes]]]] = defaultdict(list)
    known: dict[bytes, bytes] = {}
    for item, text in enumerate(texts):
        words = [known.setdefault(w, w) for w in plain_words(text)]
        if words:
            by_length[min(window, len(words))].append((item, words))
    return [WindowSearch(size, items) for size, items in by_length.items()]


def find_items(text: Column, before: Column | None, part: Broadcast, window: int) -> Column:
    """Positions of hit words and ids of items found in a text, added to those of earlier passes.

    ``part`` holds the items' ``texts`` and ``ids``.  A Python worker keeps it
    from task to task, and with it the search tables that its first task makes.
    """
    kind = pa.struct({"n_words": pa.int64(), "hits": pa.list_(pa.int64()), "items": pa.list_(pa.int64())})

    @F.arrow_udf(FOUND)
    def find(values: pa.Array, *earlier: pa.Array) -> pa.Array:
        held = part.value
        if "searches" not in held:
            held["searches"] = searches(held.pop("texts"), window)
        ids = held["ids"]
        old = earlier[0].to_pylist() if earlier else [None] * len(values)
        rows = []
        for value, past in zip(texts_of(values), old, strict=True):
            words = plain_words(value)
            hits, items = (set(past["hits"]), set(past["items"])) if past else (set(), set())
            for search in held["searches"]:
                for start, found in search.occurrences(words):
                    hits.update(range(start, start + search.length))
                    items.update(ids[k] for k in found if ids[k] is not None)
            rows.append({"n_words": len(words), "hits": sorted(hits), "items": sorted(items)})
        return pa.array(rows, kind)

    return find(text) if before is None else find(text, before)


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a struct ``found``: ``n_words``, ``hits`` (positions of hit words) and ``items``.

    A word is hit if it lies in any occurrence of a window: ``window``
    consecutive words of an item of ``benchmark`` (``item_id, text``), or all
    words of a shorter item.  Items without words, or null, match nothing; an
    item without an id marks words but is not listed; rows that share an id
    are one item.  A null text has no words.  A column ``found`` is replaced.

    The items are the stated query set.  They are sent to the tasks in parts
    of about ``pass_bytes``; with several parts the findings are written
    between passes, so no task holds more than one part.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // pass_bytes))
    columns = [c for c in docs.columns if c.lower() != "found"]
    out, before = docs.select(*columns), None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        sent = {"texts": [r["text"].encode() for r in rows], "ids": [r["item_id"] for r in rows]}
        shared = docs.sparkSession.sparkContext.broadcast(sent)
        out = out.withColumn("found", find_items(F.col("text"), before, shared, window))
        if part < parts - 1:
            folder = run_folder(docs.sparkSession, "benchmark-scan")
            out.write.parquet(folder)
            out, before = docs.sparkSession.read.parquet(folder), F.col("found")
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window."""
    return scan(docs, benchmark, window).filter(F.size("found.hits") == 0).select(*docs.columns)


def item_list_sha256(items: Column) -> Column:
    """SHA-256 of the ids sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ","), 256)
