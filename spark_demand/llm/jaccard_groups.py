"""Groups of near-duplicate texts: an exact Jaccard join on word n-grams.

Two texts of similarity t must share a shingle among the first few of each,
in any order of all shingles that is the same for every text.  Candidates must
pass this test under several orders: rare shingles first (this one drives the
join, as rare shingles meet few texts), and two orders by hash.  What passes
all of them is compared in full.

1. Shingle hashes are dealt out by hash range as packed blocks, not as rows.
   Each range finds the shingles that more than one text holds and how common
   they are, and sends only these back.  Texts whose own shingles fill their
   prefix can have no partner and are done.
2. Texts with equal sets are one class; one of them stands for all.
3. Classes that share a prefix shingle are compared with a few pivots first.
   Groups of copies then hang together, and what is left to compare are the
   pairs that lie in different groups, so a group of n copies costs about n
   comparisons and no link between groups is missed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import by_bytes, in_lines, texts_of
from spark_demand.llm.components import connected_components, free_past_shuffles
from spark_demand.workspace import run_folder, shared_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shingles of a hash range, about; bounds the memory of a task.
RANGE_SHINGLES = 3_000_000
#: Parts in which a range's shingles are counted, one after the other.
COUNT_PARTS = 8
#: Text bytes whose shingles travel together.
BLOCK_BYTES = 4 << 20
#: Bytes of text, or of counted shingles, that a task unpacks at a time.
PIECE_BYTES = 1 << 20
#: Hash bits of a shingle within its range.
BITS = 40
#: Pivots of each shingle's classes in the rounds before the last.
PIVOTS = (2, 6)
#: Multipliers of the further global orders.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

BLOCK_SCHEMA = (
    "range int, block bigint, doc_ids array<bigint>, sizes array<int>, set_a array<bigint>, set_b array<bigint>, "
    "counts binary, shingles binary, classes binary"
)
SET_SCHEMA = "doc_id bigint, n int, set_a bigint, set_b bigint, prefix int, shared binary"


def mix(keys: np.ndarray) -> np.ndarray:
    """Scatter 64-bit keys so that all their bits count."""
    keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ keys >> np.uint64(29)


def shingle_sets_of(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """For each text, distinct hashes of all runs of ``n`` words, sorted; shorter texts are one run."""
    import xxhash

    plain = pa.array([(t or b"").lower().strip() for t in texts], pa.large_binary())
    words = pc.ascii_split_whitespace(plain.cast(pa.large_string()))
    numbered = words.flatten().dictionary_encode()
    # Each distinct word is hashed once per piece of text.
    distinct = in_lines(numbered.dictionary).split(b"\n")
    codes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct], np.uint64)[numbered.indices.to_numpy()]
    ends = words.offsets.to_numpy().tolist()
    out = []
    for text, start, end in zip(plain, ends, ends[1:], strict=False):
        size = min(n, end - start) if text.as_buffer().size else 0
        keys = np.full(end - start - size + 1 if size else 0, size, np.uint64)
        for k in range(size):
            keys = mix(keys * np.uint64(ORDERS[0]) + codes[start + k : start + k + len(keys)])
        out.append(np.unique(keys))
    return out


def prefix_size(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles of a set, first in any order, one of which every similar set shares."""
    return n - (percent * n + 99) // 100 + 1


def pack(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : BITS // 8].tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) * 8 // BITS, 8), np.uint8)
    wide[:, : BITS // 8] = np.frombuffer(data, np.uint8).reshape(-1, BITS // 8)
    return wide.view("<u8").ravel()


def pack_owners(owners: np.ndarray) -> bytes:
    """Sorted document numbers as pairs of a number and how often it comes; those without a shingle take no room."""
    counts = np.bincount(owners)
    there = np.flatnonzero(counts)
    return np.stack([there, counts[there]]).astype("<u4").tobytes()


def unpack_owners(data: bytes) -> np.ndarray:
    there, counts = np.frombuffer(data, "<u4").reshape(2, -1)
    return np.repeat(there, counts).astype(np.int64)


def how_common(keys: np.ndarray) -> np.ndarray:
    """For each key, a class of how often it comes, 0 for once.  Holds three arrays of the keys' size at most."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    times = np.diff(starts, append=len(keys))
    del keys, starts
    classes = np.empty(len(order), np.uint8)
    classes[order] = np.repeat(np.minimum(255, 8 * np.log2(times)).astype(np.uint8), times)
    return classes


def how_common_packed(shingles: Sequence[bytes | pa.Buffer]) -> np.ndarray:
    """``how_common`` of packed shingles, joined in order.  Equal ones fall into one part; parts are unpacked in turn."""
    packed = np.frombuffer(b"".join(shingles), np.uint8).reshape(-1, BITS // 8)
    classes = np.empty(len(packed), np.uint8)
    for part in range(COUNT_PARTS):
        own = np.flatnonzero(packed[:, 0] % COUNT_PARTS == part)
        classes[own] = how_common(unpack(packed[own].tobytes()))
    return classes


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document, its set's size and 128-bit name, and the shingles it shares with others.

    ``shared`` is null where the text cannot have a partner.  It starts with
    the rarest shingles, the first ``prefix`` of which are its prefix.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, text_bytes // 6 // RANGE_SHINGLES + 1)
    arrow = {
        "range": pa.int32(), "block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()),
        "set_a": pa.list_(pa.int64()), "set_b": pa.list_(pa.int64()), "counts": pa.binary(), "shingles": pa.binary(),
        "classes": pa.binary(),
    }
    as_block = lambda rows: pa.Table.from_pylist(rows, pa.schema(arrow))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block per range and piece of text: hashes, and how many each document has there."""
        number = TaskContext.get().partitionId() << 32
        for batch in by_bytes(batches, "text", BLOCK_BYTES):
            pieces = by_bytes(iter([batch]), "text", PIECE_BYTES)
            sets = [s for piece in pieces for s in shingle_sets_of(texts_of(piece.column("text")), words)]
            sizes = np.array([len(s) for s in sets])
            flat = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            starts = np.minimum(np.cumsum(sizes) - sizes, max(0, len(flat) - 1))
            name = lambda keys: np.where(sizes > 0, np.add.reduceat(keys, starts) if len(keys) else 0, 0).astype(np.uint64).view(np.int64)
            head = {
                "range": number % ranges, "block": number, "doc_ids": batch.column("doc_id").to_pylist(), "sizes": sizes,
                "set_a": name(mix(flat)), "set_b": name(mix(flat ^ np.uint64(ORDERS[1]))),
            }
            place = (flat % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(ranges + 1))
            rows = [head]
            for k in range(ranges):
                own = order[cuts[k] : cuts[k + 1]]
                if len(own):
                    rows.append({"range": k, "block": number, "counts": pack_owners(owner[own]), "shingles": pack(flat[own] // np.uint64(ranges))})
            yield from as_block(rows).to_batches()
            number += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the shingles of a range that several documents hold, with a class of how many."""
        group = list(batches)
        held = how_common_packed([s.as_buffer() for b in group for s in b.column("shingles") if s.is_valid])
        end = 0
        for piece in by_bytes(iter(group), "shingles", PIECE_BYTES):
            out = []
            for row in piece.to_pylist():
                if row["shingles"] is None:
                    out.append(row)
                    continue
                start, end = end, end + len(row["shingles"]) * 8 // BITS
                classes = held[start:end]
                several = classes > 0
                if several.any():
                    owner = unpack_owners(row["counts"])[several]
                    own = unpack(row["shingles"])[several]
                    out.append(row | {"counts": pack_owners(owner), "shingles": pack(own), "classes": classes[several].tobytes()})
            yield from as_block(out).to_batches()

    def gather(group: pa.Table) -> pa.Table:
        """Put a block's documents together again, with what is left of their sets."""
        rows = group.to_pylist()
        head = next(r for r in rows if r["sizes"] is not None)
        parts = [r for r in rows if r["sizes"] is None]
        sizes = np.array(head["sizes"], np.int64)
        owner = np.concatenate([np.empty(0, np.int64), *(unpack_owners(r["counts"]) for r in parts)])
        empty = np.empty(0, np.uint64)
        keys = np.concatenate([empty, *(unpack(r["shingles"]) * np.uint64(ranges) + np.uint64(r["range"]) for r in parts)])
        classes = np.concatenate([empty[:0].astype(np.uint8), *(np.frombuffer(r["classes"], np.uint8) for r in parts)])
        order = np.lexsort((mix(keys), classes, owner))
        keys, counts = keys[order], np.bincount(owner, minlength=len(sizes))
        ends = np.cumsum(counts)
        prefix = np.where(sizes > 0, prefix_size(sizes, percent) - (sizes - counts), 0)
        shared = [keys[e - c : e].astype("<u8").tobytes() if p > 0 else None for e, c, p in zip(ends, counts, prefix, strict=True)]
        return pa.table(
            {
                "doc_id": pa.array(head["doc_ids"], pa.int64()), "n": pa.array(sizes, pa.int32()),
                "set_a": pa.array(head["set_a"], pa.int64()), "set_b": pa.array(head["set_b"], pa.int64()),
                "prefix": pa.array(np.maximum(prefix, 0), pa.int32()), "shared": pa.array(shared, pa.binary()),
            }
        )

    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(deal, BLOCK_SCHEMA)
    counted = blocks.groupBy("range").applyInArrow(count, BLOCK_SCHEMA)
    return counted.groupBy("block").applyInArrow(gather, SET_SCHEMA)


def similar(percent: int):
    """A column function: whether two sets pass every prefix filter and then the comparison itself."""

    @F.arrow_udf("boolean")
    def compare(n_a: pa.Array, p_a: pa.Array, a: pa.Array, n_b: pa.Array, p_b: pa.Array, b: pa.Array) -> pa.Array:
        def first(keys: np.ndarray, size: int, order: int) -> np.ndarray:
            ranks = mix(keys * np.uint64(order))
            return ranks if size >= len(ranks) else np.partition(ranks, size - 1)[:size]

        out = []
        sizes = (v.to_pylist() for v in (n_a, p_a, n_b, p_b))
        for m, p, n, q, x, y in zip(*sizes, a, b, strict=True):
            # The sets are read where they lie; a list of them all would hold them twice.
            x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
            common = 0
            if all(len(np.intersect1d(first(x, p, o), first(y, q, o), True)) for o in ORDERS):
                common = len(np.intersect1d(x, y, True))
            out.append(100 * common >= percent * (m + n - common))
        return pa.array(out, pa.bool_())

    return compare


def prefix_rows(sets: DataFrame) -> DataFrame:
    """A row per class and prefix shingle that is in another class's prefix too.

    ``left`` counts the class's shared shingles from this one on.  If it is the
    first one that two classes have in common, they have no more than that.
    """

    @F.arrow_udf("array<bigint>")
    def prefix(shared: pa.Array, size: pa.Array) -> pa.Array:
        rows = zip(shared, size.to_pylist(), strict=True)
        return pa.array([np.frombuffer(data.as_buffer(), "<i8")[:k] for data, k in rows], pa.list_(pa.int64()))

    rows = sets.select("rep", "n", "shared", F.posexplode(prefix("shared", "prefix")).alias("at", "shingle"))
    rows = rows.select("shingle", "rep", "n", (F.octet_length("shared") / 8 - F.col("at")).cast("int").alias("left"))
    several = rows.groupBy("shingle").count().filter("count > 1").select("shingle")
    return rows.join(several, "shingle")


def class_links(sets: DataFrame, percent: int, pivots: Sequence[int] = PIVOTS) -> DataFrame:
    """``node, component`` over the classes ``rep, n, prefix, shared`` that have a similar one.

    The rounds before the last compare each shingle's classes with a few
    pivots: those that share most with others, as originals do with their
    copies.  The last round compares all pairs that are still apart; for each
    shingle these are the classes outside its largest group, with every class.
    """
    spark = sets.sparkSession
    compare = similar(percent)
    held = prefix_rows(sets).checkpoint()
    free_past_shuffles(spark)
    links = spark.createDataFrame([], "a bigint, b bigint")
    groups = spark.createDataFrame([], "node bigint, component bigint")

    def verified(pairs: DataFrame) -> DataFrame:
        side = lambda s: sets.select(*(F.col(c).alias(f"{c}_{s}") for c in ("rep", "n", "prefix", "shared")))
        both = pairs.join(side("a"), F.col("a") == F.col("rep_a")).join(side("b"), F.col("b") == F.col("rep_b"))
        return both.filter(compare("n_a", "prefix_a", "shared_a", "n_b", "prefix_b", "shared_b")).select("a", "b").checkpoint()

    for turn, picked in enumerate([*pivots, 0]):
        now = held.join(groups, F.col("rep") == F.col("node"), "left").select(
            "shingle", "rep", "n", "left", F.coalesce("component", "rep").alias("own")
        )
        others = lambda rows: rows.select("shingle", *(F.col(c).alias(f"{c}2") for c in ("rep", "n", "left", "own")))
        if picked:
            jitter = lambda k: F.pmod(F.xxhash64("rep", F.lit(turn), F.lit(k)), F.lit(1000)) / 5000
            pick = lambda k: F.struct((F.col("left") / F.col("n") + jitter(k)).alias("h"), "rep", "n", "left", "own")
            tops = now.groupBy("shingle").agg(F.array_distinct(F.array(*(F.max(pick(k)) for k in range(picked)))).alias("p"))
            chosen = tops.select("shingle", F.explode("p").alias("p")).select("shingle", "p.*")
        else:
            sizes = now.groupBy("shingle", "own").count()
            main = sizes.groupBy("shingle").agg(F.max_by("own", F.struct("count", "own")).alias("top"), F.count("*").alias("k"))
            chosen = now.join(main.filter("k > 1"), "shingle").filter("own != top")
        common = F.least("left", "left2")
        met = now.join(others(chosen), "shingle").filter("own != own2")
        met = met.filter(100 * common >= percent * (F.col("n") + F.col("n2") - common))
        found = verified(met.select(F.least("rep", "rep2").alias("a"), F.greatest("rep", "rep2").alias("b")).distinct())
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
        free_past_shuffles(spark)
    return groups


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``).

    Texts are cut into words at ASCII white space, A-Z lower-cased.  A set
    holds a text's distinct runs of ``words`` words; a shorter text is one run
    by itself; a null text or one without words has an empty set and no
    partner.  Texts link when the sets' intersection is at least ``percent``
    per cent of their union; ``component_id`` is the smallest ``doc_id``
    reachable over links.  Rows that share a ``doc_id`` each get a row; rows
    without one can join others but have no id to lend.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    folder = run_folder(spark, "shingle-sets")
    # Written with the rows, so every later read finds the same numbers.
    numbered = shingle_sets(docs, words, percent).withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    sets = spark.read.parquet(folder)
    name = ["set_a", "set_b", "n"]
    classes = sets.filter("n > 0").groupBy(*name).agg(F.min("row").alias("rep"), F.min("doc_id").alias("least"))
    kept = sets.filter("shared is not null").join(classes.select("rep"), F.col("row") == F.col("rep"))
    groups = class_links(kept.select("rep", "n", "prefix", "shared"), percent)
    linked = groups.join(classes.select("rep", "least"), F.col("node") == F.col("rep"))
    lowest = linked.groupBy("component").agg(F.min("least").alias("lowest"))
    named = groups.join(lowest, "component").select("node", "lowest")
    placed = classes.join(named, F.col("rep") == F.col("node"), "left").select(*name, F.coalesce("lowest", "least").alias("component_id"))
    return sets.join(placed, name, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
