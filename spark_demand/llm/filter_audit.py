"""What each filter of a chain removes, in every order the chain could run in.

A filter that runs late looks useless when the ones before it remove the same
documents.  The audit tells what a filter removes at its place, what others
had removed already, what it alone would remove, and its fair share of all
removals over every order.

No filter is run again for that.  Documents get numbers in order of part and
id, range by range of ids.  Each filter keeps a sorted posting list of those it
fails.  For every set of filters, their lists are joined by a galloping merge
(a stable sort finds the sorted runs and skips through them), and only the size
of the union per part leaves the task.  Every figure of every order is a
difference of such sizes, as ranges and parts add up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import texts_of
from spark_demand.workspace import run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The filters: few words, few distinct words, many capitals, a sign of markup, a copy.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
_CAPITALS = bytes(range(65, 91))
_SIGNS = b"#$%&*|"
#: Rows of an id range, about; bounds the memory of a task.
RANGE_ROWS = 500_000

CHECK_SCHEMA = "struct<failed int, name_a bigint, name_b bigint>"
UNION_SCHEMA = "part string, filters int, failed bigint, good bigint, toxic bigint"


def text_failures(text: bytes, code_points: int) -> int:
    """Bits of the first four filters that the text fails, the first one lowest."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * code_points) << 2
        | (len(text.translate(None, _SIGNS)) < len(text)) << 3
    )


def check_texts(texts: pa.Array) -> pa.Array:
    """Failures of each text and a 128-bit name that equal texts share."""
    import xxhash

    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
    bodies = [t or b"" for t in texts_of(texts)]
    names = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, bodies)), "<i8").reshape(-1, 2)
    failed = [text_failures(t, n) for t, n in zip(bodies, lengths, strict=True)]
    columns = [pa.array(failed, pa.int32()), pa.array(names[:, 0]), pa.array(names[:, 1])]
    return pa.StructArray.from_arrays(columns, ["failed", "name_a", "name_b"])


def merged(lists: list[np.ndarray]) -> np.ndarray:
    """The numbers that are in any of the sorted lists, sorted, each once."""
    joined = np.sort(np.concatenate(lists), kind="stable")
    return joined[np.diff(joined, prepend=-1) > 0]


def union_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of an id range that fail any filter of a set, per part and set.

    Rows come in order of ``doc_id, name_a, name_b, kind``: the mark of a text's
    first document (kind 0), documents (1) and labels (2).
    """
    held = list(batches)
    rows = pa.Table.from_batches(held).combine_chunks() if held else None
    if not rows:
        return
    column = lambda name: pc.fill_null(rows[name], 0).to_numpy()
    kind, flags, ids = column("kind"), column("flags"), column("doc_id")
    no_id = pc.is_null(rows["doc_id"]).to_numpy()
    key = np.stack([ids, column("name_a"), column("name_b")])
    begins = np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(0)])
    first = (kind == 0)[np.flatnonzero(begins)[np.cumsum(begins) - 1]] | no_id

    is_doc = kind == 1
    parts = rows["part"].filter(pa.array(is_doc)).combine_chunks().dictionary_encode()
    part = parts.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(part, kind="stable")
    number = lambda which: np.flatnonzero(which[order])
    failed = flags[is_doc] | np.where(first[is_doc], 0, 1 << len(FILTERS) - 1)
    lists = [number(failed >> k & 1 > 0) for k in range(len(FILTERS))]
    # A label is a mark of all documents with its id.
    marked = lambda bit: np.isin(ids[is_doc], ids[(kind == 2) & (flags >> bit & 1 > 0)]) & ~no_id[is_doc]
    good, toxic = marked(0)[order], marked(1)[order]
    part, names = part[order], parts.dictionary
    for chosen in range(1 << len(FILTERS)):
        # The empty set stands for the number of documents.
        any_of = merged([lists[k] for k in range(len(lists)) if chosen >> k & 1]) if chosen else np.arange(len(part))
        sizes = [np.bincount(part[x], minlength=len(names)) for x in (any_of, any_of[good[any_of]], any_of[toxic[any_of]])]
        yield pa.RecordBatch.from_arrays(
            [names, pa.array(np.full(len(names), chosen, np.int32)), *map(pa.array, sizes)],
            ["part", "filters", "failed", "good", "toxic"],
        )


def failure_unions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, filters, failed, good, toxic``: documents that fail any filter of each set.

    ``filters`` has a bit for each filter of ``FILTERS``; 0 stands for all
    documents of the part.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "filter-audit")
    checked = F.arrow_udf(check_texts, CHECK_SCHEMA)
    docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        checked(F.col("text").cast("string")).alias("c"),
    ).select("doc_id", "part", "c.*").write.parquet(folder)
    found = spark.read.parquet(folder)
    names = ["name_a", "name_b"]
    # The first document of each text, not the copies, is what travels: a text
    # with any number of copies is one row here.
    firsts = found.groupBy(*names).agg(F.min("doc_id").alias("doc_id")).filter("doc_id is not null")
    bit = lambda name, k: F.when(F.col(name) == 1, 1 << k).otherwise(0)
    marks = labels.select(F.col("doc_id").cast("long"), (bit("quality", 0) + bit("toxic", 1)).alias("flags")).filter("flags > 0 and doc_id is not null")
    no_part, no_flags = F.lit(None).cast("string").alias("part"), F.lit(0).alias("flags")
    number = F.lit(0).cast("long")
    rows = (
        firsts.select("doc_id", *names, F.lit(0).alias("kind"), no_part, no_flags)
        .union(found.select("doc_id", *names, F.lit(1), "part", "failed"))
        .union(marks.select("doc_id", number, number, F.lit(2), no_part, "flags"))
    )
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), found.count() * 2 // RANGE_ROWS + 1)
    counted = (
        rows.repartitionByRange(ranges, "doc_id")
        .sortWithinPartitions("doc_id", *names, "kind")
        .mapInArrow(union_sizes, UNION_SCHEMA)
    )
    sums = [F.sum(c).alias(c) for c in ("failed", "good", "toxic")]
    return counted.groupBy("part", "filters").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part of the documents.

    ``docs`` has ``doc_id, text, source`` and ``labels`` has ``doc_id, quality,
    toxic``; other columns are ignored.  ``part`` is the source, an empty
    string for null.  A null text is empty.  Columns for the filter that
    ``filter_order`` has at ``step``:

    * ``kept`` after it, ``removed`` by it;
    * ``redundant``: fail it but were gone before, ``unique_fails``: fail only it;
    * ``good_lost``, ``toxic_lost``: removed ones labelled quality 1 and toxic 1;
    * ``shapley``: what it removes, summed over all orders.

    A document is a copy if a smaller ``doc_id`` has the same text.  Rows that
    share an id are documents of their own, all with the id's labels; rows
    without an id are never copies and have no label.  An empty table gives no rows.
    """
    size = F.struct("failed", "good", "toxic")
    sizes = failure_unions(docs, labels).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("filters", size))).alias("sizes")  # one entry per set of filters
    )
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = sizes.select("part", "sizes", F.explode(orders).alias("filter_order"))
    letters = F.split("filter_order", "")
    steps = steps.select("*", letters.alias("letters"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    bits = lambda chosen: F.aggregate(chosen, F.lit(0), lambda seen, x: seen + F.pow(F.lit(2), F.instr(F.lit(FILTERS), x) - 1).cast("int"))
    every = F.lit((1 << len(FILTERS)) - 1)
    steps = steps.withColumns(
        {"own": bits(F.slice("letters", F.col("step"), 1)), "before": bits(F.slice("letters", F.lit(1), F.col("step") - 1))}
    )
    of = lambda filters, what="failed": F.when(filters == 0, 0).otherwise(F.col("sizes")[filters][what])
    own, before = F.col("own"), F.col("before")
    lost = lambda what: of(before + own, what) - of(before, what)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("sizes")[F.lit(0)]["failed"] - of(before + own)).alias("kept"),
        lost("failed").alias("removed"),
        (of(own) - lost("failed")).alias("redundant"),
        (of(every) - of(every - own)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.sum(lost("failed")).over(Window.partitionBy("part", "own")).alias("shapley"),
    )
