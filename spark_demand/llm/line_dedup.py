"""Drop lines that many documents share, such as menus, notices and footers.

Lines are exploded and hashed in normal form, the documents holding each hash
are counted, and each document keeps what is left of its lines in their old
order.  The hashes are written once with their positions, and only they are
shuffled for the count; texts move once, to meet the positions they lose.  The
few lines that a great part of all documents hold are looked up by broadcast,
so none of them fills a task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_demand.workspace import run_folder, written_once

#: A line with more than one in so many of all line places counts as very common; so no more lines than this can.
VERY_COMMON = 10_000

#: ASCII white space.
BLANKS = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and every other character left alone."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_hash(line: Column, min_chars: int) -> Column:
    """96 hash bits of a line in normal form; null for lines too short to count."""
    key = ascii_lower(F.btrim(line, F.lit(BLANKS)))
    return F.when(F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    r"""``docs`` with ``text`` freed of lines that ``min_docs`` documents or more share.

    A line counts if it has ``min_chars`` characters without the white space
    around it; A-Z match a-z.  The document with the largest ``doc_id`` keeps
    its copies of the line, all others lose theirs.  Texts are split at ``\n``;
    a null or empty text is one empty line and comes back as an empty text.
    ``n_lines`` (before) and ``n_dropped`` are added, in place of any columns
    of those names.  Rows that share a ``doc_id`` count as one document; rows
    without one count as none and keep all their lines.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    # Rows that share an id may differ in text, and so in their positions.
    version = F.xxhash64("text").alias("version")
    hashes = F.transform(lines, lambda x: line_hash(x, min_chars))
    places = docs.filter("doc_id is not null").select("doc_id", version, F.posexplode(hashes).alias("at", "hash"))
    places = written_once(places.filter("hash is not null"), run_folder(spark, "line-places"))
    common = places.groupBy("hash").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
    common = written_once(common.filter(F.col("n") >= min_docs), run_folder(spark, "common-lines"))

    very_common = common.filter(F.col("n") > places.count() / VERY_COMMON).select("hash", F.col("keeper").alias("known"))
    looked_up = places.join(F.broadcast(very_common), "hash", "left")
    others = looked_up.filter("known is null").drop("known").join(common.drop("n"), "hash")
    shared = looked_up.filter("known is not null").withColumnRenamed("known", "keeper").unionByName(others)
    losses = (
        shared.filter("doc_id != keeper")
        .groupBy(F.col("doc_id").alias("loser"), F.col("version").alias("lost_version"))
        .agg(F.array_sort(F.collect_set("at")).alias("lost"))
    )
    rows = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").alias("own"), version, lines.alias("lines"))
    # What stays are the stretches between lost lines.
    before = F.concat(F.array(F.lit(-1)), "lost")
    after = F.concat("lost", F.array(F.size("lines")))
    stretches = F.zip_with(before, after, lambda a, b: F.slice("lines", a + 2, b - a - 1))
    kept = F.when(F.col("lost").isNull(), F.col("lines")).otherwise(F.flatten(stretches))
    mine = (F.col("own") == F.col("loser")) & (F.col("version") == F.col("lost_version"))
    out = rows.join(losses, mine, "left").select("row", "lines", kept.alias("kept"))
    return out.select(
        *(F.col("row").getField(c).alias(c) for c in columns),
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
