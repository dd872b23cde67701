"""Collocations: phrases whose words meet more often than their parts suggest.

Every phrase is the start of the longest window at its first word.  So only
the longest windows are counted: each word with the words that follow it as
further columns, padded with null where the piece of text ends.  ROLLUP then
sums these counts over ever shorter starts.  This gives the frequency of every
phrase, every word and every language, without a pass over the text per length.

Most windows of real text occur once, so they travel as text behind their
first word, not as rows of their own.  Where the windows of a start meet, an
end that makes the window rarer than asked is cut off.  The counts of all
phrases that matter stay exact, and few rows are left for ROLLUP.
"""

from __future__ import annotations

import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_demand.llm.arrow_rows import by_bytes, in_lines, texts_of, whole_groups
from spark_demand.workspace import run_folder, written_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Score of a phrase whose parts never stand apart.
FULL_SCORE = 1_000_000
#: Groups that a language's phrases are ranked in before the best of each meet.
RANK_GROUPS = 128
#: Text bytes whose windows are counted together before they travel.
CHUNK_BYTES = 16 << 20

#: A-Z in lower case, a line end for each sign that ends a piece, a space for a tab.
_LETTERS = bytes(range(65, 91))
_READ = bytes.maketrans(_LETTERS + b".,;:!?\v\f\r\t", _LETTERS.lower() + b"\n" * 9 + b" ")


def text_windows(texts: list[bytes | None], longest: int) -> tuple[np.ndarray, pa.Array]:
    """A row of word numbers per word of the texts, and the words.  Beyond the piece it is -1.

    The mark of a piece's end is an empty word among them, which no row names.
    """
    joined = b"\n".join(t or b"" for t in texts).translate(_READ).replace(b"\n", b" \n ")
    whole = pa.array([joined], pa.large_binary()).cast(pa.large_string())
    words = pc.split_pattern(whole, " ").flatten()
    numbered = words.filter(pc.not_equal(words, "")).dictionary_encode()
    codes = numbered.indices.to_numpy().astype(np.int64)
    end = pc.index(numbered.dictionary, pa.scalar("\n", pa.large_string())).as_py()
    codes = np.concatenate([np.where(codes == end, -1, codes), np.full(longest, -1)])
    size = len(codes) - longest
    columns = [codes[:size]]
    for k in range(1, longest):
        columns.append(np.where(columns[-1] < 0, -1, codes[k : k + size]))
    return np.stack(columns)[:, columns[0] >= 0], pc.replace_substring(numbered.dictionary, "\n", "")


def group_starts(columns: np.ndarray) -> np.ndarray:
    """Whether each of the sorted rows differs from the one before."""
    return np.concatenate([np.ones(min(1, columns.shape[1]), bool), (columns[:, 1:] != columns[:, :-1]).any(0)])


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.flatnonzero(starts)) if len(values) else values


def local_windows(batches: Iterator[pa.RecordBatch], longest: int, groups: int) -> Iterator[pa.RecordBatch]:
    """``lang, w0, part, n, ends``: windows that occur ``n`` times here, the words after ``w0`` one window per line.

    ``part`` follows from the second word and splits the windows of a common first word.
    """
    for batch in by_bytes(batches, "text", CHUNK_BYTES):
        by_lang = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch.column("text")), strict=True):
            by_lang[lang].append(text)
        for lang, texts in by_lang.items():
            windows, words = text_windows(texts, longest)
            windows = windows[:, np.lexsort(windows[::-1])]
            first = group_starts(windows)
            times = sums(np.ones(len(first), np.int64), first)
            windows = windows[:, first]
            # The last entry is for windows that end after their first word.
            parts = np.array([zlib.crc32(w) % groups for w in in_lines(words).split(b"\n")[: len(words)]] + [0])
            part = parts[windows[1]]
            order = np.lexsort([times, part, windows[0]])
            windows, heads = windows[:, order], np.stack([windows[0], part, times])[:, order]
            after = [pc.fill_null(words.take(pa.array(c, mask=c < 0)), "") for c in windows[1:]]
            ends = pc.binary_join_element_wise(*after, pa.scalar(" ", pa.large_string()))
            first = np.flatnonzero(group_starts(heads))
            lines = pa.LargeListArray.from_arrays(pa.array([*first, len(order)], pa.int64()), ends)
            columns = {
                "lang": pa.array([lang] * len(first), pa.string()),
                "w0": words.take(pa.array(heads[0, first])).cast(pa.string()),
                "part": pa.array(heads[1, first], pa.int32()),
                "n": pa.array(heads[2, first]),
                "ends": pc.binary_join(lines, pa.scalar("\n", pa.large_string())).cast(pa.string()),
            }
            yield from pa.table(columns).to_batches(max_chunksize=20_000)


def met_windows(batches: Iterator[pa.RecordBatch], longest: int, least: int) -> Iterator[pa.RecordBatch]:
    """Sum the windows of all texts, and cut off the ends that occur fewer than ``least`` times after their start.

    Rows come sorted, those of a first word and part together.
    """
    for rows in whole_groups(batches, ["lang", "w0", "part"], CHUNK_BYTES):
        column = lambda name: rows[name].combine_chunks()
        lines = pc.split_pattern(column("ends").cast(pa.large_string()), "\n")
        owner = np.repeat(np.arange(len(lines)), np.diff(lines.offsets.to_numpy()))
        after = pc.split_pattern(lines.flatten(), " ")
        numbered = after.flatten().dictionary_encode()
        codes, offsets = numbered.indices.to_numpy(), after.offsets.to_numpy()
        none = pc.index(numbered.dictionary, pa.scalar("", pa.large_string())).as_py()
        langs, firsts = column("lang").dictionary_encode(), column("w0").dictionary_encode()
        windows = np.full((longest + 1, len(owner)), -1, np.int64)
        windows[0], windows[1] = langs.indices.to_numpy()[owner], firsts.indices.to_numpy()[owner]
        for k in range(longest - 1):
            there = np.diff(offsets) > k
            found = codes[offsets[:-1][there] + k]
            windows[k + 2, there] = np.where(found == none, -1, found)
        times = column("n").to_numpy()[owner]
        order = np.lexsort(windows[::-1])
        windows, times = windows[:, order], times[order]
        kept = (windows[1:] >= 0).sum(0)
        starts = [group_starts(windows[: k + 1]) for k in range(longest + 1)]
        for k in range(2, longest + 1):
            total = sums(times, starts[k])[np.cumsum(starts[k]) - 1]
            kept = np.where(total < least, np.minimum(kept, k - 1), kept)
        for k in range(1, longest + 1):
            own = np.flatnonzero(kept == k)
            if len(own):
                first = group_starts((np.cumsum(starts[k]))[own][None])
                at = windows[:, own[first]]
                words = [langs.dictionary.take(pa.array(at[0])), firsts.dictionary.take(pa.array(at[1]))]
                words += [numbered.dictionary.take(pa.array(c, mask=np.full(len(c), j >= k))).cast(pa.string()) for j, c in enumerate(at[2:], 1)]
                names = ["lang", *(f"w{j}" for j in range(longest)), "n"]
                yield from pa.table([*words, pa.array(sums(times[own], first))], names).to_batches(max_chunksize=20_000)


def window_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, w0, w1, ..., n``: occurrences of the windows of ``longest`` words.

    A window that reaches the end of its piece of text has nulls there, and so
    has one from where on its start is found fewer than ``least`` times.
    """
    spark = docs.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    packed = texts.mapInArrow(
        lambda batches: local_windows(batches, longest, groups), "lang string, w0 string, part int, n bigint, ends string"
    )
    keys = ["lang", "w0", "part"]
    words = ", ".join(f"w{k} string" for k in range(longest))
    return packed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: met_windows(batches, longest, least), f"lang string, {words}, n bigint"
    )


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, words, n``: occurrences of every phrase found ``least`` times or more.

    The row of a language without ``words`` has its number of words.
    """
    windows = window_counts(docs, longest, least)
    *columns, _ = windows.columns
    sums = windows.rollup(*columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    # A start of k words leaves the columns after it summed over.
    size = F.lit(longest) - F.bit_count("summed")
    words = F.array_compact(F.array(*columns[1:]))
    found = sums.select("lang", words.alias("words"), "n", size.alias("size")).filter("size >= 0")
    return found.filter((F.size("words") == F.col("size")) & ((F.col("n") >= least) | (F.col("size") == 0))).drop("size")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang, text``), best first.

    Texts are cut at ``. , ; : ! ?`` and line ends, and the pieces into words at
    spaces and tabs, A-Z lower-cased.  A phrase has 2 to ``longest`` words and
    ``least`` occurrences.  Cut in two, it occurs ``a`` times and its parts
    ``l`` and ``r`` times; ``score`` is a million times a²/(l r), rounded
    down, for the cut where this is least.  Ties go to the earliest cut.  A
    phrase is left out if a longer one holds its words and has at least
    ``covered_percent`` per cent of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the
    number of words of the language.  Ties in score go to the more frequent
    phrase, then to the first by UTF-8 bytes.  A null language is ``und``; a
    null or empty text has no words.  Repeated rows count as often as they
    occur.  Other columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = written_once(phrase_counts(docs, longest, least), run_folder(spark, "phrase-counts"))
    join = lambda words: F.array_join(words, " ")
    parts = counts.select("lang", join("words").alias("part"), F.col("n").alias("found"))
    phrases = counts.filter(F.size("words") > 1).select("lang", join("words").alias("phrase"), "words", F.col("n").alias("a"))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = phrases.select("lang", "phrase", "words", "a", cut)
    rest = F.slice("words", F.col("cut") + 1, F.size("words"))
    cuts = cuts.select("lang", "phrase", "a", "cut", join(F.slice("words", F.lit(1), F.col("cut"))).alias("first"), join(rest).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "found": name}), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", F.lit(FULL_SCORE) * exact["a"] * exact["a"], exact["l"] * exact["r"])
    scored = cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    # All shorter phrases within a phrase, by length and place.
    lengths = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    inner = phrases.filter(F.size("words") > 2).select("lang", "words", "a", lengths)
    inner = inner.select("lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    covers = inner.groupBy("lang", join(F.slice("words", F.col("at"), F.col("length"))).alias("phrase")).agg(F.max("a").alias("cover"))
    kept = scored.join(covers, ["lang", "phrase"], "left").filter(
        F.col("cover").isNull() | (100 * F.col("cover") < covered_percent * F.col("a"))
    )

    # The best of each group first, so that no task ranks a whole language.
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)).alias("group")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", group)
    best = [F.desc("score"), F.desc("a"), "phrase"]
    for within in (["lang", "group"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*best))).filter(F.col("rank") <= top)
    sizes = counts.filter(F.size("words") == 0).select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
