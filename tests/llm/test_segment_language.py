"""The forward pass against listing every segmentation; held-out accuracy on the sample table."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from spark_demand.llm.segment_language import START, UNKNOWN, Lattice, fit, words_of

PIECES = [f"{START}a", f"{START}ab", "a", "ab", "b", "bab", START]
CHANCES = np.random.default_rng(2).dirichlet(np.ones(len(PIECES)), 2).T


def all_cuts(word):
    marked = START + word
    for cuts in itertools.product((0, 1), repeat=len(marked) - 1):
        ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(marked)]
        yield [marked[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def chance(parts, lang):
    known = lambda p: CHANCES[PIECES.index(p), lang] if p in PIECES else 0
    return np.prod([known(p) + UNKNOWN * (len(p) == 1) for p in parts])


def test_forward_sums_all_segmentations():
    lattice, words = Lattice(PIECES), ["a", "abab", "babcab", "x", "aaaa"]
    got = np.exp(lattice.log_chances(words, CHANCES))
    want = [[sum(chance(parts, lang) for parts in all_cuts(w)) for lang in (0, 1)] for w in words]
    assert np.allclose(got, want)
    counts = np.array([[1.0, 2], [0, 1], [3, 0], [0, 0], [1, 1]])
    used = np.zeros(CHANCES.shape)
    for w, n, total in zip(words, counts, want, strict=True):
        for parts, lang in itertools.product(all_cuts(w), (0, 1)):
            for p in parts:
                if p in PIECES:
                    known = chance(parts, lang) * CHANCES[PIECES.index(p), lang] / chance([p], lang)
                    used[PIECES.index(p), lang] += n[lang] * known / total[lang]
    assert np.allclose(lattice.expected(words, counts, CHANCES), used)


def test_words():
    assert words_of("The Été² x1y, 日本 " + "a" * 100) == ["the", "été", "x", "y", "日本", "a" * 40, "a" * 40, "a" * 20]
    assert words_of(None) == words_of("² 12 ?!") == []


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("score", F.lit("clash"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # Made-up text: letters that the vocabulary lacks, in a run as long as a word gets and longer.
    strange = "a" + "\u1200\u1280" * 60
    labelled = docs.select("doc_id", "text", "lang").filter(~held)
    model = fit(labelled.union(spark.createDataFrame([(-1, strange, "en")], labelled.schema)), fit_documents=60, rounds=2)
    assert np.isfinite(model.chances).all()
    right = docs.filter(held).select((model.predict(F.col("text"))["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 ²"), (4, "the of and " * 30_000), (5, strange)], "doc_id bigint, text string")
    rows = odd.select("doc_id", model.predict(F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang for r in rows][:4] == ["und", "und", "und", "en"]
    assert all(0 <= r.p.score <= 1 for r in rows)
    nothing = fit(docs.limit(0))
    assert odd.select(nothing.predict(F.col("text"))["lang"].alias("x")).distinct().collect()[0].x == "und"
