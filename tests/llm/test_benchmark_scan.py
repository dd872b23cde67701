"""Hits against a plain search of every window, with odd items and several passes."""

import hashlib
import random
import re
import tracemalloc

from pyspark.sql import functions as F

from spark_demand.llm.benchmark_scan import drop_contaminated, item_list_sha256, scan, searches

R = random.Random(5)
VOCABULARY = ["Ab", "cd", "É", "é", "x1", "the", "of", "7"]
say = lambda n: " ".join(R.choice(VOCABULARY) for _ in range(n))
ITEMS = [(1, say(14)), (2, say(10)), (10, say(30)), (3, "ab CD, the of"), (4, None), (5, "?!"), (None, say(11)), (3, say(12)), (6, ITEM := say(13)), (7, "unheard")]
DOCS = [
    (1, say(4000)), (2, f"{say(50)}. {ITEMS[0][1]}! {say(5)}"), (3, None), (4, ""), (5, say(60)), (5, say(60)),
    (6, ITEMS[2][1].upper() * 2), (7, f"{ITEMS[6][1]} {ITEM.replace(' ', '--')}"), (8, "nothing unheard-of"), (9, "clean text"), (None, ITEM),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    own, hit, items = words(text), set(), set()
    for item, t in ITEMS:
        w = words(t)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at : at + n] == w[k : k + n]:
                    hit.update(range(at, at + n))
                    items.add(item)
    return len(own), len(hit), sorted(map(str, items - {None}))


def test_matches_plain_search(spark):
    docs = spark.createDataFrame([(*d, "clash") for d in DOCS], "doc_id bigint, text string, found string")
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    for size in (1 << 20, 100):
        found = scan(docs, benchmark, pass_bytes=size).select("text", "found", item_list_sha256(F.col("found.items")).alias("sha"))
        for r in found.collect():
            n, hit, items = plain(r.text)
            assert (r.found.n_words, len(r.found.hits), sorted(map(str, r.found["items"]))) == (n, hit, items)
            assert r.sha == hashlib.sha256(",".join(items).encode()).hexdigest()
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, t in DOCS if i and not plain(t)[1])


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert drop_contaminated(docs, none).count() == len(DOCS)
    assert scan(docs.limit(0), none).collect() == []


def test_search_tables_stay_small():
    texts = [" ".join(f"w{R.randrange(30_000)}" for _ in range(80)).encode() for _ in range(3000)]
    tracemalloc.start()
    made = searches(texts)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert made and size < 12 * sum(map(len, texts))
