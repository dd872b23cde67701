"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from spark_demand.llm.arrow_rows import whole_groups
from spark_demand.llm.phrase_mining import collocations

SCHEMA = "text string, lang string, n bigint, phrase int"


def plain_collocations(docs, longest, least, covered, top):
    found = defaultdict(Counter)
    for text, lang, *_ in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    rows = []
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in phrases.items():
            inside = lambda q, p=p: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= covered * a for q, b in phrases.items() if inside(q)):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def made_up_texts(count):
    draw = random.Random(8)
    words = ["new", "York", "city", "of", "the", "é", "中", " ", "the", "of", "rain", "RAIN", "\x00", "z\U0001f600", "zﬁ"]
    for _ in range(count):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " \r\n"]) for _ in range(draw.randint(0, 60)))
        yield text, draw.choice(["en", "en", "de", None, "und"]), 1, 2


def test_phrases_with_odd_rows(spark):
    docs = [(None, "en", 1, 2), ("", "en", 1, 2), (" \t.", "fr", 1, 2), ("in in in in " * 40, "xx", 1, 2), *made_up_texts(300)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    for longest, least, covered, top in ((3, 10, 50, 2000), (3, 3, 90, 7), (4, 5, 50, 2000)):
        got = collocations(frame, longest, least, covered, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        want = plain_collocations(docs, longest, least, covered, top)
        assert len(want) > 20
        assert sorted(map(tuple, got.collect())) == want


def test_a_phrase_spread_over_many_tasks_is_counted_whole(spark):
    # Made up: in each text another word comes before the first "and".
    docs = [(f"w{i}\nv{i} and\nsalt and pepper", "en", 1, 2) for i in range(48)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(24)
    want = plain_collocations(docs, 3, 10, 50, 2000)
    assert any(row[2:4] == ("salt and pepper", 48) for row in want)
    # Small tasks stay apart, as those of large tables do.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(tuple, collocations(frame).collect())) == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table_and_frequent_words(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    # The products behind the score exceed 64 bits.
    often = spark.range(3_000_000).selectExpr("'a b' text", "'en' lang")
    assert [tuple(r) for r in collocations(often).collect()] == [("en", 1, "a b", 3_000_000, 3_000_000, 3_000_000, 6_000_000, 1_000_000)]


def test_rows_of_a_key_stay_together():
    draw = random.Random(2)
    keys = sorted(draw.choice("abcdefgh") * draw.choice([1, 2]) for _ in range(400))
    rows = pa.table({"key": keys, "row": range(400)})
    for size in (1, 7, 400):
        tables = list(whole_groups(iter(rows.to_batches(max_chunksize=size)), ["key"], 300))
        assert pa.concat_tables(tables) == rows
        held = [set(t["key"].to_pylist()) for t in tables]
        assert sum(map(len, held)) == len(set(keys))
    assert list(whole_groups(iter([]), ["key"])) == []
