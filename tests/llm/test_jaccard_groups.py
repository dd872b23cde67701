"""Groups against comparing all pairs of sets, on made-up copies and edits."""

import random
import tracemalloc

import numpy as np
import pytest

from spark_demand.llm.components import connected_components
from spark_demand.llm.jaccard_groups import how_common, how_common_packed, near_duplicate_groups, pack

R = random.Random(11)
VOCABULARY = [f"w{k}" for k in range(400)] + ["Éa", "éa", "X.", "x."]
say = lambda n: [R.choice(VOCABULARY) for _ in range(n)]


def edited(words, n):
    words = list(words)
    for k in R.sample(range(len(words)), n):
        words[k] = R.choice(VOCABULARY)
    return words


def corpus():
    base, passage = say(200), say(60)
    texts = [base, base, *(edited(base, R.randint(1, 8)) for _ in range(60))]
    for _ in range(25):
        own = say(R.choice([3, 5, 30, 120]))
        texts += [own, edited(own, min(len(own), R.randint(0, 4))), [w.upper() for w in own]]
    texts += [say(20) + passage for _ in range(20)] + [passage, passage[:55], ["one"], ["one"], ["a", "b"], ["b", "a"]]
    chain = say(100)
    for _ in range(12):
        chain = chain[2:] + say(2)
        texts.append(chain)
    rows = [(k * 7 % 1009, " ".join(t), "clash") for k, t in enumerate(texts)]
    return rows + [(2000, None, None), (2001, "", ""), (2002, " \n", ""), (2003, "long text " * 20_000, ""), (rows[5][0], rows[5][1], "twice")]


def expected(rows, words, percent):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, _ in rows:
        w = (text or "").translate(lower).split()
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    top = list(range(len(rows)))

    def find(k):
        while top[k] != k:
            k = top[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                top[find(i)] = find(j)
    least = {}
    for k, row in enumerate(rows):
        least[find(k)] = min(least.get(find(k), row[0]), row[0])
    return sorted((row[0], len(sets[k]), least[find(k)]) for k, row in enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (2, 100)])
def test_matches_all_pairs(spark, words, percent):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string").repartition(3)
    docs.write.parquet(folder := f"{spark.conf.get('spark.checkpoint.dir')}/groups-{words}-{R.random()}")
    got = near_duplicate_groups(spark.read.parquet(folder), words, percent).collect()
    assert sorted(map(tuple, got)) == expected(rows, words, percent)


def test_shared_and_missing_ids(spark):
    a, b, stream = say(100), say(100), say(110)
    rows = [
        (5, a, 2), (2, edited(a, 1), 2), (5, b, 5), (9, edited(b, 1), 5), (None, edited(b, 1), 5),
        # The text without an id links two that are too far apart.
        (20, stream[:100], 20), (None, stream[5:105], 20), (21, stream[10:], 20), (None, say(50), None),
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t, _ in rows], "doc_id bigint, text string")
    got = near_duplicate_groups(docs, 4, 85).collect()
    key = lambda pair: tuple(-1 if v is None else v for v in pair)
    assert sorted((key((r.doc_id, r.component_id)) for r in got)) == sorted(key((i, c)) for i, _, c in rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_components(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199), (199, 200), (300, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}, 199: 199, 200: 199}


def test_counting_shingles_takes_little_memory():
    draw = np.random.default_rng(3)
    keys = draw.integers(0, 300_000, 400_000).astype(np.uint64)
    keys[:1000] = 7
    tracemalloc.start()
    classes = how_common(keys)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    times = np.bincount(keys.astype(np.int64))[keys]
    assert (classes == np.where(times > 1, np.minimum(255, 8 * np.log2(times)), 0).astype(np.uint8)).all()
    assert peak < 5 * keys.nbytes
    assert len(how_common(keys[:0])) == 0


def test_packed_shingles_are_counted_in_parts():
    draw = np.random.default_rng(4)
    keys = draw.integers(0, 300_000, 400_000).astype(np.uint64) * np.uint64(3_000_017)
    keys[:1000] = 7
    blocks = [pack(part) for part in np.split(keys, 100)]
    tracemalloc.start()
    classes = how_common_packed(blocks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (classes == how_common(keys)).all()
    assert peak < 3 * sum(map(len, blocks))
    assert len(how_common_packed([])) == 0
