"""The audit against running every order of the filters one after another."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from spark_demand.llm.filter_audit import audit_filters, merged

DOCS = "doc_id bigint, text string, source string, part string, failed int"
LABELS = "doc_id bigint, quality int, toxic int, source string"


def fails(doc_id, text, smallest):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and smallest.get(text, doc_id) < doc_id,
    }
    return {k for k, failed in checks.items() if failed}


def by_running_every_order(docs, labels):
    smallest = {}
    for i, text, *_ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    good = {i for i, quality, *_ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t, *_ in labels if t == 1 and i is not None}
    found = {}
    for part in {s or "" for _, _, s, *_ in docs}:
        own = [(i, fails(i, t or "", smallest)) for i, t, s, *_ in docs if (s or "") == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[letter] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum({letter} == f for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), letter,
                ]
        for key in found:
            if key[0] == part:
                found[key][-1] = shapley[found[key][-1]]
    return found


def test_every_order_with_odd_rows(spark):
    draw = random.Random(3)
    # Made-up words; few or many, repeated, shouted or with signs.
    texts = [None, "", "é" * 900, "Ab " * 300]
    for _ in range(25):
        words = [f"w{draw.randint(0, draw.choice([60, 900]))}" for _ in range(draw.choice([5, 199, 200, 400]))]
        texts.append(draw.choice([" ", "\n", "  "]).join(words) + draw.choice(["", "#", " ABCDEFG" * 9]))
    docs = [(draw.randint(0, 90), draw.choice(texts), draw.choice(["web", "web", "Web", "", None]), "x", 9) for _ in range(200)]
    docs += [(None, texts[4], "web", "x", 9), (None, texts[4], "web", "x", 9)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1]), "x") for i in [*range(0, 90, 2), 4, 4, None]]
    got = audit_filters(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == by_running_every_order(docs, labels)
    assert len(got) == 600 * 3


def test_empty_tables(spark):
    no_docs, no_labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert audit_filters(no_docs, no_labels).collect() == []
    one = audit_filters(spark.createDataFrame([(1, "a", "s", "", 0)], DOCS), no_labels).collect()
    assert len(one) == 600 and {r.kept for r in one if r.step == 5} == {0}


def test_merging_sorted_lists():
    lists = [np.array(x, np.int64) for x in ([0, 3, 9], [], [3, 4], [9])]
    assert merged(lists).tolist() == [0, 3, 4, 9]
    assert merged([lists[1]]).tolist() == []
