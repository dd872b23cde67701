"""Counts against a plain version; verdicts on made-up good, looping and random text."""

import random
import re
from collections import Counter
from pydoc_data.topics import topics

from pyspark.sql import functions as F

from spark_demand.llm.compression_bands import keep_good, measures

R = random.Random(3)
SYLLABLES = ["ta", "re", "mi", "con", "sel", "or", "an", "de", "lu", "vi", "ser", "po", "gra", "no", "el", "im"]
WORDS = ["".join(R.choice(SYLLABLES) for _ in range(R.randint(1, 4))) for _ in range(3000)]

#: Long pages of Python's own manual.
MANUALS = ["compound", "execmodel", "naming", "try"]


def prose(n):
    return " ".join(R.choice(WORDS) for _ in range(n))


TEXTS = {
    1: prose(40), 2: prose(300), 3: prose(3000), 4: prose(30000),
    10: "buy now " * 300, 11: "".join(chr(R.randint(33, 126)) + " " * (R.random() < 0.2) for _ in range(9000)),
    12: prose(700) + "a b " * 3000, 13: "few words", 14: None, 15: "", 16: " \n\t",
    17: f"{prose(30)}\n{prose(9)} # $ é\n\n{prose(9)}\nsame\nsame\nsame \n" , 18: "x" * 300_000,
    19: (p := prose(15)) + " other words " + p + "\x0b" + prose(20),
}


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = len({k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(8)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)


def test_measures_and_verdicts(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*TEXTS.items(), (2, TEXTS[2])]], "doc_id bigint, text string, kept string")
    rows = docs.select("doc_id", measures(F.col("text")).alias("m")).collect()
    for r in rows:
        assert tuple(r.m)[:5] == plain(TEXTS[r.doc_id])
        assert r.m.base_failed == (r.m.n_words < 20 or 100 * r.m.n_repeat_words > 30 * r.m.n_words)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 2, 3, 4, 17]
    assert keep_good(docs.limit(0)).collect() == []


def test_manuals_pass_in_any_script_and_templates_fail(spark):
    latin = "abcdefghijklmnopqrstuvwxyz"
    cyrillic = str.maketrans(latin + latin.upper(), "абцдефгхийклмнопярстувшьызАБЦДЕФГХИЙКЛМНОПЯРСТУВШЬЫЗ")
    manuals = [topics[name] for name in MANUALS]
    # Made up for the test: one sentence frame, filled in anew each time.
    frame = "your order {} leaves our store today and van {} will bring it to your door {} at noon"
    filled = "\n".join(frame.format(*R.sample(range(10**5), 3)) for _ in range(200))
    rows = [(True, t) for t in manuals] + [(True, t.translate(cyrillic)) for t in manuals]
    rows += [(False, filled), (False, filled.translate(cyrillic))]
    docs = spark.createDataFrame(rows, "good boolean, text string")
    for r in docs.select("good", measures(F.col("text")).alias("m")).collect():
        assert not r.m.base_failed
        assert r.m.kept == r.good, r.m
