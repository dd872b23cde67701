"""Line removal against a plain-Python version, odd rows included."""

from collections import defaultdict

from spark_demand.llm import line_dedup
from spark_demand.llm.line_dedup import BLANKS, drop_common_lines

NOTICE = "Invented notice: all rights of this made-up site are kept."
ACCENTS = "ÉÈ accents stay as they are, only A to Z are LOWER-CASED"
ROWS = [
    *((i, f"  {NOTICE.upper() if i % 2 else NOTICE}\t\nown line {i}\n{NOTICE}", "s") for i in range(1, 7)),
    *((i, f"{ACCENTS if i % 2 else ACCENTS.replace('É', 'é')}\nx", "s") for i in range(20, 28)),
    (30, None, None), (31, "", "s"), (32, "\n\n", "s"), (33, "short\n" * 9, "s"),
    (None, NOTICE, "s"), (6, f"{NOTICE}\nsame id", "s"), (3, f"again\n{NOTICE}", None), (40, "long text " * 20000, "s"),
]


def expected(rows, min_chars, min_docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(BLANKS).translate(lower)
    held = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and i is not None:
                held[key(line)].add(i)
    out = []
    for i, text, source in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(held[key(x)]) < min_docs or i == max(held[key(x)])]
        out.append((i, source, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    docs = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id bigint, text string, lost string, n_lines string")
    for chars, n in ((40, 5), (40, 4), (5, 3)):
        got = drop_common_lines(docs, chars, n).select("doc_id", "lost", "text", "n_lines", "n_dropped").collect()
        assert sorted(map(tuple, got), key=str) == expected(ROWS, chars, n)


def test_lines_below_the_broadcast_share(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "VERY_COMMON", 8)
    docs = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id bigint, text string, lost string, n_lines string")
    got = drop_common_lines(docs).select("doc_id", "lost", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS, 40, 5)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
