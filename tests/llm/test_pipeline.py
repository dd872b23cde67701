"""Each pipeline stage on small tables with odd rows, and the whole chain."""

import random

import pytest

import corpus_pipeline as pipeline

R = random.Random(11)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ["ta", "re", "mi", "con", "sel", "or", "an", "de", "lu", "vi", "ser", "po", "gra", "no", "el", "im"]
WORDS = ["".join(R.choice(SYLLABLES) for _ in range(R.randint(1, 4))) for _ in range(3000)]
say = lambda n: " ".join(R.choice(WORDS) for _ in range(n))

NOTICE = "Invented notice: all rights of this made-up site are kept."
ITEM, LONG = say(14), say(20_000)
COPIED = say(120)
TEXTS = {
    **{i: f"{say(80)}\n{NOTICE}" for i in range(1, 7)},
    10: COPIED, 11: COPIED, 12: f"{COPIED} more", 20: f"{say(60)} {ITEM} {say(60)}", 30: LONG,
    40: None, 41: "", 42: "few words", 43: "buy now " * 300,
}
BAD = {40, 41, 42, 43}


def documents(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in texts.items()], schema)


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    documents(spark, TEXTS).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def test_quality_rules_drop_poor_documents_only(spark):
    docs = documents(spark, TEXTS)
    kept = pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == TEXTS.keys() - BAD


def test_line_dedup_keeps_documents_and_the_last_copy(spark):
    docs = documents(spark, TEXTS)
    out = pipeline.line_dedup(spark, docs, "")
    assert out.schema == docs.schema
    rows = {r.doc_id: r for r in out.collect()}
    assert rows.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        wanted = (text or "").replace(f"\n{NOTICE}", "" if i < 6 else f"\n{NOTICE}")
        assert (rows[i].text, rows[i].n_chars) == (wanted, len(wanted))
    assert pipeline.line_dedup(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text", "lang", "source"]


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = documents(spark, TEXTS | {13: None})
    docs = docs.union(spark.createDataFrame([(None, COPIED, None, None, 1)], SCHEMA))
    kept = pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted([-1, 13, *TEXTS.keys() - {11, 12}])


def test_decontamination_drops_documents_with_test_items(spark, folder):
    docs = documents(spark, TEXTS)
    kept = pipeline.benchmark_decontamination(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == TEXTS.keys() - {20}


def test_stages_take_empty_tables(spark, folder):
    empty = documents(spark, TEXTS).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []


def test_whole_chain_packs_what_is_left(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == TEXTS.keys() - BAD - {11, 12, 20}
    for i in {p.doc_id for p in pieces}:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == i)
        assert sum(n for _, n, _ in own) == own[0][2]
