"""Phrase places against a plain search; notices with and without changed words."""

import re

from pyspark.sql import functions as F

from spark_demand.llm.license_index import NOTICES, PHRASES, find_licenses

MIT, BSD = NOTICES[10].text, NOTICES[11].text
TEXTS = {
    1: "Released under the MIT License. MIT-license! mit licenses", 2: None, 3: "", 4: "license mit apache general license public",
    5: "GNU General Public License, Apache\nLicense 2.0", 6: "words " * 50_000 + "mit license", 7: "Licensed under CC BY-NC 4.0.",
    8: f"(c) 1999. {MIT.replace('person', 'PERSON').replace('copy', 'clone')}.", 9: MIT.replace("hereby", "never"),
    10: f"{BSD} {BSD}", 11: "mit éLicense mit license é",
}
LABELS = {1: ["mit"], 5: ["apache", "gpl"], 6: ["mit"], 7: ["cc-by", "cc-by-nc"], 8: ["mit"], 10: ["bsd"], 11: ["mit"]}


def test_places_and_labels(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*TEXTS.items(), (1, TEXTS[1])]], "doc_id bigint, text string, labels string")
    rows = docs.select("doc_id", find_licenses(docs).alias("f")).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = {p.label: [k for k in range(len(words)) if words[k : k + len(p.text.split())] == p.text.split()] for p in PHRASES}
        flat = sorted(k for at in places.values() for k in at)
        assert r.f.n_words == len(words) and r.f.n_base == len(flat)
        assert (r.f.first_word, r.f.last_word) == ((flat[0], flat[-1]) if flat else (None, None))
        assert r.f.base_labels == sorted(k for k, at in places.items() if at)
        assert r.f.labels == LABELS.get(r.doc_id, [])
        assert 0 <= r.f.score <= 1 and (r.f.score > 0) == bool(r.f.labels)


def test_notices_with_an_added_or_missing_word(spark):
    notices = [n for n in NOTICES if n.keys]
    rows = []
    for n in notices:
        words = n.text.split()
        inside = {k + j for key in n.keys for k in range(len(words)) if words[k : k + len(key.split())] == key.split() for j in range(1, len(key.split()))}
        for at in range(len(words)):
            if at not in inside:
                rows.append((n.label, " ".join(["Some code.", *words[:at], "really", *words[at:], "and more text"])))
            if at not in inside and at + 1 not in inside:
                rows.append((n.label, " ".join([*words[:at], *words[at + 1 :]])))
    docs = spark.createDataFrame(rows, "label string, text string")
    missed = docs.select("*", find_licenses(docs).alias("f")).filter("NOT array_contains(f.labels, label)").collect()
    assert missed == []


def test_each_notice_has_its_own_label(spark):
    docs = spark.createDataFrame([(n.label, n.text) for n in NOTICES if n.keys], "label string, text string")
    named = {r.text: r.f.labels for r in docs.select("*", find_licenses(docs).alias("f")).collect()}
    others = {"lgpl": ["gpl"], "agpl": ["gpl"]}  # their names hold the name of the general licence
    assert all(set(named[n.text]) <= {n.label, *others.get(n.label, [])} and n.label in named[n.text] for n in NOTICES if n.keys)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(find_licenses(docs)).collect() == []
