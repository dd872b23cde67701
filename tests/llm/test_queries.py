"""Each query's columns and values, worked out by hand for a few odd documents."""

import hashlib
import zlib

import pytest

from spark_demand.llm import queries

LINE = "An invented footer that five made-up pages share."
TEXTS = {
    1: f"First.\n{LINE}", 2: f"Second.\n{LINE}", 3: f"  {LINE.upper()}", 4: f"{LINE}\n{LINE}", 5: f"{LINE}\nlast",
    6: None, 7: "", 8: "Under the MIT License, or the Apache license.", 9: "what is the capital of an invented land?",
    10: "one two three four five six", 11: "ONE two three four five six", 12: "?!",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{path}/documents.parquet")
    items = [(10, "What is the capital?"), (9, "is the capital of"), (1, "unheard")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df, columns):
    assert df.columns[: len(columns)] == columns
    rows = {r.doc_id: tuple(r)[1 : len(columns)] for r in df.collect()}
    assert rows.keys() == TEXTS.keys()
    return rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_shared_lines(spark, folder):
    rows = by_id(queries.drop_shared_lines(spark, folder), ["doc_id", "n_lines", "n_dropped", "kept_sha256"])
    assert rows[1] == (2, 1, sha("First.")) and rows[3] == (1, 1, sha("")) and rows[4] == (2, 2, sha(""))
    assert rows[5] == (2, 0, sha(TEXTS[5])) and rows[6] == rows[7] == (1, 0, sha(""))


def test_benchmark_text(spark, folder):
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    rows = by_id(queries.find_benchmark_text(spark, folder), columns)
    assert rows[9] == (8, 5, 2, sha("10,9"), True)
    assert rows[10] == (6, 0, 0, sha(""), False) and rows[6] == rows[12] == (0, 0, 0, sha(""), False)


def test_licenses(spark, folder):
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = by_id(queries.scan_licenses(spark, folder), columns)
    assert rows[8] == (8, 2, 2, 6, "apache,mit", "apache,mit", 1.0)
    assert rows[6] == (0, 0, None, None, "", "", 0.0)


def test_compression_verdicts(spark, folder):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = by_id(queries.judge_by_compression(spark, folder), columns)
    assert rows[4] == (16, 2 * len(LINE.replace(" ", "")), 0, 1, 16, True, False)
    assert rows[6] == (0, 0, 0, 0, 0, True, False)


def test_near_duplicate_groups(spark, folder):
    rows = by_id(queries.group_near_duplicates(spark, folder), ["doc_id", "n_shingles", "component_id"])
    assert rows[10] == rows[11] == (3, 10)
    assert rows[6] == (0, 6) and rows[7] == (0, 7) and rows[12] == (1, 12)


def test_packing_digests(spark, folder):
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = by_id(queries.pack_by_powers_of_two(spark, folder), columns)
    assert rows[6][:4] == (0, 1, zlib.crc32((2).to_bytes(4, "little")), 1) and rows[6][5] == 0
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = by_id(queries.pack_by_best_fit(spark, folder), columns)
    assert rows[6][:4] == (0, 0, 1, zlib.crc32(bytes(4)))


def test_token_shards(spark, folder):
    rows = by_id(queries.wavelet_token_shards(spark, folder), ["doc_id", "start", "n_tokens", "ids_crc32"])
    assert rows[6][1:] == rows[7][1:] == (1, zlib.crc32((1).to_bytes(4, "little")))
    starts = 0
    for i in sorted(rows):
        assert rows[i][0] == starts
        starts += rows[i][1]


def test_languages(spark, folder):
    rows = by_id(queries.identify_languages(spark, folder), ["doc_id", "held_out", "lang_pred", "score"])
    for i, (held_out, lang, score) in rows.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1
        assert lang == ("und" if i in (6, 7, 12) else "en")
