"""Wavelet matrices against plain arrays, and shard files against the tokenizer."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from spark_demand.llm.wavelet_shards import (
    WaveletMatrix,
    document_checksums,
    find_token,
    map_shards,
    write_shards,
)

SCHEMA = "doc_id bigint, text string, start string"


@pytest.mark.parametrize("size", [0, 1, 7, 8, 511, 512, 513, 5000])
def test_matrix_answers_like_the_sequence(size):
    ids = np.random.default_rng(size).integers(0, 50, size).astype(np.uint32) ** 2
    matrix = WaveletMatrix.build(ids, 12)
    assert matrix.decode().tolist() == ids.tolist()
    for at in range(0, size, max(1, size // 40)):
        assert matrix.access(at) == ids[at]
    for token in {0, 1, 4, 2401, 3, 4095, 5000, *ids[:3].tolist()}:
        where = np.flatnonzero(ids == token).tolist()
        assert matrix.positions(token) == where
        assert matrix.select(token, len(where)) == -1
        for end in (0, size // 3, size):
            assert matrix.rank(token, end) == (ids[:end] == token).sum()


def test_round_trip_with_odd_rows(spark, scratch_dir):
    rows = [(5, "It's ten o'clock, don't SHOUT. é É", "x"), (None, "no id", None), (2, None, "x"), (3, "", ""),
            (3, "repeated id", ""), (9, "long " * 30000, "x"), (1, "日本語。 <|endoftext|> <|ENDOFTEXT|>\t²x", "x"),
            (10, "al-H\u0331asan T\u0308 W\u030a Y\u030a J\u030cX, I\u0331\u0307", "x")]
    shards = write_shards(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/a", shard_bytes=40_000)
    assert shards.count() > 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted((-1 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)

    def texts(row, matrix):
        ids, ends = matrix.decode(), np.cumsum(row["doc_tokens"])
        return {"doc_id": [-1 if d is None else d for d in row["doc_ids"]],
                "ids": [ids[e - n : e].tolist() for e, n in zip(ends, row["doc_tokens"])]}

    got = sorted((r.doc_id, r.ids) for r in map_shards(shards, texts, "doc_id bigint, ids array<bigint>").collect())
    assert got == want
    found = document_checksums(shards).orderBy("start").collect()
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)]).tolist()[:-1]
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 3, 5, 9, 10]
    token = tokenizer.encode("long", add_special_tokens=False).ids[0]
    at = find_token(shards, token).collect()
    assert {r.doc_id for r in at} == {9} and sorted(r.position for r in at) == list(range(30000))


def test_empty_table(spark, scratch_dir):
    shards = write_shards(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/b")
    assert document_checksums(shards).collect() == []
