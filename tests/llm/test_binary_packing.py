"""Packed pieces rebuild every document exactly and need no padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spark_demand.llm.binary_packing import binary_lengths, pack_documents


def test_binary_lengths():
    assert binary_lengths(0, 8) == []
    assert binary_lengths(21, 8) == [8, 8, 4, 1]
    assert all(sum(binary_lengths(n, 16)) == n for n in range(100))


def test_round_trip_with_odd_rows(spark):
    rows = [(1, "One two, three.", 1), (2, None, 1), (3, "", 1), (4, "word " * 9000, 1), (5, "One two, three.", 2), (None, "a b", 3),
            (6, "al-H\u0331asan T\u0308 W\u030a Y\u030a J\u030cX, I\u0331\u0307", 1)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, length int"), 1024).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length == 2**p.bucket <= 1024
        assert p.start == len(parts[p.doc_id])
        parts[p.doc_id] += ids
    assert parts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    assert all(p.doc_tokens == len(parts[p.doc_id]) for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_empty_table_and_bad_length(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(empty).collect() == []
    with pytest.raises(ValueError):
        pack_documents(empty, 1000)
