"""Best-fit packing rebuilds every document, leaves no gap and follows the plain rule."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spark_demand.llm.best_fit_packing import OpenBins, pack_documents


def plain_best_fit(lengths, capacity, most):
    """Bin and offset of each length, by searching a list of the open bins."""
    free, out, used = {}, [], 0
    for n in lengths:
        fits = [b for b in free if free[b] >= n]
        if fits:
            least = min(free[b] for b in fits)
            chosen = [b for b in fits if free[b] == least][-1]
            room = free.pop(chosen)
        else:
            chosen, room, used = used, capacity, used + 1
        out.append((chosen, capacity - room))
        if room > n:
            free[chosen] = room - n
            if len(free) > most:
                least = min(free.values())
                del free[[b for b in free if free[b] == least][-1]]
    return out


@pytest.mark.parametrize("most", [1, 5, 1000])
def test_bins_follow_the_plain_rule(most):
    draw = random.Random(most)
    lengths = [draw.randint(1, draw.choice([5, 40, 100])) for _ in range(3000)]
    bins = OpenBins(100, most)
    assert [bins.place(n) for n in lengths] == plain_best_fit(lengths, 100, most)
    assert bins.open <= most


def test_round_trip_with_odd_rows(spark):
    rows = [(1, "One two, three.", 1), (2, None, 1), (3, "", 1), (4, "word " * 9000, 1), (5, "One two, three.", 2), (None, "a b", 3)]
    rows += [(k, "some words " * (k % 37), 1) for k in range(10, 300)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, length int"), 256, 7).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start == len(parts[p.doc_id]) == p.piece * 256
        parts[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert parts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for i, t, _ in rows}
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    needed = -(-sum(map(len, parts.values())) // 256)
    assert len(sequences) < 1.1 * needed + 8


def test_empty_table_and_bad_arguments(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(empty).collect() == []
    with pytest.raises(ValueError):
        pack_documents(empty, 0)
