"""The lookup table is even and stable, and every row gets the place its slot names."""

import hashlib
from collections import Counter

import pytest

from spark_demand.llm.queries import place_on_shards
from spark_demand.llm.shard_table import fill_slots, place

NAMES = [f"s{k}" for k in range(10)]


def test_table_is_even_and_moves_little():
    full = fill_slots(NAMES, 10_007)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    without = [NAMES[k] for k in full]
    less = [NAMES[:-1][k] for k in fill_slots(NAMES[:-1], 10_007)]
    moved = sum(a != b for a, b in zip(without, less, strict=True) if a != "s9")
    assert moved < 0.1 * len(full)


def test_filling_matches_written_out_preferences():
    for names, slots in ((NAMES, 101), (NAMES[:3], 7), (["only"], 5), ([f"é{k}" for k in range(31)], 31)):
        wishes = []
        for name in names:
            digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
            first, step = (int.from_bytes(part, "little") for part in (digest[:8], digest[8:]))
            wishes.append([(first + k * (step % (slots - 1) + 1)) % slots for k in range(slots)])
            assert sorted(wishes[-1]) == list(range(slots))
        claimed = {}
        while len(claimed) < slots:
            for shard, order in enumerate(wishes):
                free = [slot for slot in order if slot not in claimed]
                if free:
                    claimed[free[0]] = shard
        assert fill_slots(names, slots) == [claimed[k] for k in range(slots)]


def test_bad_tables():
    for names, slots in ((NAMES, 10_000), ([], 7), (["a", "a"], 7), (NAMES, 7)):
        with pytest.raises(ValueError):
            fill_slots(names, slots)


def test_placement(spark):
    rows = [(k % 4000, f"t{k}", "clash") for k in range(5000)] + [(None, f"t{k}", None) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot string")
    placed = place(docs, NAMES, slots=10_007).collect()
    table = fill_slots(NAMES, 10_007)
    assert sorted((r.doc_id or -1, r.text) for r in placed) == sorted((i or -1, t) for i, t, _ in rows)
    assert all(r.shard == NAMES[table[r.slot]] for r in placed)
    assert len({(r.doc_id, r.shard) for r in placed if r.doc_id is not None}) == 4000
    assert len({r.shard for r in placed if r.doc_id is None}) == 10
    assert place(docs.limit(0), NAMES, slots=10_007).collect() == []


def test_whole_documents_are_placed(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a text", "web"), (2, None, "web")], "doc_id bigint, text string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    placed = place_on_shards(spark, scratch_dir)
    assert placed.columns == [*docs.columns, "slot", "shard"]
    assert sorted(placed.select(docs.columns).collect()) == sorted(docs.collect())
