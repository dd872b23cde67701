"""Placement by a permutation-filled lookup table.

Each shard ranks the slots of a prime-sized table in an order of its own, and
the shards take turns claiming their next free slot until the table is full.
Every shard so holds the same number of slots, give or take one, and adding or
removing a shard moves little besides its own rows.  A row's hash picks its
slot; the table has a fixed size and is broadcast, so placing a row is one
lookup and needs no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime well above a hundred times the usual number of shards.
SLOTS = 131_071


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that holds each slot."""
    if not is_prime(slots):
        raise ValueError("slots must be prime, so that every shard's steps reach all of them")
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than the slots")
    places, steps = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        places.append(int.from_bytes(digest[:8], "little") % slots)
        steps.append(int.from_bytes(digest[8:], "little") % (slots - 1) + 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        owner[places[shard]] = shard
    return owner


def place(docs: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``slot`` and ``shard`` of each row, in place of columns of those names.

    Rows with equal ``keys`` share a shard.  Rows whose keys are all null have
    nothing to keep together and are spread by all their columns.
    """
    owners = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")).alias("slot_of", "owner")
    )
    names = F.split(F.lit("\n".join(shards)), "\n")
    held = owners.select("slot_of", F.get(names, F.col("owner").cast("int")).alias("owner"))
    columns = [c for c in docs.columns if c.lower() not in ("slot", "shard")]
    whole = F.struct(*(F.col(c) for c in docs.columns))
    key = F.when(F.coalesce(*(F.col(k).cast("string") for k in keys)).isNull(), F.xxhash64(whole)).otherwise(
        F.xxhash64(*keys)
    )
    rows = docs.select(F.struct(*columns).alias("row"), F.pmod(key, F.lit(slots)).cast("int").alias("slot"))
    # The table has `slots` rows whatever the size of the data.
    return rows.join(F.broadcast(held), F.col("slot") == F.col("slot_of")).select(
        *(F.col("row").getField(c).alias(c) for c in columns), "slot", F.col("owner").alias("shard")
    )
