"""Place documents in shards through a lookup table filled by turns.

Every shard ranks all slots of a prime-sized table in an order of its own and
the shards take turns claiming their next free slot.  A document's key selects
a slot, so placement takes constant time, shards are even to within one slot,
and adding or removing a shard moves few other documents.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot; ``slots`` is a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    turns = []
    for shard in sorted(shards):
        seed = int(sha256(shard.encode()).hexdigest(), 16)
        turns.append([shard, seed % slots, seed // slots % (slots - 1) + 1])
    table: list[str | None] = [None] * slots
    free = slots
    while free:
        for turn in turns[:free]:
            shard, slot, step = turn
            while table[slot] is not None:
                slot = (slot + step) % slots
            table[slot] = shard
            turn[1] = slot
        free -= min(free, len(turns))
    return table


def placed(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``key`` of every row with its ``slot`` and ``shard``.

    Equal keys share a shard, null keys too; other columns are ignored.  The
    broadcast table has ``slots`` rows.
    """
    names = sorted(shards)
    numbers = {shard: str(k) for k, shard in enumerate(names)}
    filled = ",".join(numbers[shard] for shard in lookup_table(shards, slots))
    table = (rows.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(filled), ",")).alias("slot", "number"))
             .select("slot", F.element_at(F.array(*map(F.lit, names)), F.col("number").cast("int") + 1).alias("shard")))
    return (rows.select(F.col(key), F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot"))
            .join(F.broadcast(table), "slot").select(key, "slot", "shard"))


def document_shards(spark, base_dir: str) -> DataFrame:
    """The ``documents`` table dealt to 256 shards."""
    return placed(spark.read.parquet(f"{base_dir}/documents.parquet"), [f"shard-{k:03d}" for k in range(256)])
