"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Keys hash to slots of a ring. Every shard owns several ring points, and a slot
belongs to the next point clockwise. A shard takes rows up to its share of all
rows; rows that overflow it continue clockwise to the next shard with room.
Row counts of shards thus differ by one at most, while a new shard or a few new
rows leave most rows where they are.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_SLOTS = 4096
POINTS_PER_SHARD = 64


def ring_points(shards: int, slots: int = RING_SLOTS, per_shard: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(slot, shard) of every virtual node in ring order. A slot holds one point;
    a point whose slot is taken moves to the next free one."""
    if shards * per_shard > slots:
        raise ValueError("the ring needs at least one slot for every virtual node")
    taken: dict[int, int] = {}
    for shard in range(shards):
        for copy in range(per_shard):
            slot = int.from_bytes(hashlib.sha256(f"{shard}/{copy}".encode()).digest()[:8], "big") % slots
            while slot in taken:
                slot = (slot + 1) % slots
            taken[slot] = shard
    return sorted(taken.items())


def place_runs(counts: dict[int, int], shards: int, slots: int = RING_SLOTS,
               per_shard: int = POINTS_PER_SHARD) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows counted per ring slot to shards.

    Returns runs (ring slot, first rank, end rank, shard, first place in shard).
    Work and result depend on the number of slots and shards, not of rows.
    """
    points = ring_points(shards, slots, per_shard)
    at = [slot for slot, _ in points]
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs, waiting = [], []

    def give(slot: int, first: int, end: int, shard: int) -> int:
        take = min(end - first, room[shard] - used[shard])
        if take:
            runs.append((slot, first, first + take, shard, used[shard]))
            used[shard] += take
        return first + take

    for slot, n in sorted(counts.items()):
        home = bisect.bisect_left(at, slot) % len(points)
        first = give(slot, 0, n, points[home][1])
        if first < n:
            waiting.append((slot, first, n, home))
    for slot, first, n, home in waiting:
        step = home
        while first < n:
            step = (step + 1) % len(points)
            first = give(slot, first, n, points[step][1])
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, slots: int = RING_SLOTS,
                  per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's gapless place in its shard.

    Columns of these names in the input are replaced. Rows with a null key hash
    like any other key; rows that share a key may lie in different shards only
    where a shard is full. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    keyed = (rows.drop("shard", "slot")
             .withColumn("_order", F.xxhash64(F.col(key)))
             .withColumn("_ring", F.pmod(F.xxhash64(F.col(key), F.lit("ring")), F.lit(slots)).cast("int")))
    counts = {r["_ring"]: r["count"] for r in keyed.groupBy("_ring").count().collect()}
    runs = spark.createDataFrame(place_runs(counts, shards, slots, per_shard),
                                 "_ring int, _first long, _end long, shard int, _base long")
    ranked = keyed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_ring").orderBy("_order", key)).cast("long") - 1)
    # At most one run per slot and shard, so the table of runs has a fixed bound.
    placed = ranked.join(F.broadcast(runs), (ranked["_ring"] == runs["_ring"])
                         & (ranked["_rank"] >= runs["_first"]) & (ranked["_rank"] < runs["_end"]))
    columns = [ranked[c] for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*columns, runs["shard"], (runs["_base"] + ranked["_rank"] - runs["_first"]).alias("slot"))


def document_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Every document with its size, text checksum, shard and place.

    The size is the text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    light = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"))
    return (assign_shards(light, "doc_id", shards)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
