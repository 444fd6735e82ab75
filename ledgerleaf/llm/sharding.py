"""Shard assignment using Maglev consistent hashing.

Each shard's name determines a permutation of the slots in a prime-sized lookup table, and shards
claim their next free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016). This spreads
slots evenly, and adding or removing a shard moves few rows between the others. The table depends
only on the shards. It is broadcast, so assigning a row takes one hash and one lookup.
"""

import hashlib
import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from ledgerleaf.llm.columns import named

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21

# Either a count of equally weighted shards or a mapping of shard name to weight.
ShardSpec = int | Mapping[str, float]


def _resolve_shard_weights(shards: ShardSpec, table_size: int) -> dict[str, float]:
    weights = (
        shards
        if isinstance(shards, Mapping)
        else {f"s{n:05d}": 1 for n in range(shards)}
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "There must be at least one shard, and weights must be positive."
        )
    in_range = max(2, len(weights)) <= table_size <= MAX_TABLE_SIZE
    if not in_range or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime from {len(weights)} to {MAX_TABLE_SIZE}."
        )
    return dict(sorted(weights.items()))


def get_offset_and_stride(name: str, table_size: int) -> tuple[int, int]:
    """Return a shard's probe offset and stride. A prime table size ensures all slots are visited."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16])
    stride = int.from_bytes(digest[16:])
    return offset % table_size, stride % (table_size - 1) + 1


def fill_slots(shards: ShardSpec, table_size: int = TABLE_SIZE) -> list[str]:
    """Return the shard for each slot, assigned by weighted round-robin.

    A shard with half the maximum weight claims a slot every other round. With 100 slots per shard,
    the slot counts of equally weighted shards differ by at most 1%.
    """
    weights = _resolve_shard_weights(shards, table_size)
    max_weight = max(weights.values())
    probes = {name: get_offset_and_stride(name, table_size) for name in weights}
    credit = dict.fromkeys(weights, 0.0)
    slot_to_shard: dict[int, str] = {}
    while len(slot_to_shard) < table_size:
        for name, weight in weights.items():
            credit[name] += weight
            if credit[name] >= max_weight and len(slot_to_shard) < table_size:
                credit[name] -= max_weight
                slot, stride = probes[name]
                while slot in slot_to_shard:
                    slot = (slot + stride) % table_size
                slot_to_shard[slot], probes[name] = name, (slot, stride)
    return [slot_to_shard[slot] for slot in range(table_size)]


def build_lookup_table(
    spark: SparkSession, shards: ShardSpec, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Build a DataFrame mapping each ``slot`` to its ``shard``."""
    slot_to_shard = fill_slots(shards, table_size)
    shard_ids = {
        name: shard_id for shard_id, name in enumerate(sorted(set(slot_to_shard)))
    }
    # Two JSON literals are far cheaper to plan than one literal per slot.
    names = from_json(lit(json.dumps(list(shard_ids))), "array<string>")
    slots = from_json(
        lit(json.dumps([shard_ids[name] for name in slot_to_shard])), "array<int>"
    )
    entries = spark.range(1, numPartitions=1).select(
        posexplode(slots).alias("slot", "number")
    )
    return entries.select("slot", names[col("number")].alias("shard"))


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based only on each row's ``keys``. Does not shuffle.

    Rows with equal keys, including nulls, go to the same shard, and duplicates are preserved. Other
    columns of any type pass through, but existing ``slot`` or ``shard`` columns are overwritten.
    Empty input gives empty output.
    """
    # Safe to broadcast: the table has at most MAX_TABLE_SIZE rows regardless of input size.
    lookup_df = broadcast(build_lookup_table(df.sparkSession, shards, table_size))
    slot = pmod(xxhash64(*map(named, keys)), lit(table_size)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    return slotted_df.join(lookup_df, "slot").select(
        *map(named, slotted_df.columns), "shard"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: ShardSpec,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path`` and read it back.

    Rows within a file are in a pseudorandom order determined by ``seed``. Large shards are split
    across tasks into evenly sized files, even when the skew comes from a single hot key.
    """
    sharded_df = assign_shards(df, shards, keys, table_size)
    sort_key = xxhash64(lit(seed), *map(named, keys))
    sorted_df = sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", sort_key
    )
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
