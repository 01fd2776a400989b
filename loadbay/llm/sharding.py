"""Size-balanced sharding based on fixed virtual slots.

Each record hashes permanently to one of thousands of virtual slots. A small versioned table maps slots to shards, and
rebalancing updates only that map, so records move in whole slots and only as many as needed. Records are processed
with DataFrame functions only; the map itself, at most `MAX_SLOTS` entries, is updated in plain Python on the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StructType

from loadbay.llm.corpus import text_bytes, unique_column_name
from loadbay.operators.scaling import materialize_lookup
from loadbay.sources.stages import pin
from loadbay.sources.stored_table import StoredTable

MAX_SLOTS = 1 << 16
RECORD_OVERHEAD_BYTES = 16

_SLOT_MAP = (
    StructType()
    .add("virtual_slot", IntegerType())
    .add("shard", IntegerType())
    .add("n_bytes", LongType())
)
_RUN_BYTES = 64 << 20


def open_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> StoredTable:
    """Open the slot map at `path`, which may not exist yet: `virtual_slot`, `shard` and `n_bytes` at write time."""
    return StoredTable(spark, path, _SLOT_MAP, version=version)


def shard_documents(
    docs: DataFrame,
    slot_map: StoredTable,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.02,
) -> DataFrame:
    """Rebalance the slot map for these documents, publish it as a new version, and assign every row to a shard.

    Adds `size` (UTF-8 bytes of the text plus per-record overhead), `virtual_slot`, `shard`, and `position` (zero-based
    within the shard). No slot moves while all shards are within `tolerance` of the mean size. Records are hashed by id
    and text, both nullable, so identical texts with different ids spread across shards, while duplicate rows get
    adjacent positions. See `corpus` for the handling of column name collisions and empty tables.
    """
    if not 0 < n_shards <= n_slots <= MAX_SLOTS or n_slots.bit_count() != 1:
        raise ValueError(
            f"the slots must be a power of two, from the number of shards up to {MAX_SLOTS}"
        )
    if slot_map.marks.get("n_slots", n_slots) != n_slots:
        raise ValueError(
            f"{slot_map.path} has {slot_map.marks['n_slots']} slots, and that number never changes"
        )
    size = octet_length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES
    record_hash = shiftrightunsigned(xxhash64(col("doc_id").cast("long"), "text"), 1)
    records = pin(docs.select(record_hash.alias("hash"), size.alias("size"))).rows

    bytes_by_slot = dict(
        records.groupBy(_hash_prefix(col("hash"), n_slots)).sum("size").collect()
    )
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
    prev_shards = (
        dict(slot_map.read().select("virtual_slot", "shard").collect())
        if slot_map.version
        else {}
    )
    shards = rebalance(slot_bytes, prev_shards, n_shards, tolerance)
    entries = posexplode(_array_literal(shards, "int")).alias("virtual_slot", "shard")
    updated_map = docs.sparkSession.range(1, numPartitions=1).select(entries)
    n_bytes = _array_literal(slot_bytes, "long")[col("virtual_slot")]
    slot_map.replace(
        updated_map.withColumn("n_bytes", n_bytes), n_slots=n_slots, n_shards=n_shards
    )

    # Number rows within hash ranges small enough for one task to sort, however large a slot grows.
    n_ranges = n_slots << (max(slot_bytes) // _RUN_BYTES).bit_length()
    range_col = unique_column_name(docs, "run")
    offsets = materialize_lookup(
        _compute_hash_range_offsets(records, shards, n_ranges)
    ).for_join.select(struct("*").alias(range_col))
    hash_col = unique_column_name(docs, "hash")
    hashed = docs.withColumns({hash_col: record_hash, "size": size})
    joined = hashed.join(
        offsets, _hash_prefix(col(hash_col), n_ranges) == col(range_col)["run_no"]
    )
    row_num = row_number().over(
        Window.partitionBy(col(range_col)["run_no"]).orderBy(hash_col)
    )
    shard_cols = {name: col(range_col)[name] for name in ("virtual_slot", "shard")}
    return joined.withColumns(
        shard_cols | {"position": col(range_col)["n_before"] + row_num - 1}
    ).drop(range_col, hash_col)


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by shard. Files read in name order give the rows by `position`."""
    ordered = sharded_docs.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def rebalance(
    slot_bytes: Sequence[int],
    prev_shards: Mapping[int, int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Return the shard for each slot. Slots keep their previous shard unless it was removed or is overloaded.

    The remaining slots are assigned greedily, largest first, to the least-loaded shard.
    """
    shards = {slot: shard for slot, shard in prev_shards.items() if shard < n_shards}
    loads = [0] * n_shards
    for slot, shard in shards.items():
        loads[shard] += slot_bytes[slot]
    mean_load = sum(slot_bytes) / n_shards
    largest_first = sorted(
        (slot for slot, size in enumerate(slot_bytes) if size),
        key=lambda slot: -slot_bytes[slot],
    )

    if any(abs(load - mean_load) > tolerance * mean_load for load in loads):
        for slot in largest_first:
            if (
                slot in shards
                and loads[shards[slot]] - slot_bytes[slot] / 2 > mean_load
            ):
                loads[shards.pop(slot)] -= slot_bytes[slot]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in largest_first:
        if slot not in shards:
            load, shards[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shards[slot]))
    return [shards.get(slot, slot % n_shards) for slot in range(len(slot_bytes))]


def _compute_hash_range_offsets(
    records: DataFrame, shards: Sequence[int], n_ranges: int
) -> DataFrame:
    """Return each hash range's slot, shard and starting row offset within the shard."""
    slot = _hash_prefix(col("hash"), len(shards)).cast("int").alias("virtual_slot")
    counts = records.groupBy(
        _hash_prefix(col("hash"), n_ranges).alias("run_no"), slot
    ).count()
    assigned = counts.withColumn(
        "shard", _array_literal(shards, "int")[col("virtual_slot")]
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("run_no"))
    return assigned.select(
        "run_no",
        "virtual_slot",
        "shard",
        (running_total - col("count")).alias("n_before"),
    )


def _hash_prefix(record_hash: Column, n_values: int) -> Column:
    """Map a 63-bit hash to one of `n_values` buckets by its leading bits. `n_values` must be a power of two."""
    return shiftright(record_hash, 64 - n_values.bit_length())


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from a string, which reaches Spark in one call and is constant-folded by the optimizer."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
