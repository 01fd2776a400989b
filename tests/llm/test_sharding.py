from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from loadbay.llm import queries, sharding
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA


def compute_shard_loads(slot_bytes, shards):
    loads = Counter()
    for size, shard in zip(slot_bytes, shards):
        loads[shard] += size
    return loads.values()


def test_shards_have_balanced_sizes_and_contiguous_positions(spark, corpus):
    rows = queries.shard_assignment(spark, corpus.folder).collect()
    texts = [(doc.doc_id, (doc.text or "").encode()) for doc in corpus.documents]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_rows([row[:4] for row in rows], expected)

    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    sizes = [row.size for row in rows]
    max_shard_bytes = max(
        [
            1.02 * sum(sizes) / 40,
            *compute_shard_loads(sizes, [row.virtual_slot for row in rows]),
        ]
    )
    for shard, shard_rows in rows_by_shard.items():
        assert (
            0 <= shard < 40 and sum(row.size for row in shard_rows) <= max_shard_bytes
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


@pytest.mark.parametrize("n_shards", [39, 40, 41, 80])
def test_rebalance_keeps_data_movement_near_minimum(n_shards):
    rng = random.Random(0)
    slot_bytes = [rng.randint(500, 1500) for _ in range(4096)]
    before = sharding.rebalance(slot_bytes, {}, 40, 0.02)
    after = sharding.rebalance(slot_bytes, dict(enumerate(before)), n_shards, 0.02)
    moved_bytes = sum(
        size for size, old, new in zip(slot_bytes, before, after) if old != new
    )
    assert moved_bytes <= 1.2 * sum(slot_bytes) * abs(n_shards - 40) / max(n_shards, 40)
    assert max(compute_shard_loads(slot_bytes, after)) < 1.02 * sum(
        slot_bytes
    ) / n_shards and set(after) == set(range(n_shards))


def test_rebalance_moves_slots_off_overloaded_shard():
    before = sharding.rebalance([10] * 64, {}, 4, 0.02)
    slot_bytes = [30 if shard == 0 else 10 for shard in before]
    after = sharding.rebalance(slot_bytes, dict(enumerate(before)), 4, 0.02)
    assert {old for old, new in zip(before, after) if old != new} == {0} and max(
        compute_shard_loads(slot_bytes, after)
    ) <= 250


def test_rebalance_creates_new_map_version_and_preserves_virtual_slots(
    spark, frame, tmp_path, monkeypatch
):
    docs = frame(DOCUMENTS_SCHEMA, [(doc_id, "a copy", "a") for doc_id in range(600)])
    path = str(tmp_path / "map")

    def assign_shards(n_shards, n_slots=64):
        sharded_df = sharding.shard_documents(
            docs, sharding.open_slot_map(spark, path), n_shards, n_slots
        )
        return sorted(
            collect_rows(
                sharded_df.select("doc_id", "virtual_slot", "shard", "position")
            )
        )

    before, after = assign_shards(3), assign_shards(4)
    assert [row[:2] for row in before] == [row[:2] for row in after]
    assert sum(old[2] != new[2] for old, new in zip(before, after)) < 180
    first_map = dict(
        collect_rows(
            sharding.open_slot_map(spark, path, version=1).read().drop("n_bytes")
        )
    )
    assert len(first_map) == 64 and all(
        first_map[slot] == shard for _, slot, shard, _ in before
    )

    monkeypatch.setattr(sharding, "_RUN_BYTES", 50)
    assert assign_shards(4) == after
    with pytest.raises(ValueError, match="never changes"):
        assign_shards(4, n_slots=128)


def test_shards_are_written_in_position_order(spark, frame, tmp_path):
    docs = frame(
        DOCUMENTS_SCHEMA, [(doc_id, "x" * doc_id, "a") for doc_id in range(90)]
    )
    sharded_df = sharding.shard_documents(
        docs, sharding.open_slot_map(spark, str(tmp_path / "map")), 3
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    shard_positions = [
        pq.read_table(tmp_path / f"shards/shard={shard}")["position"].to_pylist()
        for shard in range(3)
    ]
    assert sum(map(len, shard_positions)) == 90 and all(
        positions == list(range(len(positions))) for positions in shard_positions
    )
