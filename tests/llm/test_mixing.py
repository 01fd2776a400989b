from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from loadbay.llm import mixing, queries
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import split_words


def water_filling_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * level > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(weights.pop(source) * level, 3.0 * sizes[source])
    return targets


def test_each_source_is_sampled_to_its_capped_target(spark, corpus):
    sizes = Counter()
    for doc in set(corpus.documents):
        sizes[doc.source] += len(split_words(doc.text))
    targets = water_filling_targets(sizes)

    rows = queries.source_mix(spark, corpus.folder).collect()
    expected = [
        (doc.doc_id, len(split_words(doc.text)), sizes[doc.source], targets[doc.source])
        for doc in corpus.documents
    ]
    assert_rows([row[:4] for row in rows], expected)
    for source, target in targets.items():
        source_rows = {row for row in rows if row.source == source}
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)
        epochs = target / max(1, sizes[source])
        assert all(
            int(epochs) * row.size <= row.taken <= min(3, int(epochs) + 1) * row.size
            for row in source_rows
        )


@pytest.fixture(scope="module")
def plan(frame):
    rows = [
        (doc_id, None, "aaabc"[doc_id % 5], 1 + doc_id * 7 % 40)
        for doc_id in range(200)
    ] + [(200, None, "z", 50)]
    docs = frame("doc_id long, text string, source string, n_tokens long", rows)
    weights = frame(
        "source string, weight double",
        [("a", 1.0), ("b", 2.0), ("c", 1.0), ("unseen", 9.0)],
    )

    def build_plan(n_partitions, seed=0):
        sizes = mixing.count_document_tokens(
            docs.repartition(n_partitions), col("n_tokens")
        )
        pieces = mixing.plan_mix(sizes, weights, block_tokens=16, seed=seed).pieces
        columns = [
            "slot",
            "block_offset",
            "source",
            "block",
            "n_tokens",
            "doc_id",
            "epoch",
            "first_token",
        ]
        return sorted(collect_rows(pieces.select(columns)))

    return build_plan, build_plan(1)


def test_slots_follow_the_van_der_corput_sequence(plan):
    slots = sorted({(slot, source, block) for slot, _, source, block, *_ in plan[1]})
    block_sources = sorted(source for _, source, _ in slots)
    points = sorted(range(len(block_sources)), key=lambda point: f"{point:020b}"[::-1])
    expected = [block_sources[point] for point in points]
    assert slots == [
        (slot, source, expected[:slot].count(source))
        for slot, source in enumerate(expected)
    ]
    assert (
        all(
            abs(expected[:end].count("b") - end / 2) < 3 for end in range(len(expected))
        )
        and "z" not in expected
    )


def test_blocks_are_packed_without_duplicate_tokens_per_epoch(plan):
    block_sizes = defaultdict(int)
    token_counts = Counter()
    for slot, offset, _, _, n_tokens, doc_id, epoch, first_token in plan[1]:
        assert offset == block_sizes[slot]
        block_sizes[slot] += n_tokens
        token_counts.update(
            (doc_id, epoch, token)
            for token in range(first_token, first_token + n_tokens)
        )
    assert (
        max(block_sizes.values()) == 16
        and sum(n_tokens < 16 for n_tokens in block_sizes.values()) <= 3
    )
    assert set(token_counts.values()) == {1}


def test_mix_depends_on_seed_but_not_partitioning(plan, configure):
    build_plan, pieces = plan
    assert build_plan(1, seed=1) != pieces
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.loadbay.broadcastLimitBytes", "0")
    assert build_plan(5) == pieces
