from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from loadbay.llm import queries
from loadbay.llm.popcount_grid import _assign_tiles, embed, build_similarity_edges
from loadbay.llm.simhash_dedup import drop_near_duplicates
from loadbay.operators.graphs import connected_components
from loadbay.sources.stages import pin
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, id_order, random_text, split_words


def compute_simhash(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, using brute-force pairwise Hamming distances."""
    component_map, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            members += neighbours
        component_map |= dict.fromkeys(members, frozenset(members))
    return component_map


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    doc_fingerprints = [
        (doc.doc_id, compute_simhash(doc.text)) for doc in corpus.documents
    ]
    component_map = components([bits for _, bits in doc_fingerprints], 4)
    first_ids = {}
    for doc_id, bits in sorted(doc_fingerprints, key=lambda row: id_order(row[0])):
        first_ids.setdefault(component_map[bits], doc_id)
    expected = [
        (doc_id, f"{bits:016x}", first_ids[component_map[bits]])
        for doc_id, bits in doc_fingerprints
    ]
    assert_rows(
        queries.near_duplicate_groups(spark, corpus.folder).drop("group_size"), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "block_points"), [(4, 512), (4, 8), (1, 3), (0, 512)]
)
def test_grid_components_match_brute_force(
    frame, configure, max_distance, block_points
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng = random.Random(block_points)

    def flip_random_bits(bits, n_bits, positions=range(64)):
        return reduce(
            lambda acc, bit: acc ^ 1 << bit, rng.sample(positions, n_bits), bits
        )

    # Generate random walks with steps above and below the distance threshold, plus a dense cluster around one fingerprint.
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(400):
        values.append(
            flip_random_bits(rng.choice(values), rng.choice([1, 4, 4, 4, 5, 6]))
        )
    values += [
        flip_random_bits(values[5], rng.randint(0, 9), range(0, 64, 4))
        for _ in range(100)
    ]
    signed_values = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()

    edges = build_similarity_edges(
        pin(frame("fingerprint long", zip(signed_values))), max_distance, block_points
    )
    expected = [
        (bits, min(group))
        for bits, group in components(signed_values, max_distance).items()
        if bits != min(group)
    ]
    assert_rows(connected_components(edges), expected)


def test_identical_embeddings_yield_exact_components_without_replication(frame):
    # Every segment is 01 or 10, so all fingerprints share one embedding. Changing a segment flips two bits.
    rng = random.Random(0)
    values = [
        sum(rng.choice([1, 2]) << shift for shift in range(0, 64, 2))
        for _ in range(150)
    ]
    values += [
        bits
        ^ sum(3 << shift for shift in rng.sample(range(0, 64, 2), rng.choice([2, 3])))
        for bits in values
    ]
    signed_values = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    fingerprints = pin(frame("fingerprint long", zip(signed_values)))

    expected = [
        (bits, min(group))
        for bits, group in components(signed_values, 4).items()
        if bits != min(group)
    ]
    assert_rows(
        connected_components(build_similarity_edges(fingerprints, 4, block_points=8)),
        expected,
    )
    single_cell_df = fingerprints.rows.selectExpr(
        "*", "0 AS grid", "-1L AS mask", "0L AS cell", "0L AS point"
    )
    assert _assign_tiles(single_cell_df, 8).count() == len(signed_values)


def test_embedding_hamming_distance_equals_popcount_manhattan_distance(frame):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 50).tolist()
    points = dict(
        collect_rows(
            frame("bits long", zip(values)).withColumn("point", embed(col("bits")))
        )
    )
    for left, right in zip(values, values[1:]):
        distance = sum(
            abs((left >> shift & 3).bit_count() - (right >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert (
            ((points[left] ^ points[right]) % 2**64).bit_count()
            == distance
            <= ((left ^ right) % 2**64).bit_count()
        )


def test_keeps_exactly_one_row_per_near_duplicate_group(frame):
    long_text = random_text(1, 3000)
    short_text_a = random_text(2, 50)
    short_text_b = random_text(3, 50)
    rows = [
        (5, long_text, "a"),
        (3, f"{long_text} ps", "b"),
        (9, long_text.upper().replace("É", "é"), "c"),
        (7, short_text_a, "d"),
    ]
    assert_rows(drop_near_duplicates(frame(DOCUMENTS_SCHEMA, rows)), [rows[1], rows[3]])
    duplicate_id_rows = [
        (7, short_text_a, "d"),
        (5, short_text_b, "e"),
        (None, "", "f"),
        (None, "", "f"),
    ]
    assert_rows(
        drop_near_duplicates(frame(DOCUMENTS_SCHEMA, rows + duplicate_id_rows)),
        [rows[1], *duplicate_id_rows[:3]],
    )
