"""Near-duplicate detection using connected components of SimHash fingerprints linked by small Hamming distances."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from loadbay.llm.corpus import (
    KEY,
    document_key_columns,
    text_bytes,
    unique_column_name,
    join_document_results,
)
from loadbay.llm.popcount_grid import build_similarity_edges
from loadbay.operators.graphs import connected_components
from loadbay.sources.stages import pin
from loadbay.workers import ship_package

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_size: int) -> int:
    """Compute the signed 64-bit fingerprint: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and a shingle is `shingle_size` words joined by spaces. A shorter text is a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` (the group's smallest id) and `group_size` for each input row.

    Fingerprints are deduplicated before comparison. Null and empty texts have fingerprint 0 and are matched like any
    other. Grouping depends only on the text, even with duplicate or null ids, and a group with only null ids has a
    null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_size, max_distance).select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id, with ties broken arbitrarily."""
    duplicates = _assign_duplicate_groups(docs, shingle_size, max_distance).filter(
        "group_size > 1"
    )
    is_first = col("doc_id").eqNullSafe(col("component_id")).alias("is_first")
    members = pin(
        duplicates.select(*KEY, struct("root", is_first).alias("finding"))
    ).rows
    has_ties = (
        not members.filter("finding.is_first")
        .groupBy("finding.root")
        .count()
        .filter("count > 1")
        .isEmpty()
    )

    group_col = unique_column_name(docs, "membership")
    joined = join_document_results(
        docs, members.distinct(), lambda membership: {group_col: membership}
    )
    is_unique = isnull(group_col)
    is_first = col(group_col)["is_first"]
    if has_ties:
        return (
            joined.filter(is_unique)
            .unionAll(joined.filter(is_first).dropDuplicates([group_col]))
            .drop(group_col)
        )
    return joined.filter(is_unique | is_first).drop(group_col)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Assign each row to a near-duplicate group. Join inputs are materialized so AQE can split skewed partitions."""
    ship_package(docs.sparkSession)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    fingerprint = arrow_udf(compute_fingerprints, "long")(text_bytes()).alias(
        "fingerprint"
    )
    hashed = pin(docs.select("doc_id", *document_key_columns(), fingerprint)).rows
    edges = build_similarity_edges(
        pin(hashed.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")

    labeled = pin(
        hashed.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    ).rows
    groups = labeled.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("group_size")
    )
    joined = labeled.join(pin(groups.filter("group_size > 1")).rows, "root", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id")).fillna(
        {"group_size": 1}
    )
