"""Profile spelling variants of statuses and locations, and suggest recode rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    struct,
    when,
)

from loadbay.functions.categories import clean_category, clean_place
from loadbay.operators.cleaning import CATEGORY_COLUMNS, TRANSACTION_RECODES
from loadbay.operators.graphs import connected_components, resolve_chains
from loadbay.operators.scaling import materialize_lookup, repartition_by_row_count
from loadbay.operators.typos import with_gap_patterns
from loadbay.schemas import ROUTE_COLUMNS
from loadbay.sources.stages import pin

# Shorter strings are codes, where a one-character difference means a different location.
MIN_SPELLING_LENGTH = 5
# Each spelling explodes into hundreds of gap patterns.
_SPELLINGS_PER_TASK = 5000


def profile_spellings(snapshots: DataFrame) -> DataFrame:
    """List each column's raw spellings with their cleaned value, transaction count, and first and last seen times."""
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Most rows repeat an earlier snapshot, so deduplicate before the unpivot triples the row count.
    distinct_rows = snapshots.groupBy("id", *CATEGORY_COLUMNS).agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    )
    spellings = (
        distinct_rows.unpivot(
            ["id", "first_seen", "last_seen"],
            CATEGORY_COLUMNS,
            "field_name",
            "raw_value",
        )
        .groupBy("field_name", "raw_value")
        .agg(count_distinct("id").alias("n_transactions"), *time_range_aggs)
    )
    cleaning_exprs = [
        when(col("field_name") == name, clean_category("raw_value", recodes))
        for name, recodes in TRANSACTION_RECODES.items()
    ]
    return spellings.withColumn("cleaned_value", coalesce(*cleaning_exprs)).select(
        "field_name",
        "raw_value",
        "cleaned_value",
        "n_transactions",
        "first_seen",
        "last_seen",
    )


def resolve_recode_chains(rules: DataFrame, transactions: DataFrame) -> DataFrame:
    """Resolve each rule transitively to its final value and count the rows it would affect.

    `final_value` and `n_hops` are null for a rule that is part of a cycle or leads into one.
    """
    edges = rules.select(
        struct("field_name", col("from_value").alias("value")).alias("node"),
        struct("field_name", col("to_value").alias("value")).alias("target"),
    )
    resolved = resolve_chains(edges).select(
        "node.field_name",
        col("node.value").alias("from_value"),
        col("target.value").alias("final_value"),
        col("n_hops").cast("int"),
    )
    value_counts = (
        transactions.unpivot([], CATEGORY_COLUMNS, "field_name", "raw_value")
        .groupBy("field_name", clean_category("raw_value").alias("from_value"))
        .agg(count("*").alias("n_rows"))
    )
    return resolved.join(value_counts, ["field_name", "from_value"], "left").fillna(
        {"n_rows": 0}
    )


def count_location_spellings(transactions: DataFrame) -> DataFrame:
    """Count the occurrences (`n_uses`) of each cleaned location `spelling` as an origin or destination."""
    locations = transactions.select(explode(array(*ROUTE_COLUMNS)).alias("place"))
    return locations.groupBy(clean_place("place").alias("spelling")).agg(
        count("*").alias("n_uses")
    )


def suggest_recodes(
    transactions: DataFrame, max_distance: int = 2, min_use_ratio: int = 10
) -> DataFrame:
    """Match each rare location spelling to the closest one that is at least `min_use_ratio` times as frequent.

    Most misspellings are a single typo, so larger, more expensive edit distances are tried only for unmatched values.
    """
    if min_use_ratio < 2:
        raise ValueError("min_use_ratio must be at least 2")
    unmatched = _materialize_spelling_counts(transactions).filter(_meets_min_length())
    candidates = unmatched.filter(col("n_uses") >= min_use_ratio)
    suggestions = []
    for distance in range(1, max_distance + 1):
        suggestions.append(
            pin(_find_best_matches(unmatched, candidates, distance, min_use_ratio)).rows
        )
        unmatched = unmatched.join(
            suggestions[-1], col("spelling") == col("from_value"), "left_anti"
        )
    return reduce(DataFrame.union, suggestions)


def _find_best_matches(
    unmatched: DataFrame, candidates: DataFrame, distance: int, min_use_ratio: int
) -> DataFrame:
    """Match each spelling to the most frequent candidate that shares a gap pattern and meets `min_use_ratio`.

    Only a pattern's most frequent candidate can be the best match, so the rest are dropped first to avoid join fan-out.
    """
    patterns = with_gap_patterns(candidates, "spelling", distance)
    top_candidates = materialize_lookup(
        patterns.groupBy("pattern").agg(F.min(_frequency_sort_key()).alias("favourite"))
    )
    best_match = F.min("favourite")
    return (
        with_gap_patterns(unmatched, "spelling", distance)
        .join(top_candidates.for_join, "pattern")
        .filter(-col("favourite.rarity") >= col("n_uses") * min_use_ratio)
        .groupBy(col("spelling").alias("from_value"), col("n_uses").alias("from_uses"))
        .agg(
            best_match["spelling"].alias("to_value"),
            (-best_match["rarity"]).alias("to_uses"),
            lit(distance).alias("distance"),
        )
    )


def cluster_spellings(transactions: DataFrame) -> DataFrame:
    """Cluster location spellings into connected components at edit distance 1, named by their most frequent member."""
    spellings = _materialize_spelling_counts(transactions).withColumn(
        "node", _frequency_sort_key()
    )
    patterns = with_gap_patterns(
        spellings.filter(_meets_min_length()), "spelling", 1
    ).select("pattern", "node")
    # Spellings that share a pattern form a clique. Linking each only to the most frequent gives the same components.
    hubs = patterns.groupBy("pattern").agg(
        F.min("node").alias("hub"), count("*").alias("n_sharing")
    )
    edges = patterns.join(
        materialize_lookup(hubs.filter(col("n_sharing") > 1)).for_join, "pattern"
    ).select("node", "hub")

    roots = connected_components(edges)
    cluster_sizes = materialize_lookup(
        roots.groupBy("root").agg((count("*") + 1).alias("cluster_size"))
    ).for_join
    return (
        spellings.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .join(cluster_sizes, "root", "left")
        .select(
            "spelling",
            "n_uses",
            col("root.spelling").alias("cluster_name"),
            "cluster_size",
        )
        .fillna({"cluster_size": 1})
    )


def _materialize_spelling_counts(transactions: DataFrame) -> DataFrame:
    return repartition_by_row_count(
        pin(count_location_spellings(transactions)), "spelling", _SPELLINGS_PER_TASK
    )


def _frequency_sort_key() -> Column:
    """Return a sort key that orders spellings by descending frequency, breaking ties by code point."""
    return struct((-col("n_uses")).alias("rarity"), "spelling")


def _meets_min_length() -> Column:
    return length("spelling") >= MIN_SPELLING_LENGTH
