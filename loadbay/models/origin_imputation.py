"""Impute a likely origin for new transactions as an alternative to UNKNOWN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, struct

from loadbay.functions.categories import UNKNOWN, clean_place
from loadbay.operators.merge import find_missing_rows
from loadbay.operators.scaling import materialize_lookup
from loadbay.schemas import TRANSACTION_KEY


def impute_origins(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the cleaned origin and an independently predicted origin for each source ID missing from the warehouse.

    Customers mostly ship from one location, so the prediction is the customer's most frequent origin in the warehouse.
    The most frequent origin overall is preferred in ties and is the fallback for unknown customers.
    """
    origin = col("origin")
    known = warehouse.select(
        "customer_id", clean_place("pos_origin").alias("origin")
    ).filter(~origin.isin(UNKNOWN, ""))
    mode_row = known.groupBy("origin").count().orderBy(desc("count"), "origin").first()
    global_mode = lit(mode_row and mode_row.origin).cast("string")

    sort_key = struct(-col("count"), origin != global_mode, origin)
    origin_counts = (
        known.groupBy("customer_id", "origin").count().groupBy("customer_id")
    )
    customer_modes = materialize_lookup(
        origin_counts.agg(min_by("origin", sort_key).alias("usual_origin"))
    ).for_join
    return (
        find_missing_rows(source, warehouse, TRANSACTION_KEY)
        .join(customer_modes, "customer_id", "left")
        .select(
            "id",
            clean_place("pos_origin").alias("pos_origin"),
            coalesce("usual_origin", global_mode).alias("predicted_origin"),
        )
    )
