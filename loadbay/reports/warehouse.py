"""Data quality checks and summary reports for the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping_id,
    lit,
    posexplode,
    stack,
    struct,
    when,
)

from loadbay.functions.categories import DELIVERED, UNKNOWN, fill_unknown
from loadbay.functions.times import LOCAL_ZONE, local_date
from loadbay.operators.cleaning import (
    CATEGORY_COLUMNS,
    filter_active_rows,
    clean_categories,
)
from loadbay.operators.merge import offered, outer_join_by_key, stored, values_match
from loadbay.schemas import ROUTE_COLUMNS, TRANSACTION_KEY, TRANSACTION_VALUES


def preview_sync(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Dry-run a sync, returning each id's action and the columns that differ between source and warehouse."""
    is_deleted = stored("deleted_at").isNotNull()
    action = (
        when(stored().isNull(), "insert")
        .when(offered().isNull(), when(is_deleted, "stays_deleted").otherwise("delete"))
        .when(is_deleted, "revive")
        .when(values_match(TRANSACTION_VALUES), "unchanged")
        .otherwise("update")
    )
    changed_columns = concat_ws(
        ",", *[when(~values_match([name]), name) for name in TRANSACTION_VALUES]
    )
    return outer_join_by_key(
        warehouse, clean_categories(source), TRANSACTION_KEY
    ).select(
        "id",
        action.alias("sync_action"),
        when(stored() & offered(), changed_columns).alias("changed_columns"),
    )


def reconcile(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compute control totals per route: source rows, active warehouse rows and matching rows."""
    joined = outer_join_by_key(
        clean_categories(filter_active_rows(warehouse)),
        clean_categories(source),
        TRANSACTION_KEY,
    )
    # An id's route can differ between source and warehouse, so count each side under its own route.
    source_cols = [
        *map(offered, ROUTE_COLUMNS),
        lit(True),
        values_match(TRANSACTION_VALUES),
    ]
    warehouse_cols = [*map(stored, ROUTE_COLUMNS), lit(False), lit(False)]
    totals = (
        joined.select(
            stack(lit(2), *source_cols, *warehouse_cols).alias(
                *ROUTE_COLUMNS, "is_source", "agrees"
            )
        )
        .dropna(subset=ROUTE_COLUMNS)
        .groupBy(ROUTE_COLUMNS)
        .agg(
            count_if("is_source").alias("source_rows"),
            count_if(~col("is_source")).alias("warehouse_rows"),
            count_if("agrees").alias("agreeing_rows"),
        )
    )
    return totals.withColumn(
        "in_sync", greatest("source_rows", "warehouse_rows") == col("agreeing_rows")
    )


def find_audit_violations(warehouse: DataFrame) -> DataFrame:
    """Return one row per id and violated rule.

    The rules flag data a sync never writes: missing or out-of-order timestamps and uncleaned values.
    """
    rules = {
        "missing_created": col("created_at").isNull(),
        "missing_updated": col("updated_at").isNull(),
        "created_after_updated": col("created_at") > col("updated_at"),
        "deleted_before_updated": col("deleted_at") < col("updated_at"),
        "not_clean": ~col("as_stored").eqNullSafe(struct(*CATEGORY_COLUMNS)),
    }
    cleaned = clean_categories(
        warehouse.withColumn("as_stored", struct(*CATEGORY_COLUMNS))
    )
    violations = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return cleaned.select("id", explode(violations).alias("rule_name")).dropna(
        subset="rule_name"
    )


def route_status_totals(warehouse: DataFrame) -> DataFrame:
    """Count active transactions and distinct customers by origin, destination and status, rolled up at each `depth`."""
    dimensions = [*ROUTE_COLUMNS, "last_status"]
    depth = len(dimensions) - bit_count(grouping_id())
    return (
        filter_active_rows(warehouse)
        .fillna(UNKNOWN, dimensions)
        .rollup(dimensions)
        .agg(
            depth.alias("depth"),
            count("*").alias("n_transactions"),
            count_distinct("customer_id").alias("n_customers"),
        )
        .select("depth", *dimensions, "n_transactions", "n_customers")
    )


def customer_activity(warehouse: DataFrame) -> DataFrame:
    """Return each customer's active, delivered and deleted counts, and the most frequent route of their active rows."""
    is_active = col("deleted_at").isNull()
    per_route = (
        warehouse.fillna(UNKNOWN, ROUTE_COLUMNS)
        .groupBy("customer_id", *ROUTE_COLUMNS)
        .agg(
            count_if(is_active).alias("n_active"),
            count("deleted_at").alias("n_deleted"),
            count_if(is_active & (col("last_status") == DELIVERED)).alias(
                "n_delivered"
            ),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )
    top_route = F.min(
        when(col("n_active") > 0, struct(-col("n_active"), *ROUTE_COLUMNS))
    )
    return per_route.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in ("n_active", "n_deleted", "n_delivered")],
        F.min("first_created_at").alias("first_created_at"),
        F.max("last_created_at").alias("last_created_at"),
        top_route["pos_origin"].alias("top_origin"),
        top_route["pos_destination"].alias("top_destination"),
    )


def daily_activity(warehouse: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Count created, deleted and active transactions per origin for each local date with a creation or deletion."""
    has_valid_timestamps = col("created_at") <= coalesce("deleted_at", "created_at")
    events = warehouse.filter(has_valid_timestamps).select(
        fill_unknown("pos_origin").alias("pos_origin"),
        posexplode(array("created_at", "deleted_at")).alias(
            "is_deletion", "happened_at"
        ),
    )
    daily_counts = (
        events.dropna(subset="happened_at")
        .groupBy("pos_origin", local_date("happened_at", time_zone).alias("local_date"))
        .agg(
            F.sum(1 - col("is_deletion")).alias("n_created"),
            F.sum("is_deletion").alias("n_deleted"),
        )
    )
    # Window partitions stay small: one row per day, regardless of the origin's transaction volume.
    running_window = Window.partitionBy("pos_origin").orderBy("local_date")
    return daily_counts.withColumn(
        "n_active", F.sum(col("n_created") - col("n_deleted")).over(running_window)
    )
