"""Occasional maintenance jobs for the warehouse table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, struct

from loadbay.functions.categories import clean_category
from loadbay.functions.times import utc_literal
from loadbay.operators.cleaning import CATEGORY_COLUMNS, filter_active_rows
from loadbay.operators.scaling import materialize_lookup
from loadbay.plans.run_report import Outcome, RunReport
from loadbay.sources.stored_table import StoredTable

TOMBSTONE_RETENTION = timedelta(days=90)


def export_active(warehouse_df: DataFrame, export: StoredTable) -> RunReport:
    """Atomically overwrite the downstream export with the active (non-deleted) rows."""
    draft = export.replace(filter_active_rows(warehouse_df).select(export.schema.names))
    return RunReport(
        "active export", Outcome.PUBLISHED, {"exported": draft.n_rows}
    ).logged()


def archive_tombstones(
    warehouse: StoredTable,
    archive: StoredTable,
    run_ts: datetime,
    retention: timedelta = TOMBSTONE_RETENTION,
) -> RunReport:
    """Move rows soft-deleted more than `retention` ago to an archive so that syncs no longer process them.

    The archive is published first and skips existing tombstones, so a run that fails between publishes is safe to
    retry.
    """
    job = "tombstone archive"
    warehouse_df = warehouse.read()
    is_expired = col("deleted_at") < utc_literal(run_ts - retention)
    if warehouse_df.filter(is_expired).isEmpty():
        return RunReport(job, Outcome.NOTHING_TO_DO, {"archived": 0}).logged()
    archived = archive.append_new(warehouse_df.filter(is_expired), ["id", "deleted_at"])
    retained = warehouse.replace(
        warehouse_df.filter(col("deleted_at").isNull() | ~is_expired)
    )
    return RunReport(
        job, Outcome.PUBLISHED, {"archived": archived.n_rows, "stored": retained.n_rows}
    ).logged()


def backfill_recodes(warehouse: StoredTable, rules_df: DataFrame) -> RunReport:
    """Reapply category cleaning and recoding to every stored row, including soft-deleted rows.

    `rules_df` maps `from_value` to `to_value` for each `field_name`. At most one rule applies to a value. Audit
    timestamps are preserved because the source data did not change.
    """
    lookup_df = materialize_lookup(
        rules_df.select("field_name", "from_value", "to_value")
    ).for_join
    df = warehouse.read().withColumn("before", struct(*CATEGORY_COLUMNS))
    for name in CATEGORY_COLUMNS:
        recodes_df = lookup_df.filter(col("field_name") == name).select(
            col("from_value").alias(name), "to_value"
        )
        joined_df = df.withColumn(name, clean_category(name)).join(
            recodes_df, name, "left"
        )
        df = joined_df.withColumn(name, coalesce("to_value", name)).drop("to_value")

    is_recoded = ~col("before").eqNullSafe(struct(*CATEGORY_COLUMNS))
    flagged_df = df.select(*warehouse.schema.names, is_recoded.alias("recoded"))
    draft = warehouse.draft(flagged_df, changed=count_if("recoded"))
    warehouse.publish(draft.folders)
    counts = {"changed": draft.measures["changed"], "stored": draft.n_rows}
    return RunReport("recode backfill", Outcome.PUBLISHED, counts).logged()
