"""Occasional maintenance jobs for the raw table. Neither job affects rollup results."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from loadbay.operators.documents import decode_documents
from loadbay.operators.scaling import repartition_small_scan
from loadbay.plans.run_report import Outcome, RunReport
from loadbay.schemas import COMPACTED_DOCUMENTS
from loadbay.sources.stored_table import Draft, StoredTable


def quarantine_documents(
    raw: StoredTable, quarantine: StoredTable, *, free_form_dates: bool = False
) -> RunReport:
    """Move malformed documents from the raw table to quarantine with a `reason`. Each document is decoded once.

    The quarantine is published first and skips existing ids, so a run that fails between publishes is safe to retry.
    """
    raw_df = repartition_small_scan(raw.read(schema=COMPACTED_DOCUMENTS))
    documents_df = decode_documents(raw_df, free_form_dates=free_form_dates)
    validated_df = documents_df.select(
        *COMPACTED_DOCUMENTS.names, col("fault").alias("reason")
    )
    valid_draft, invalid_draft = raw.draft_split(
        validated_df,
        col("reason").isNotNull(),
        quarantine,
        last_id=F.max(coalesce("last_id", "id")),
    )
    if quarantine.folders:
        quarantine.append_new(
            quarantine.read(invalid_draft.folders, validated_df.schema), ["id"]
        )
    else:
        quarantine.publish(invalid_draft.folders)
    _publish_with_high_water_mark(raw, valid_draft)
    counts = {"quarantined": invalid_draft.n_rows, "stored": valid_draft.n_rows}
    return RunReport("document quarantine", Outcome.PUBLISHED, counts).logged()


def compact_history(raw: StoredTable) -> RunReport:
    """Deduplicate by file name and content, keeping the first row plus the copy count and the id and load time ranges.

    Duplicates are aggregated map-side, so a document landed a million times is shuffled only once per task.
    """
    compacted_df = (
        raw.read(schema=COMPACTED_DOCUMENTS)
        .groupBy("file_name", "json_content")
        .agg(
            F.min("id").alias("id"),
            min_by("loaded_at", "id").alias("loaded_at"),
            F.max(coalesce("last_id", "id")).alias("last_id"),
            F.sum(coalesce("n_copies", lit(1))).alias("n_copies"),
            F.min(coalesce("first_loaded_at", "loaded_at")).alias("first_loaded_at"),
            F.max(coalesce("last_loaded_at", "loaded_at")).alias("last_loaded_at"),
        )
    )
    draft = raw.draft(
        compacted_df.select(COMPACTED_DOCUMENTS.names),
        last_id=F.max("last_id"),
        copies=F.sum("n_copies"),
    )
    _publish_with_high_water_mark(raw, draft)
    counts = {"copies": draft.measures["copies"] or 0, "stored": draft.n_rows}
    return RunReport("raw compaction", Outcome.PUBLISHED, counts).logged()


def _publish_with_high_water_mark(raw: StoredTable, draft: Draft) -> None:
    """Publish the draft and record the highest id so later loads never reuse it, even if its row was removed."""
    raw.publish(
        draft.folders, last_id=raw.marks.get("last_id", draft.measures["last_id"] or 0)
    )
