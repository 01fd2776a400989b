"""Import an unvalidated landing table into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
    xxhash64,
)

from loadbay.operators.constraints import RAW_NAME_RULE
from loadbay.operators.documents import parse_untyped
from loadbay.operators.ordering import running_total
from loadbay.operators.scaling import materialize_lookup, repartition_small_scan
from loadbay.plans.landing import last_raw_id
from loadbay.plans.run_report import Outcome, RunReport
from loadbay.schemas import QUARANTINED_DOCUMENTS, RAW_DOCUMENTS
from loadbay.sources.stages import pin
from loadbay.sources.stored_table import StoredTable


def import_history(
    source_df: DataFrame, raw: StoredTable, quarantine: StoredTable
) -> RunReport:
    """Append valid source rows to the raw table, assigning new sequential ids in order of their unique source `id`.

    A row is quarantined with a `reason` if its file name exceeds 255 characters (checked first) or its content is
    neither null nor valid JSON. Each table records a hash of the inputs it has received, so reruns are idempotent.
    The report's `details` contain each row's `offered_id`, `verdict`, new `raw_id`, `file_name` and `loaded_at`.
    """
    is_invalid_json = col("json_content").isNotNull() & col("document").isNull()
    reason = when(RAW_NAME_RULE.is_broken(), RAW_NAME_RULE.name).when(
        is_invalid_json, "invalid_json"
    )
    validated = pin(
        parse_untyped(repartition_small_scan(source_df))
        .withColumn("reason", reason)
        .select(QUARANTINED_DOCUMENTS.names),
        n_refused=count("reason"),
        content_hash=bit_xor(xxhash64(*RAW_DOCUMENTS.names)),
    )
    import_key = f"import {validated.n_rows} {validated.measures['content_hash']}"
    n_rejected = validated.measures["n_refused"]
    n_valid = validated.n_rows - n_rejected
    is_new_import = import_key not in raw.marks

    rejected_df = validated.rows.filter(col("reason").isNotNull())
    if n_rejected and import_key not in quarantine.marks:
        quarantine.append(rejected_df, **{import_key: n_rejected})

    id_offset = last_raw_id(raw) if is_new_import else raw.marks[import_key]
    positions_df = running_total(
        validated.rows.filter(isnull("reason")).select("id"), ["id"], lit(1), "position"
    )
    id_map_df = materialize_lookup(
        positions_df.select("id", (col("position") + id_offset).alias("raw_id"))
    ).for_join
    if n_valid and is_new_import:
        valid_df = validated.rows.join(id_map_df, "id").withColumn("id", col("raw_id"))
        raw.append(
            valid_df.select(RAW_DOCUMENTS.names),
            last_id=id_offset + n_valid,
            **{import_key: id_offset},
        )

    status = coalesce("reason", lit("landed")).alias("verdict")
    details_df = validated.rows.join(id_map_df, "id", "left").select(
        col("id").alias("offered_id"), status, "raw_id", "file_name", "loaded_at"
    )
    outcome = Outcome.PUBLISHED if n_valid and is_new_import else Outcome.NOTHING_TO_DO
    counts = {"rows_landed": n_valid * is_new_import, "rows_refused": n_rejected}
    errors_df = rejected_df.select("id", "file_name", "reason") if n_rejected else None
    return RunReport(
        "raw import", outcome, counts, set_aside=errors_df, details=details_df
    ).logged()
