"""Load partial transaction batches, which are unvalidated and carry no deletion information."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from loadbay.operators.cleaning import clean_categories, add_audit_timestamps
from loadbay.operators.constraints import (
    TRANSACTION_CONTRACT,
    check_table_contract,
    with_violated_rules,
)
from loadbay.operators.merge import upsert_sparse
from loadbay.operators.scaling import materialize_lookup
from loadbay.plans.run_report import Outcome, RunReport
from loadbay.schemas import TRANSACTION_KEY, TRANSACTION_VALUES
from loadbay.sources.stages import pin
from loadbay.sources.stored_table import StoredTable


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return the violation count for each warehouse table rule, and a `passed` flag, per `batch_id`."""
    return check_table_contract(batches, TRANSACTION_CONTRACT, per=["batch_id"])


def load_batches(
    batches: DataFrame, warehouse: StoredTable, run_ts: datetime
) -> RunReport:
    """Upsert batches in `batch_id` order, rejecting an entire batch if any of its cleaned rows violates a rule.

    Later batches overwrite earlier ones, so only the latest accepted row per id is merged, in a single publish.
    """
    cleaned_df = clean_categories(batches)
    rules = TRANSACTION_CONTRACT.rule_names
    rejected = materialize_lookup(
        validate_batches(cleaned_df).filter(~col("passed")),
        **{rule: F.sum(rule) for rule in rules},
    )
    latest_df = (
        cleaned_df.join(rejected.for_join, "batch_id", "left_anti")
        .groupBy(TRANSACTION_KEY)
        .agg(max_by(struct(*TRANSACTION_VALUES), "batch_id").alias("newest"))
        .select(*TRANSACTION_KEY, "newest.*")
    )
    accepted = pin(add_audit_timestamps(latest_df, run_ts))
    draft = warehouse.replace(
        upsert_sparse(warehouse.read(), accepted.rows, TRANSACTION_KEY)
    )
    return RunReport(
        "batch load",
        Outcome.PUBLISHED,
        counts={
            "refused_batches": rejected.n_rows,
            "loaded": accepted.n_rows,
            "stored": draft.n_rows,
        },
        violations={
            rule: rejected.measures[rule] for rule in rules if rejected.measures[rule]
        },
        set_aside=rejected.rows if rejected.n_rows else None,
    ).logged()


def quarantine_rows(
    batches: DataFrame, accepted: StoredTable, quarantine: StoredTable
) -> RunReport:
    """Write valid rows to `accepted` and invalid rows, with the rules they violate, to `quarantine`.

    Rows are written with their original values but validated after cleaning, which can make a string longer.
    """
    with_original_df = batches.withColumn("as_given", struct(*batches.columns))
    validated_df = with_violated_rules(
        clean_categories(with_original_df), TRANSACTION_CONTRACT, per=["batch_id"]
    )
    valid_draft, invalid_draft = accepted.draft_split(
        validated_df.select("as_given.*", "reasons"), col("reasons") != "", quarantine
    )
    quarantine.publish(invalid_draft.folders)
    accepted.publish(valid_draft.folders)
    counts = {"accepted": valid_draft.n_rows, "quarantined": invalid_draft.n_rows}
    return RunReport("row quarantine", Outcome.PUBLISHED, counts).logged()
