"""Report queries and pipeline stages that run each operator with its production parameters.

The data directory contains `documents` (doc_id, text, source), `pages` (page_id, url, html), `benchmark` (item_id,
text) and `labels` (doc_id, toxic), each as `NAME.parquet`. Reports write their files to the session's shared directory.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from loadbay.llm import mixing, sharding, token_files, warc
from loadbay.llm.corpus import (
    text_bytes,
    unique_column_name,
    text_or_empty,
    split_words,
)
from loadbay.llm.decontamination import find_contamination
from loadbay.llm.line_dedup import remove_repeated_lines
from loadbay.llm.quality import apply_quality_rules
from loadbay.llm.simhash_dedup import drop_near_duplicates, group_near_duplicates
from loadbay.llm.substring_dedup import remove_repeated_passages
from loadbay.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from loadbay.operators.scaling import repartition_small_scan
from loadbay.session import new_work_folder
from loadbay.sources.inputs import input_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
CAPTURE_TIME = datetime(2025, 10, 1)
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40
N_FOLDS = 5
TOXICITY_THRESHOLD = 0.5


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as range-coded token ids, then read back each document's offset, token count and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_token_files(
        _read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, END_ID
    )
    decoded = token_files.read_token_files(spark, output_dir)
    return decoded.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, using revisit records for duplicates, then read back each page's record."""
    output_dir = new_work_folder(spark, "warc")
    warc.write_pages(
        repartition_small_scan(_read_table(spark, data_dir, "pages")),
        output_dir,
        CAPTURE_TIME,
    )
    return warc.list_pages(warc.read_chunks(spark, output_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source-weighted mix the size of the corpus."""
    return _plan_corpus_mix(_read_documents(spark, data_dir)).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: word counts, character spans and a digest of the matched items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), _read_table(spark, data_dir, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "char_spans"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, words removed as per-source boilerplate, and whether it is kept."""
    evaluated = apply_quality_rules(_read_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return evaluated.select(
        "doc_id", *metric_cols, "kept", "depleted", "n_removed_words", _text_digest()
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to size-balanced shards and report each one's shard and position within it (`slot`)."""
    docs = _read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_bytes())
    )
    return into_shards(spark, docs, data_dir).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes from each document, and a digest of the remaining words."""
    deduped = remove_repeated_passages(_read_documents(spark, data_dir))
    retained = deduped.select(
        "doc_id", "n_removed", split_words(text_or_empty()).alias("words")
    )
    n_words = (size("words") + col("n_removed")).alias("n_words")
    return retained.select(
        "doc_id",
        n_words,
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text with previously seen three-line sequences removed."""
    deduped = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduped.select("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    model = _train_model_from_labels(
        spark, _read_table(spark, data_dir, "documents"), data_dir
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on `docs` and the `labels` table."""
    score_col = unique_column_name(docs, "score")
    scored = score_toxicity(
        repartition_small_scan(docs),
        _train_model_from_labels(spark, docs, data_dir),
        score_col,
    )
    return scored.filter(col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group. All empty and null texts belong to the same group."""
    return drop_near_duplicates(repartition_small_scan(docs))


def without_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the documents with less than 5% overlap with the `benchmark` table, unchanged."""
    packed = repartition_small_scan(docs).select(
        "doc_id", "text", struct("*").alias("document")
    )
    contamination = find_contamination(
        packed, _read_table(spark, data_dir, "benchmark")
    )
    return contamination.filter("NOT contaminated").select("document.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each 0 to 3 times. Repeated rows keep their `doc_id`."""
    return _plan_corpus_mix(repartition_small_scan(docs)).repeat_documents(docs)


def into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard the documents using a new slot map, adding `size`, `virtual_slot`, `shard` and `position`."""
    return sharding.shard_documents(
        docs,
        sharding.open_slot_map(spark, new_work_folder(spark, "slot-map")),
        N_SHARDS,
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(_read_table(spark, data_dir, "documents"))


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _plan_corpus_mix(docs: DataFrame) -> mixing.MixPlan:
    token_counts = mixing.count_document_tokens(docs)
    return mixing.plan_mix(
        token_counts, mixing.assign_cyclic_weights(token_counts, SOURCE_WEIGHTS)
    )


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0, lit(False)
    )


def _train_model_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train with label 1 as confirmed positives. Label 0 only affects the class prior (the positive label rate)."""
    labels = (
        _read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "toxic")
    )
    prior = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .agg(avg("toxic"))
        .first()[0]
    )
    return train_toxicity_model(docs, labels.filter("toxic = 1"), prior or 0.0)
