from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadbay.llm import queries
from loadbay.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from loadbay.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, random_text, read_sample_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def to_sparse_rows(matrix):
    return SparseRows(*matrix.shape, *matrix.nonzero(), matrix[matrix.nonzero()])


def test_scores_every_row_based_only_on_text(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus.folder).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc.doc_id, is_held_out(doc.doc_id)) for doc in corpus.documents],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows}) <= len(
        {doc.text for doc in corpus.documents}
    )


def test_held_out_precision_and_recall_exceed_thresholds(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions = dict(
        collect_rows(
            queries.toxicity_scores(spark, folder)
            .filter("held_out")
            .select("doc_id", "predicted")
        )
    )
    labels = read_sample_rows(folder, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, predictions[doc_id])
        for doc_id, toxic in labels
        if doc_id in predictions
    ]
    n_true_positives = outcomes.count((1, 1))
    assert n_true_positives / (n_true_positives + outcomes.count((0, 1))) > 0.95
    assert n_true_positives / (n_true_positives + outcomes.count((1, 0))) > 0.88


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    labels = read_sample_rows(data_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ is_held_out(doc_id)}
        for doc_id, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, data_dir)),
    )


def test_detects_unlabelled_positives_within_training_limits(frame):
    # The insults are synthetic. Only a quarter of the documents containing them are labelled positive.
    rng = random.Random(0)
    insults = ["zzwix", "zzwixes", "qwyx", "qwyxing"]
    texts = [
        " ".join(
            [random_text(doc_id, 60), *rng.choices(insults, k=3 * (doc_id % 5 == 0))]
        )
        for doc_id in range(400)
    ]
    docs = frame(
        DOCUMENTS_SCHEMA, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    positives_df = frame("doc_id long", zip(range(0, 400, 20)))
    model = train_toxicity_model(
        docs, positives_df, 0.2, max_confirmed=15, max_unlabelled=300, max_stems=10
    )
    assert 0 < len(model.weights) <= 10
    assert_rows(
        score_toxicity(docs, model).filter("score >= 0.5").select("doc_id"),
        zip(range(0, 400, 5)),
    )

    toxic_suffix_df = frame(
        DOCUMENTS_SCHEMA,
        [
            (1, f"{random_text(999, 300)} ZZWIXED, zzwixly, Qwyx qwyx!", "b"),
            (2, None, "b"),
        ],
    )
    assert_rows(
        score_toxicity(toxic_suffix_df, model).selectExpr("doc_id", "score >= 0.5"),
        [(1, True), (2, False)],
    )


def test_score_equals_prior_without_labelled_positives(frame):
    docs = frame(DOCUMENTS_SCHEMA, [(1, "some words", "a")])
    assert score_toxicity(
        docs, train_toxicity_model(docs, docs.limit(0), 0.1)
    ).first().score == pytest.approx(0.1)


def test_negative_class_risk_stays_non_negative():
    # Each example has a unique feature, so an uncorrected learner would classify all unlabelled examples as negative.
    signal = np.append(np.ones(20), np.arange(100) < 30)
    features = np.column_stack([signal, np.eye(120)])
    positives = to_sparse_rows(features[:20])
    unlabelled = to_sparse_rows(features[20:])
    model = fit_non_negative_pu(positives, unlabelled, 0.3)
    scores = sigmoid(unlabelled.margins(model))
    assert scores.mean() - 0.3 * sigmoid(positives.margins(model)).mean() > -0.02
    assert np.array_equal(scores >= 0.5, signal[20:])
