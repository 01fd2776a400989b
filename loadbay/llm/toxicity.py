"""A toxicity classifier trained on confirmed toxic documents and the unlabelled corpus.

No negative labels are required. The features are word stems, so the model generalises across inflections of a word.
Feature selection runs in Spark over all stems in the training sample, and only the values of the few stems that are
significantly more frequent in the confirmed documents are collected for `pu_learning`.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    try_divide,
    xxhash64,
)

from loadbay.llm.corpus import text_bytes
from loadbay.llm.pu_learning import (
    SparseRows,
    bias_from_prior,
    fit_non_negative_pu,
    sigmoid,
)
from loadbay.sources.stages import StagedData, pin
from loadbay.workers import ship_package

_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
# Stem counts are normalised by the square root of the text length, in units of this many words, and then capped.
_UNIT_WORDS = 100
_MAX_VALUE = 3.0
# Candidate stem thresholds: log-likelihood ratio, and estimated fraction of occurrences that are in toxic documents.
_MIN_EVIDENCE = 2.0
_MIN_PURITY = 0.3
_MAX_BUFFERED_STEMS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the stems that indicate toxicity, and the bias (the log odds of a text with none of them)."""

    weights: Mapping[str, float]
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 4000,
    max_unlabelled: int = 20_000,
    max_stems: int = 2000,
) -> ToxicityModel:
    """Train a model using the documents whose `doc_id` is in `confirmed` as positives.

    `prior` is the fraction of `docs` that is toxic. The model is fitted on at most `max_confirmed` confirmed and
    `max_unlabelled` arbitrary documents, sampled by ID hash, and has at most `max_stems` weights. Sampling excludes
    null IDs and deduplicates by ID. If there are no positives or no informative stems, every text scores the prior,
    capped below the toxicity threshold.
    """
    ship_package(docs.sparkSession)
    sample = _sample_training_data(docs, confirmed, max_confirmed, max_unlabelled)
    stems = (
        _select_candidate_stems(sample, prior, max_stems)
        if sample.measures["n_confirmed"]
        else []
    )
    if not stems:
        return ToxicityModel({}, bias_from_prior(prior))

    build_features = partial(
        _build_feature_rows, columns={stem: index for index, stem in enumerate(stems)}
    )
    schema = "doc_id long, confirmed boolean, columns array<int>, values array<double>"
    table = sample.rows.mapInArrow(build_features, schema).toArrow().sort_by("doc_id")
    is_confirmed = table["confirmed"].to_numpy()
    positives, unlabelled = (
        _to_sparse_rows(table.filter(mask), len(stems))
        for mask in (is_confirmed, ~is_confirmed)
    )
    *weights, bias = fit_non_negative_pu(positives, unlabelled, prior).tolist()
    return ToxicityModel(
        {stem: weight for stem, weight in zip(stems, weights) if weight}, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, computed only from each document's full text. Does not shuffle.

    A null or empty text gets the lowest score. See `corpus` for column name collisions and empty input.
    """
    ship_package(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _extract_vocabulary_features(texts, model.weights)
        margins = [
            sum(model.weights[stem] * value for stem, value in vector.items())
            for vector in features
        ]
        return pa.array(sigmoid(np.array(margins) + model.bias))

    return docs.withColumn(output_col, arrow_udf(score_batch, "double")(text_bytes()))


def _words(text: pa.Scalar) -> list[str]:
    return _WORD.findall(text.as_py().decode(errors="replace").lower())


@lru_cache(maxsize=20_000)
def _extract_stems(word: str) -> tuple[str, ...]:
    """Return the word's prefixes, plus the full word with a trailing space as an end-of-word marker."""
    return (
        *[
            word[:length]
            for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
        ],
        f"{word} ",
    )


def _extract_features(words: Iterable[str], n_words: int) -> dict[str, float]:
    length_norm = math.sqrt(1 + n_words / _UNIT_WORDS)
    counts = Counter(chain.from_iterable(map(_extract_stems, words)))
    return {
        stem: min(_MAX_VALUE, count / length_norm) for stem, count in counts.items()
    }


def _extract_vocabulary_features(
    texts: pa.Array, vocabulary: Collection[str]
) -> Iterator[dict[str, float]]:
    """Yield each text's features for the stems in `vocabulary`. A prefix check filters out most words early."""
    prefixes = {stem[:_SHORTEST_STEM].rstrip() for stem in vocabulary}
    for words in map(_words, texts):
        features = _extract_features(
            [word for word in words if word[:_SHORTEST_STEM] in prefixes], len(words)
        )
        yield {stem: value for stem, value in features.items() if stem in vocabulary}


def _sample_training_data(
    docs: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> StagedData:
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    ids = texts.select("doc_id").dropna().distinct()

    def sample_ids(candidates: DataFrame, n_ids: int, is_confirmed: bool) -> DataFrame:
        labelled = candidates.withColumn("confirmed", lit(is_confirmed))
        return labelled.orderBy(xxhash64("doc_id", "confirmed")).limit(n_ids)

    positives = sample_ids(
        ids.join(confirmed.select("doc_id"), "doc_id", "left_semi"), max_confirmed, True
    )
    sampled = texts.join(
        broadcast(pin(positives.unionAll(sample_ids(ids, max_unlabelled, False))).rows),
        "doc_id",
    )
    deduplicated = sampled.groupBy("doc_id", "confirmed").agg(
        F.min("text").alias("text")
    )
    return pin(deduplicated, n_confirmed=count_if("confirmed"))


def _select_candidate_stems(
    sample: StagedData, prior: float, max_stems: int
) -> list[str]:
    """Select the stems most significantly overrepresented in the confirmed documents.

    A stem is dropped if one of its shorter prefixes scores at least as high.
    """
    n_confirmed = sample.measures["n_confirmed"]
    partials = sample.rows.mapInArrow(
        _aggregate_stem_totals,
        "stem string, n_confirmed long, observed double, background double",
    )
    totals = partials.groupBy("stem").agg(
        *[F.round(F.sum(name), 6).alias(name) for name in partials.columns[1:]]
    )

    observed = col("observed")
    # Toxic documents are part of the corpus, so their contribution is a lower bound on a stem's corpus frequency.
    expected = greatest(
        col("background") * n_confirmed / (sample.n_rows - n_confirmed),
        observed * prior,
    )
    lift = try_divide(observed, expected)
    scored = totals.withColumn("evidence", observed * log(lift) - (observed - expected))
    is_candidate = (col("n_confirmed") > 1) & (lift > 1) & (lift * prior >= _MIN_PURITY)
    ranked = scored.filter(is_candidate & (col("evidence") >= _MIN_EVIDENCE)).orderBy(
        desc("evidence"), "stem"
    )
    stem_scores = dict(ranked.select("stem", "evidence").take(max_stems))
    return [
        stem
        for stem, score in stem_scores.items()
        if all(stem_scores.get(stem[:length], 0) < score for length in range(len(stem)))
    ]


def _aggregate_stem_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_confirmed = Counter()
    observed = defaultdict(float)
    background = defaultdict(float)

    def flush_totals() -> pa.RecordBatch:
        stems = list(observed.keys() | background.keys())
        columns = {"stem": pa.array(stems, pa.string())}
        for name, totals in {
            "n_confirmed": n_confirmed,
            "observed": observed,
            "background": background,
        }.items():
            columns[name] = np.array(
                [totals.get(stem, 0) for stem in stems],
                int if totals is n_confirmed else float,
            )
            totals.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for is_confirmed, words in zip(
            batch["confirmed"].to_pylist(), map(_words, batch["text"])
        ):
            features, totals = _extract_features(words, len(words)), (
                observed if is_confirmed else background
            )
            for stem, value in features.items():
                totals[stem] += value
            if is_confirmed:
                n_confirmed.update(features.keys())
            if len(observed) + len(background) > _MAX_BUFFERED_STEMS:
                yield flush_totals()
    yield flush_totals()


def _build_feature_rows(
    batches: Iterator[pa.RecordBatch], columns: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = list(_extract_vocabulary_features(batch["text"], columns))
        indices = pa.array(
            [[columns[stem] for stem in vector] for vector in features],
            pa.list_(pa.int32()),
        )
        values = pa.array(
            [list(vector.values()) for vector in features], pa.list_(pa.float64())
        )
        yield batch.drop_columns("text").append_column(
            "columns", indices
        ).append_column("values", values)


def _to_sparse_rows(table: pa.Table, n_columns: int) -> SparseRows:
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = columns.value_parent_indices().to_numpy()
    return SparseRows(
        len(table),
        n_columns,
        rows,
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
