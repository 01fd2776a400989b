"""Mixes sources to target weights, interleaved so that any contiguous range approximates the overall proportions.

Each source is shuffled, repeated for as many epochs as its target needs, and packed into fixed-size token blocks. The
van der Corput sequence, mapped through the cumulative weights, assigns a source to each slot of the mix, and a source's
n-th slot gets its n-th block. Only DataFrame functions are used, and no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from loadbay.llm.corpus import (
    KEY,
    document_key_columns,
    unique_column_name,
    text_or_empty,
    join_document_results,
    split_words,
)
from loadbay.operators.ordering import running_total
from loadbay.operators.scaling import Lookup, materialize_lookup
from loadbay.sources.stages import pin

_POINTS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `sizes` has a row per input row, and `sources` a row per source with its `source_size` and `target`. `pieces` has a
    row per document chunk: `n_tokens` tokens of document `doc_id`, starting at `first_token`, placed at `block_offset`
    of the block in `slot`, for the given `epoch` of its `source`. Slots are contiguous and start at 0.
    """

    sizes: DataFrame
    sources: Lookup
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the token usage of each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (tokens sampled), `source` and `first_slot`.
        """
        token_usage = self.pieces.groupBy(*KEY, "source_key").agg(
            F.sum("n_tokens").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self.sizes.join(token_usage, [*KEY, "source_key"], "left").join(
            self.sources.for_join, "source_key"
        )
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source_key.source",
            "first_slot",
        ]
        return joined.select(*columns).fillna({"taken": 0})

    def repeat_documents(self, docs: DataFrame) -> DataFrame:
        """Return one copy of each row for every time its document is sampled.

        Text is never truncated: the document at which a source reaches its target counts if at least half is sampled.
        """
        token_usage = self.pieces.groupBy(*KEY, "source_key", "size").agg(
            F.sum("n_tokens").alias("taken")
        )
        copy_counts = token_usage.groupBy(*KEY).agg(
            F.max(F.round(col("taken") / col("size")).cast("int")).alias("finding")
        )
        copies_col = unique_column_name(docs, "copies")
        with_copies = join_document_results(
            docs,
            copy_counts,
            lambda n_copies: {copies_col: array_repeat(lit(0), n_copies)},
        )
        return with_copies.withColumn(copies_col, explode(copies_col)).drop(copies_col)


def count_document_tokens(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each row's `source` and token count in one pass over the corpus. `size` defaults to word count."""
    size = (
        F.size(split_words(text_or_empty())) if size is None else coalesce(size, lit(0))
    )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("source_key")
    return pin(
        docs.select(
            "doc_id",
            *document_key_columns(),
            source_key,
            size.cast("long").alias("size"),
        )
    ).rows


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through `pattern`, with sources sorted in code point order and nulls last."""
    sources = (
        sizes.select("source_key.source")
        .distinct()
        .withColumn("is_null", isnull("source"))
    )
    ranked = running_total(sources, ["is_null", "source"], lit(1), "rank")
    weight = lit([float(weight) for weight in pattern])[
        (col("rank") - 1) % len(pattern)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget_share` of the total tokens across sources by `weights`, a table of `source` and `weight`.

    `sizes` is the output of `count_document_tokens`. Each target is capped at `max_epochs` times its source's size, and
    the excess is redistributed to the other sources by weight. Each source contributes its target rounded to a whole
    token, so only its last block can be partial. Null is treated as a regular source. Sources without a weight and
    empty or null texts contribute nothing. Rows are deduplicated by id, text and source. Empty input produces an empty
    mix. The result is deterministic for a given seed, regardless of partitioning.
    """
    documents = sizes.distinct()
    sources = _compute_source_ranges(
        _compute_capped_targets(documents, weights, budget_share, max_epochs),
        block_tokens,
    )
    blocks = _pack_shuffled_blocks(documents, sources, block_tokens, seed)
    chunks = blocks.join(_schedule_blocks(sources), ["source_key", "block"]).withColumn(
        "source", col("source_key.source")
    )
    return MixPlan(sizes, sources, chunks)


def _compute_capped_targets(
    documents: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    source_sizes = documents.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(struct("source").alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = pin(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0}),
        n_tokens=F.sum("source_size"),
    )
    budget = budget_share * (sources.measures["n_tokens"] or 0)

    cap = (col("source_size") * max_epochs).cast("double")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, capped_tokens, uncapped_weight = sources.rows.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.rows.withColumn("target", least(allocation, cap))
        allocation = col("weight") * (budget - (capped_tokens or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _compute_source_ranges(targets: DataFrame, block_tokens: int) -> Lookup:
    """Compute cumulative weights in units of blocks, assigning each source the points in [`low`, `high`)."""
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    n_blocks = expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    ranges = running_total(quotas, ["source_key"], n_blocks, "high").withColumn(
        "low", col("high") - n_blocks
    )
    return materialize_lookup(ranges, n_slots=F.max("high"))


def _schedule_blocks(sources: Lookup) -> DataFrame:
    """Assign an output `slot` to each `block` of each source."""
    spark = sources.rows.sparkSession
    n_slots = sources.measures["n_slots"] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_slots // _POINTS_PER_TASK
    )
    points = spark.range(n_slots, numPartitions=n_partitions).toDF("point")

    # Binned range join: with as many bins as sources, each point joins to two candidate sources on average.
    bin_width = max(1, n_slots // max(1, sources.n_rows))
    bins = expr(f"sequence(low div {bin_width}, (high - 1) div {bin_width})")
    binned = sources.rows.filter("high > low").select(
        "source_key", "low", "high", explode(bins).alias("bin")
    )
    candidates = points.withColumn("bin", expr(f"point div {bin_width}")).join(
        materialize_lookup(binned).for_join, "bin"
    )
    n_bits = max(1, n_slots.bit_length())
    return candidates.filter("low <= point AND point < high").select(
        "source_key",
        _van_der_corput_rank("low", "high", n_bits).alias("block"),
        _van_der_corput_rank("0", str(n_slots), n_bits).alias("slot"),
    )


def _van_der_corput_rank(low: str, high: str, n_bits: int) -> Column:
    """Compute the zero-based rank of `point` within [`low`, `high`) in van der Corput order, without sorting.

    The sequence is in bit-reversed order, so another point ranks earlier if it has a 0 at the lowest differing bit.
    For each bit those points are evenly spaced, so they can be counted with a single division.
    """

    def count_below_sql(bound: str, bit: int) -> str:
        return f"shiftright({bound} - 1 - (point & {(1 << bit) - 1}), {bit + 1})"

    terms = [
        f"bit_get(point, {bit}) * ({count_below_sql(high, bit)} - {count_below_sql(low, bit)})"
        for bit in range(n_bits)
    ]
    return expr(" + ".join(terms))


def _pack_shuffled_blocks(
    documents: DataFrame, sources: Lookup, block_tokens: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them at block boundaries."""
    eligible_docs = (
        documents.filter("size > 0")
        .join(sources.for_join, "source_key")
        .filter("quota > 0")
    )
    epoch = explode(expr("sequence(0, (quota - 1) div source_size)")).alias("epoch")
    random_sort_key = xxhash64(lit(seed), "epoch", *KEY)
    epoch_docs = eligible_docs.select(*documents.columns, "quota", epoch).withColumn(
        "draw", random_sort_key
    )
    with_offsets = running_total(
        epoch_docs, ["epoch", "draw", *KEY], col("size"), "end", per=["source_key"]
    )
    clipped = with_offsets.withColumns(
        {"start": col("end") - col("size"), "end": least("end", "quota")}
    )

    blocks = expr(f"sequence(start div {block_tokens}, (`end` - 1) div {block_tokens})")
    block_start = col("block") * block_tokens
    chunk_start = greatest("start", block_start)
    return (
        clipped.filter("start < end")
        .withColumn("block", explode(blocks))
        .select(
            *documents.columns,
            "epoch",
            "block",
            (chunk_start - block_start).alias("block_offset"),
            (chunk_start - col("start")).alias("first_token"),
            (least("end", block_start + block_tokens) - chunk_start).alias("n_tokens"),
        )
    )
