"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration joins materialized tables, so Spark knows their actual sizes. When many nodes point to the same target,
adaptive query execution can split the skewed key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from loadbay.sources.stages import pin

# Each iteration multiplies the path length covered by this value plus one.
_JUMPS_PER_PASS = 3


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Follow edges from `node` to `target` until a terminal node is reached. Nodes have at most one outgoing edge.

    Returns each `node` with its terminal `target` and the distance `n_hops`. Both are null if the chain leads to a
    cycle. `edges_df` is read several times, so it should be cheap to compute.
    """
    paths_df = edges_df.select(
        "node", "target", lit(1).cast("long").alias("n_hops"), lit(False).alias("ended")
    )
    n_resolved = 0
    while True:
        staged = pin(_jump_pointers(paths_df), n_ended=count_if("ended"))
        paths_df = staged.rows
        # Each iteration resolves at least the shortest remaining acyclic chain. No progress means only cycles remain.
        if staged.measures["n_ended"] in (n_resolved, staged.n_rows):
            break
        n_resolved = staged.measures["n_ended"]
    return paths_df.select(
        "node",
        *[when(col("ended"), col(name)).alias(name) for name in ("target", "n_hops")],
    )


def _jump_pointers(paths_df: DataFrame) -> DataFrame:
    successors_df = paths_df.toDF("target", "next_target", "more_hops", "next_ended")
    for _ in range(_JUMPS_PER_PASS):
        paths_df = paths_df.join(successors_df, "target", "left").select(
            "node",
            coalesce("next_target", "target").alias("target"),
            (col("n_hops") + coalesce("more_hops", lit(0))).alias("n_hops"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
    return paths_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list, using each component's smallest node as its `root`.

    Returns `node` and `root` for every non-root node. Each iteration links nodes to their smallest neighbor and
    contracts the resulting trees into single nodes, which halves a component's size within two iterations.
    """
    remaining_edges = pin(_canonicalise_edges(edges_df))
    roots_df = remaining_edges.rows.limit(0)
    while remaining_edges.n_rows:
        parents_df = remaining_edges.rows.groupBy("node").agg(
            F.min("target").alias("target")
        )
        roots_df = resolve_chains(pin(roots_df.unionByName(parents_df)).rows).select(
            "node", "target"
        )
        graph_df = remaining_edges.rows
        for name in ("node", "target"):
            graph_df = graph_df.join(
                roots_df.toDF(name, "root"), name, "left"
            ).withColumn(name, coalesce("root", name))
            graph_df = graph_df.drop("root")
        remaining_edges = pin(_canonicalise_edges(graph_df))
    return roots_df.toDF("node", "root")


def _canonicalise_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `target`, dropping duplicates and self-loops."""
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("target")
    )
    return oriented_df.filter(col("node") != col("target")).distinct()
