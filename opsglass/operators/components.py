"""Connected components by iterative graph contraction.

Implements the local contraction algorithm of Łącki, Mirrokni and Włodarczyk, "Connected Components at
Scale via Local Contractions" (2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` in the edge list `(a, b)`, ignoring self-loops.

    Each iteration maps every node to the lowest-ranked node within two hops and contracts the graph
    to those nodes. Ranks are hashes reseeded on each iteration, so even a long chain converges in
    a logarithmic number of iterations. The label is one of the component's nodes.
    """
    empty_labels_df = edges_df.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).limit(0)
    contractions = []
    edges_df = _normalise_edges(edges_df)
    while not edges_df.isEmpty():
        mapping_df = _contract_graph(edges_df, seed=len(contractions))
        contractions.append(mapping_df)
        for endpoint in ("a", "b"):
            edges_df = _relabel(edges_df, endpoint, mapping_df)
        edges_df = _normalise_edges(edges_df)

    labels_df = contractions.pop() if contractions else empty_labels_df
    while contractions:
        labels_df = materialize(_relabel(contractions.pop(), "component", labels_df))
    return labels_df


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _contract_graph(edges_df: DataFrame, seed: int) -> DataFrame:
    def make_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("component"))

    def select_lowest_ranked(candidates_df: DataFrame) -> DataFrame:
        rank = F.xxhash64("component", F.lit(seed))
        return materialize(
            candidates_df.groupBy("node").agg(
                F.min_by("component", rank).alias("component")
            )
        )

    adjacency_df = edges_df.select(
        F.inline(
            F.array(
                make_edge("a", "b"),
                make_edge("b", "a"),
                make_edge("a", "a"),
                make_edge("b", "b"),
            )
        )
    )
    return select_lowest_ranked(
        _relabel(adjacency_df, "component", select_lowest_ranked(adjacency_df))
    )


def _relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component label, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    labelled_df = lookup_join(df, lookup_df, [node_col], "left")
    return labelled_df.withColumn(node_col, F.coalesce("_label", node_col)).drop(
        "_label"
    )
